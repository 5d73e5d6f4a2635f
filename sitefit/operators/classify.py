"""A local fit classifier: learn the label from home-page text, without a hosted model.

Training rows are master rows with a final fit label whose home page was fetched; the
features are hashed term counts (words and word pairs) of the page's clean text, and the
model is multinomial naive Bayes: Spark ML stages that train in one distributed
aggregation pass and score across partitions. Hashing keeps the feature space fixed
whatever the vocabulary size, so nothing reaches the driver but the per-class term weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit import config

NUM_FEATURES = 1 << 18


def fit_pipeline(num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=True, minTokenLength=2)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    index = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="error",
                          stringOrderType="alphabetAsc")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial",
                    smoothing=smoothing)
    return Pipeline(stages=[tokens, pairs, terms, tf, index, nb])


def train(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on rows with ``text`` and ``label`` (one of the four fit labels)."""
    return fit_pipeline(**params).fit(labelled.where(F.col("label").isin(list(config.FIT_LABELS))))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the predicted ``label`` and its probability as ``confidence``."""
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted",
                             labels=indexer.labelsArray[0])
    scored = to_label.transform(model.transform(rows.drop("label")))
    conf = F.array_max(vector_to_array("probability"))
    return scored.select(*keep, F.col("predicted").alias("label"),
                         conf.cast("double").alias("confidence"))
