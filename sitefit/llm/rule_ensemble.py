"""A quality score from an ensemble of readable rules.

Shallow trees are grown on statistics of labelled documents. Every path from a root is a rule, a
conjunction of bounds such as ``symbols > 0.1 and common_words <= 0.04``. A lasso-penalised
logistic regression gives most rules no weight. The remaining ones become one Spark column
expression, so scoring a corpus needs no model object and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefit.llm.statistics import document_statistics, ratios
from sitefit.sources.tables import materialize, new_work_dir

TREES = 20
DEPTH = 3
PENALTY = 0.002
#: Rules are learnt from at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 20_000

CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")

#: A rule maps a statistic to the bounds it must exceed (or none) and not exceed (or none).
Rule = tuple[tuple[str, float | None, float | None], ...]


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rule of every node below the root, from a tree's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if not (m := CONDITION.match(line)):
            continue
        depth = len(m[1])
        path = [p for p in path if p[0] < depth] + [(depth, names[int(m[2])], m[3], float(m[4]))]
        bounds: dict[str, list[float | None]] = {}
        for _, name, side, value in path:
            low, high = bounds.get(name, [None, None])
            if side == ">":
                low = value if low is None else max(low, value)
            else:
                high = value if high is None else min(high, value)
            bounds[name] = [low, high]
        rules.add(tuple((name, *b) for name, b in sorted(bounds.items())))
    return rules


def holds(rule: Rule, values: dict[str, Column]) -> Column:
    """Whether a document's statistics satisfy the rule."""
    tests = [values[n] > low for n, low, _ in rule if low is not None]
    tests += [values[n] <= high for n, _, high in rule if high is not None]
    return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over statistics; ``score`` compiles them to a column."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, values: dict[str, Column]) -> Column:
        """Probability between 0 and 1 that a document is good."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total += F.when(holds(rule, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, names: list[str], seed: int = 7) -> RuleEnsemble:
    """Learn from a stored table of statistics with a ``label`` of 0 or 1.

    With a single class, or no row, there is nothing to tell apart: every document scores that
    class's label, or one half.
    """
    classes = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}.get(classes[0], 0.0) if classes else 0.0, ())
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH,
                                    seed=seed).fit(rows)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)), key=repr)
    values = {n: F.col(n) for n in names}
    tested = materialize(
        labelled.select("label", *(holds(r, values).cast("double").alias(f"r{k}") for k, r in enumerate(rules))),
        new_work_dir(labelled.sparkSession, "rules"))
    tested = VectorAssembler(inputCols=tested.columns[1:], outputCol="rules").transform(tested).select("label", "rules")
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=PENALTY,
                               standardization=False, maxIter=50).fit(tested)
    used = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(float(lasso.intercept), used)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_rows: int = TRAINING_ROWS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    Labels of documents whose crc32 of the id is divisible by 5 are held out for testing. Only
    statistics of the text enter a score. Null and empty texts are scored by their zero counts;
    null labels are ignored; documents with a null id are scored and never learnt from.
    """
    spark = docs.sparkSession
    values = ratios()
    counted = materialize(document_statistics(docs, id_col, text_col), new_work_dir(spark, "statistics"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    training = (counted.where(~held_out).join(known.where("label IS NOT NULL"), "doc_id")
                .orderBy(F.xxhash64("doc_id")).limit(training_rows)
                .select("label", *(v.cast("double").alias(n) for n, v in values.items())))
    model = fit_rules(materialize(training, new_work_dir(spark, "labelled")), list(values))
    return counted.select("doc_id", held_out.alias("held_out"), model.score(values).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
