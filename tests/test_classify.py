"""The local fit classifier: held-out accuracy against the majority-label baseline."""

import os

from pyspark.sql import functions as F

from sitefit import config
from sitefit.operators import classify as K
from sitefit.plans import enrich as N
from sitefit.plans.crawl import Crawl


def test_held_out_accuracy_beats_majority_share(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = N._labelled_pages(Crawl.from_root(spark, root)).where(
        F.col("label").isin(list(config.FIT_LABELS)))
    train = rows.where(F.col("row_id") % 5 != 0)
    held = rows.where(F.col("row_id") % 5 == 0)
    counts = [r["count"] for r in train.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    model = K.train(train.select("text", "label"))
    scored = K.predict(model, held.select("row_id", "text", F.col("label").alias("truth")),
                       ["row_id", "truth"])
    accuracy = scored.agg(F.avg((F.col("label") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= majority + 0.1, (accuracy, majority)


def test_predictions_cover_crawlable_pending_rows(spark, root):
    out = N.classify_fit_local(spark, root)
    rows = out.collect()
    assert rows and all(r["label"] in config.FIT_LABELS for r in rows)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    assert len({r["row_id"] for r in rows}) == len(rows)
