"""Connected components of a large graph, in rounds of joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit.sources.tables import materialize, new_work_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    Each round gives a node the smallest label among its neighbours and then the label of
    that label, so labels cross a component in few rounds however long its chains are. A hot
    node costs a partial minimum per task. Links with a null end are ignored.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    pairs = materialize(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))),
                        f"{folder}/links")
    labels = materialize(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("component")),
                         f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = pairs.join(labels.select(F.col("node").alias("other"), "component"), "other")
        near = near.groupBy("node").agg(F.min("component").alias("near"))
        best = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        after = materialize(best.join(onward, "label").select(
            "node", F.least("label", "next").alias("component"),
            (F.least("label", "next") < F.col("old")).alias("changed")), f"{folder}/{step}")
        labels = after.drop("changed")
        if not after.where("changed").take(1):
            return labels
