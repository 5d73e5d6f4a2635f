"""Joins in which a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, parts: int) -> list:
    """The keys that hold more than one part in ``parts`` of all rows: fewer than ``parts`` keys."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    return [r[0] for r in counts.where(F.col("n") * parts > total).select(key).collect()]


def join_spread(rows: DataFrame, unique: DataFrame, key: str, how: str = "inner", parts: int | None = None) -> DataFrame:
    """Join ``unique``, with one row per ``key``, to stored ``rows`` in which any key may be hot.

    A shuffle join puts all rows of a key into one task. Here the rows of hot keys are dealt into
    as many ``parts`` as a shuffle has tasks, and the one matching row is copied to each; all
    other rows join as usual. ``how`` is 'inner', 'left' or 'left_semi'.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(rows, key, parts)
    if not hot:
        return rows.join(unique, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    # A hash of the row rather than a random part: a task that runs again deals its rows alike.
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    dealt = rows.withColumn("__part", F.when(is_hot, part).otherwise(F.lit(0)).cast("long"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    copied = unique.withColumn("__part", F.explode(F.when(is_hot, every).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.join(copied, [key, "__part"], how).drop("__part")
