"""Global ranks and running totals without a single-partition window.

``row_number().over(Window.orderBy(k))`` with no partitioning moves every row into one task.
Here rows are cut into range partitions, which follow how the keys are spread, so one outlying
key fills no task with all the others. Ranks and sums inside a partition are then shifted by
the totals of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefit.sources.tables import materialize, new_work_dir


def rank_sorted(df: DataFrame, order: list[Column], out: str, path: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank of each row by ``order`` (a total order) over any table.

    The rows are range-partitioned on ``order`` and written once (at ``path``, default a
    fresh folder under the shared folder) with their partition id, so every later read sees
    the same partitions. Counts per partition (one row each, so the offsets table is bounded
    by the partition count) give each partition its offset; a row's rank is that offset plus
    its row number inside its partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = path or new_work_dir(spark, "rank")
    part = "__rank_part"
    df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id()) \
        .write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    in_part = Window.partitionBy(part).orderBy(*order)
    return (
        stored.join(F.broadcast(offsets), part)
        .withColumn(out, (F.col("__offset") + F.row_number().over(in_part)).cast("long"))
        .drop(part, "__offset")
    )


def total_before(df: DataFrame, key: str, amount: str, out: str) -> DataFrame:
    """Add ``out`` = the sum of ``amount`` over all rows with a smaller ``key`` (a unique column).

    Sums run inside range partitions; the totals of earlier partitions, one row each, are added.
    """
    part = "__sum_part"
    stored = materialize(df.repartitionByRange(key).withColumn(part, F.spark_partition_id()),
                         new_work_dir(df.sparkSession, "total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(part).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(part).agg(F.sum(amount).alias("__n")).select(
        part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (
        stored.withColumn(out, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), part)
        .withColumn(out, F.col(out) + F.col("__offset")).drop(part, "__offset")
    )
