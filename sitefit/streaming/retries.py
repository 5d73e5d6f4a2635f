"""When failed rows may be tried again, kept up to date as enrichment results arrive.

A row that failed comes back after a delay that doubles with every further failure; a finished
row never does. The stream's state holds, per row, its last result, its last finished result and
the failed ones, as sets and maxima: replayed and late results and restarts can't change what
comes out. Each batch writes the rows it changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitefit.functions import text as T
from sitefit.sources.tables import path_exists

PLACE = ("run_id", "batch_id", "result_id")
SCHEDULE_SCHEMA = "row_id long, status string, failures long, retry_at timestamp"


def row_history(results: DataFrame) -> DataFrame:
    """Per row_id its last result, the place of its last finished one and the places of all failed ones."""
    failed, place = T.is_pending("label"), F.struct(*PLACE)
    return results.groupBy("row_id").agg(
        F.max(F.struct(*PLACE, "status", failed.alias("failed"), "written_at")).alias("last"),
        F.max(F.when(~failed, place)).alias("finished"), F.collect_set(F.when(failed, place)).alias("failed"))


@dataclass
class RetrySchedule:
    """The schedule under ``updates_dir``; ``first_delay`` doubles per failure up to ``max_delay``."""

    updates_dir: str
    first_delay: timedelta = timedelta(hours=1)
    max_delay: timedelta = timedelta(days=30)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.updates_dir}/batch={batch_id}")

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = row_history(source).writeStream.outputMode("update").foreachBatch(self._write).option(
            "checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def schedule(self, spark: SparkSession) -> DataFrame:
        """``row_id``, ``status``, ``failures`` in a row and ``retry_at`` of every row whose last result failed."""
        if not path_exists(spark, self.updates_dir):
            return spark.createDataFrame([], SCHEDULE_SCHEMA)
        rows = spark.read.parquet(self.updates_dir).groupBy("row_id").agg(
            F.max_by(F.struct("last", "finished", "failed"), "batch").alias("r")).select("row_id", "r.*")
        since = F.filter("failed", lambda x: F.col("finished").isNull() | (x > F.col("finished")))
        rows = rows.where("last.failed").withColumn("failures", F.size(since).cast("long"))
        seconds = F.least(F.lit(self.first_delay.total_seconds()) * F.pow(F.lit(2.0), F.col("failures") - 1),
                          F.lit(self.max_delay.total_seconds()))
        retry_at = F.timestamp_micros(F.unix_micros("last.written_at") + (seconds * 1_000_000).cast("long"))
        return rows.select("row_id", "last.status", "failures", retry_at.alias("retry_at"))

    def due(self, spark: SparkSession, now: datetime) -> DataFrame:
        """The rows to hand back to enrichment at ``now``."""
        return self.schedule(spark).where(F.col("retry_at") <= F.lit(now))
