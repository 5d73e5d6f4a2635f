"""Live counts of rows per current result status, from written results read as a stream.

A streaming aggregation keeps, per row_id, the highest (run_id, batch_id, result_id) result
seen so far in the checkpointed state store; in update mode each micro-batch emits only the
rows whose current result changed, and those updates are written per batch. Counts per
status are a batch aggregate over the newest update of each row. A replayed batch (same
result_id) cannot raise a maximum, a late row only wins if it ranks higher, and a restart
resumes from the checkpointed state and source offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitefit.sources.tables import path_exists


def current_result_updates(results: DataFrame) -> DataFrame:
    """Streaming aggregate: the current result per row_id."""
    return results.groupBy("row_id").agg(
        F.max(F.struct("run_id", "batch_id", "result_id", "status")).alias("cur"))


@dataclass
class BacklogCounts:
    updates_dir: str

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.updates_dir}/batch={batch_id}")

    def start(self, source: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = current_result_updates(source).writeStream.outputMode("update") \
            .foreachBatch(self._write).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def counts(self, spark: SparkSession) -> DataFrame:
        """Rows per status of their current result, over all updates written so far."""
        if not path_exists(spark, self.updates_dir):
            return spark.createDataFrame([], "status string, n_rows long")
        latest = spark.read.parquet(self.updates_dir).groupBy("row_id").agg(
            F.max("cur").alias("cur"))
        return latest.groupBy(F.col("cur.status").alias("status")).agg(
            F.count(F.lit(1)).alias("n_rows"))
