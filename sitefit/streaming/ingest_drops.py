"""Continuous merge of newly arrived drop files into the master (Structured Streaming).

Each micro-batch takes the first arrival of every path it has not processed before, parses
those files under their own headers, reports rejected files, and merges their records into
the latest master version with the insert-only merge (records ordered by first arrival,
then position). A batch that adds rows writes one new master version, which holds only those
rows and refers to the version before for the others.

Restarts are safe: the stream's checkpoint records which source files were consumed, the
processed paths are kept per batch, and the merge itself is idempotent (re-running a batch
on the master it already produced adds nothing), so a batch replayed after a failure
neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitefit import config
from sitefit.operators import ingest as I
from sitefit.sources import csv_bodies as CB
from sitefit.sources import versions
from sitefit.sources.tables import materialize, path_exists


@dataclass
class DropIngest:
    """State of one continuous ingest: master versions plus per-batch bookkeeping."""

    base_master: DataFrame
    master_table: str
    state_dir: str

    @property
    def processed_dir(self) -> str:
        return f"{self.state_dir}/processed"

    @property
    def rejects_dir(self) -> str:
        return f"{self.state_dir}/rejects"

    def current_master(self, spark: SparkSession) -> DataFrame:
        if versions.latest_version(spark, self.master_table) is None:
            return self.base_master.select(*config.MASTER_COLUMNS)
        return versions.read_version(spark, self.master_table)

    def _processed(self, spark: SparkSession) -> DataFrame | None:
        if not path_exists(spark, self.processed_dir):
            return None
        return spark.read.parquet(self.processed_dir).select("path")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = CB.first_arrivals(batch.where(F.col("kind") == "drop"))
        seen = self._processed(spark)
        if seen is not None:
            arrivals = arrivals.join(seen, "path", "left_anti")
        scratch = f"{self.state_dir}/staging/{batch_id}-{uuid.uuid4().hex}"
        tok = materialize(CB.tokenize(arrivals).drop("body"), f"{scratch}/tokenized")
        if tok.isEmpty():
            return
        tok.where(F.col("reason").isNotNull()).select(
            "path", "kind", "file_id", "reason", F.lit(batch_id).alias("stream_batch")
        ).write.mode("overwrite").parquet(f"{self.rejects_dir}/batch={batch_id}")
        recs = CB.records(tok).withColumn("arrival", F.struct("arrived_at", "file_id"))
        current = self.current_master(spark)
        inserted = materialize(I.new_rows(current, recs, order_col="arrival"),
                               f"{scratch}/inserted")
        if not inserted.isEmpty():
            versions.append_version(inserted, self.master_table, current)
        tok.select("path", "file_id", "arrived_at", F.lit(batch_id).alias("stream_batch")) \
            .write.mode("overwrite").parquet(f"{self.processed_dir}/batch={batch_id}")

    def start(self, source: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The master as the stream left it; ``is_new`` marks rows the stream inserted."""
        base = self.base_master.agg(F.max("row_id")).collect()[0][0] or 0
        return self.current_master(spark).withColumn("is_new", F.col("row_id") > F.lit(base))

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects_dir)
