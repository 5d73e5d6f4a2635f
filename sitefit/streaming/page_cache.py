"""A page cache kept current from the fetch log read as a stream.

The cache is an append-only Parquet table, one folder per micro-batch. A batch appends, for
each URL, its latest fetch in the batch only if that fetch is newer (fetched_at, then
page_id) than what the cache already holds, so late rows older than the cached fetch change
nothing. The current fetch of a URL is the newest appended row; reading it is the same
partial ``max`` aggregate the crawl uses. Comparing against the cache reads only its key
columns (url, fetched_at, page_id), never the page bodies.

A replayed batch is compared with the other batches only and overwrites its own folder with
the same rows, and the stream checkpoint
records consumed source files, so restarts neither lose nor repeat fetches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sitefit.functions import text as T
from sitefit.sources.tables import path_exists

FETCH_COLUMNS = ["url", "page_id", "fetched_at", "http_status", "html"]


def latest_per_url(fetches: DataFrame) -> DataFrame:
    best = fetches.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "http_status", "html")).alias("f"))
    return best.select("url", "f.page_id", "f.fetched_at", "f.http_status", "f.html")


@dataclass
class PageCache:
    table: str

    def _keys(self, spark: SparkSession, schema: StructType, batch_id: int) -> DataFrame | None:
        """The newest cached fetch of each URL, from all batches but ``batch_id``."""
        if not path_exists(spark, self.table):
            return None
        stored = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(self.table)
        cached = stored.where(F.col("batch") != batch_id).select("url", "fetched_at", "page_id")
        return cached.groupBy(F.col("url").alias("__url")).agg(
            F.max(F.struct("fetched_at", "page_id")).alias("__have"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_per_url(batch.select(*FETCH_COLUMNS))
        keys = self._keys(spark, fresh.schema, batch_id)
        if keys is not None:
            j = fresh.join(keys, fresh["url"] == keys["__url"], "left")
            newer = F.col("__have").isNull() | (
                F.struct("fetched_at", "page_id") > F.col("__have"))
            fresh = j.where(newer).select(*FETCH_COLUMNS)
        fresh.write.mode("overwrite").parquet(f"{self.table}/batch={batch_id}")

    def start(self, source: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per URL: its current fetch and whether it is usable."""
        cur = latest_per_url(spark.read.parquet(self.table).select(*FETCH_COLUMNS))
        return cur.select("url", "page_id", "fetched_at", "http_status",
                          T.http_ok("http_status", "html").alias("ok"), "html")
