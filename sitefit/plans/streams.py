"""Streaming jobs run to completion over the stored tables (``availableNow`` triggers).

Each job reads its table as a file stream, keeps its state in a fresh folder under the
session's shared folder (stream checkpoint plus written tables), and returns the final
result once every available file has been processed. Run the same job again with the same
folder and it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitefit import config
from sitefit.plans.sql_text import pending_sql
from sitefit.sources.tables import new_work_dir, read_table, table_path
from sitefit.streaming.backlog import BacklogCounts
from sitefit.streaming.ingest_drops import DropIngest
from sitefit.streaming.page_cache import PageCache
from sitefit.streaming.retries import RetrySchedule
from sitefit.streaming.sources import table_stream


def stream_ingest_drops(spark: SparkSession, root: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge drop files into the master as they arrive; the master as the stream leaves it."""
    work = work or new_work_dir(spark, "stream_ingest")
    ingest = DropIngest(read_table(spark, root, "master_entries"), f"{work}/master",
                        f"{work}/state")
    source = table_stream(spark, table_path(root, "csv_files"), max_files_per_trigger)
    ingest.start(source, f"{work}/checkpoint").awaitTermination()
    return ingest.result(spark).select(*config.MASTER_COLUMNS, "is_new")


def stream_page_cache(spark: SparkSession, root: str, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current fetch per URL from the fetch log read as a stream."""
    work = work or new_work_dir(spark, "page_cache")
    cache = PageCache(f"{work}/cache")
    source = table_stream(spark, table_path(root, "site_pages"), max_files_per_trigger)
    cache.start(source, f"{work}/checkpoint").awaitTermination()
    return cache.current(spark)


STREAM_PAGE_CACHE_SQL = """
SELECT url, page_id, fetched_at, http_status,
       coalesce(http_status BETWEEN 200 AND 299 AND html IS NOT NULL, false) AS ok, html
FROM site_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""


def stream_backlog_counts(spark: SparkSession, root: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per current result status, maintained as results stream in."""
    work = work or new_work_dir(spark, "backlog")
    counts = BacklogCounts(f"{work}/updates")
    source = table_stream(spark, table_path(root, "result_log"), max_files_per_trigger)
    counts.start(source, f"{work}/checkpoint").awaitTermination()
    return counts.counts(spark)


STREAM_BACKLOG_COUNTS_SQL = """
WITH cur AS (
  SELECT row_id, status FROM result_log
  QUALIFY row_number() OVER (PARTITION BY row_id
                             ORDER BY run_id DESC, batch_id DESC, result_id DESC) = 1)
SELECT status, count(DISTINCT row_id) AS n_rows FROM cur GROUP BY status
"""


def stream_retries(spark: SparkSession, root: str, work: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """When each failed row may be tried again, from written results read as a stream."""
    work = work or new_work_dir(spark, "retries")
    retries = RetrySchedule(f"{work}/updates")
    source = table_stream(spark, table_path(root, "result_log"), max_files_per_trigger)
    retries.start(source, f"{work}/checkpoint").awaitTermination()
    return retries.schedule(spark)


STREAM_RETRIES_SQL = f"""
WITH r AS (SELECT DISTINCT row_id, run_id, batch_id, result_id, status, written_at, {pending_sql()} AS failed FROM result_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY run_id, batch_id, result_id) AS nth FROM r),
rows AS (SELECT row_id, arg_max(status, nth) AS status, arg_max(failed, nth) AS failed, arg_max(written_at, nth) AS written_at,
                max(nth) - coalesce(max(nth) FILTER (NOT failed), 0) AS failures
         FROM ranked GROUP BY row_id)
SELECT row_id, status, failures, written_at + to_seconds(least(3600 * pow(2, failures - 1), 30 * 86400)) AS retry_at
FROM rows WHERE failed
"""
