"""Roster jobs over the stored master table: pending work, URL keys, dedup and label hygiene.

Each job reads ``master_entries`` under ``root`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the stored tables; the tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitefit.operators import roster as R
from sitefit.plans.sql_text import (
    crawlable_sql, defaulted_sql, high_fit_sql, legacy_sql, parse_label_sql, pending_sql,
    strip_sql, url_key_sql,
)
from sitefit.sources.tables import read_table


def master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "master_entries")


def select_pending(spark: SparkSession, root: str) -> DataFrame:
    """Rows still to be analysed, ranked in work order."""
    return R.select_pending(master(spark, root))


SELECT_PENDING_SQL = f"""
SELECT row_id, label, url, row_number() OVER (ORDER BY row_id) AS work_rank
FROM master_entries WHERE {pending_sql()}
"""


def crawlable_pending(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows the crawler can try."""
    return R.crawlable_pending(master(spark, root))


CRAWLABLE_PENDING_SQL = f"""
SELECT row_id, url, row_number() OVER (ORDER BY row_id) AS work_rank
FROM master_entries WHERE {pending_sql()} AND {crawlable_sql()}
"""


def next_work_batch(spark: SparkSession, root: str, n: int = 100,
                    after: int | None = None) -> DataFrame:
    """The next bounded batch of crawlable pending rows."""
    return R.next_work_batch(master(spark, root), n=n, after=after)


NEXT_WORK_BATCH_SQL = f"""
SELECT row_id, url, CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS batch_pos
FROM (SELECT row_id, url FROM master_entries WHERE {pending_sql()} AND {crawlable_sql()}
      ORDER BY row_id LIMIT 100)
"""


def url_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalized URL key of every master row."""
    return R.url_keys(master(spark, root))


URL_KEYS_SQL = f"SELECT row_id, url, {url_key_sql('url')} AS url_key FROM master_entries"


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw URL, the earliest."""
    return R.dedup_keep_first(master(spark, root))


DEDUP_KEEP_FIRST_SQL = """
SELECT row_id, name, organization, topics, url, email, label, report, source_file
FROM master_entries
QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_id) = 1
"""


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalized URL, the latest."""
    return R.dedup_keep_last(master(spark, root))


DEDUP_KEEP_LAST_SQL = f"""
SELECT row_id, name, organization, topics, url, email, label, report, source_file, url_key
FROM (SELECT *, {url_key_sql('url')} AS url_key FROM master_entries)
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY row_id DESC) = 1
"""


def topic_fit_summary(spark: SparkSession, root: str, topic: str = "ML") -> DataFrame:
    """Minimum slice: after site dedup, entries on a topic, high fits and analysed rows."""
    return R.topic_fit_summary(master(spark, root), topic)


TOPIC_FIT_SUMMARY_SQL = f"""
WITH last AS ({DEDUP_KEEP_LAST_SQL})
SELECT 'ML' AS topic, count(*) AS total,
       CAST(count_if({high_fit_sql()}) AS BIGINT) AS high_fit,
       CAST(count_if(NOT {pending_sql()}) AS BIGINT) AS not_pending
FROM last WHERE coalesce(contains(topics, 'ML'), false)
"""


def scrub_legacy_labels(spark: SparkSession, root: str) -> DataFrame:
    """Master labels with manual legacy grades nulled."""
    return R.scrub_legacy_labels(master(spark, root))


SCRUB_LEGACY_LABELS_SQL = f"""
SELECT row_id, CASE WHEN {legacy_sql()} THEN NULL ELSE label END AS label,
       {legacy_sql()} AS scrubbed
FROM master_entries
"""


def cascade_clear_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports cleared for unlabelled rows of files that had grades scrubbed."""
    return R.cascade_clear_reports(master(spark, root))


CASCADE_CLEAR_REPORTS_SQL = f"""
WITH s AS (
  SELECT row_id, source_file, report,
         CASE WHEN {legacy_sql()} THEN NULL ELSE label END AS label, {legacy_sql()} AS scrubbed
  FROM master_entries),
f AS (SELECT DISTINCT source_file FROM s WHERE scrubbed)
SELECT row_id, s.source_file, label,
       CASE WHEN label IS NULL AND EXISTS (
              SELECT 1 FROM f WHERE f.source_file IS NOT DISTINCT FROM s.source_file)
            THEN NULL ELSE report END AS report
FROM s
"""


def label_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per processing state of the label."""
    return R.label_state_counts(master(spark, root))


LABEL_STATE_COUNTS_SQL = f"""
SELECT state, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN label IS NULL THEN 'pending_null'
    WHEN label = 'N/A' THEN 'pending_na'
    WHEN lower({strip_sql('label')}) IN ('', 'nan', 'none') THEN 'pending_blank'
    WHEN lower({strip_sql('label')}) = 'erro' THEN 'pending_error'
    WHEN label IN ('Fit Muito Alto', 'Fit Alto', 'Fit Baixo', 'Fit Muito Baixo') THEN 'final'
    WHEN {legacy_sql()} THEN 'legacy'
    ELSE 'other' END AS state
  FROM master_entries) GROUP BY state
"""


def duplicate_site_groups(spark: SparkSession, root: str) -> DataFrame:
    """Normalized URLs listed more than once."""
    return R.duplicate_site_groups(master(spark, root))


DUPLICATE_SITE_GROUPS_SQL = f"""
SELECT url_key, count(*) AS n_rows, count(DISTINCT url) AS n_spellings,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       CAST(count_if(NOT {pending_sql()}) AS BIGINT) AS n_labelled
FROM (SELECT *, {url_key_sql('url')} AS url_key FROM master_entries)
WHERE url_key IS NOT NULL GROUP BY url_key HAVING count(*) >= 2
"""


def approx_distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sites per source file and overall."""
    return R.approx_distinct_sites(master(spark, root))


APPROX_DISTINCT_SITES_SQL = f"""
WITH k AS (SELECT source_file, {url_key_sql('url')} AS url_key FROM master_entries)
SELECT source_file, false AS overall, CAST(count(DISTINCT url_key) AS DOUBLE) AS approx_sites
FROM k GROUP BY source_file
UNION ALL
SELECT NULL, true, CAST(count(DISTINCT url_key) AS DOUBLE) FROM k
"""


def label_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored final labels checked against their reports."""
    return R.label_report_audit(master(spark, root))


LABEL_REPORT_AUDIT_SQL = f"""
SELECT row_id, label, {parse_label_sql('report')} AS parsed,
       label = {parse_label_sql('report')} AS agrees, {defaulted_sql('report')} AS defaulted
FROM master_entries
WHERE label IN ('Fit Muito Alto', 'Fit Alto', 'Fit Baixo', 'Fit Muito Baixo') AND report IS NOT NULL
"""
