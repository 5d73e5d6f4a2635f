"""Jobs that write recorded results back into the master and report on them.

Write-backs produce a new master version in a fresh folder under the session's shared
folder and return what that version reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.operators import reports
from sitefit.operators import results as RS
from sitefit.plans.sql_text import pending_sql, sql_list, strip_sql
from sitefit.sources import versions
from sitefit.sources.tables import new_work_dir, path_exists, read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "master_entries"), read_table(spark, root, "result_log")


def apply_results(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the current recorded result of each row into a new master version."""
    master, results = _inputs(spark, root)
    table = table or f"{new_work_dir(spark, 'apply_results')}/master"
    version = versions.write_version(RS.apply_results(master, results), table)
    return versions.read_version(spark, table, version)


_CURRENT = """
SELECT * FROM (SELECT DISTINCT * FROM result_log)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY run_id DESC, batch_id DESC,
                                                       result_id DESC) = 1
"""

APPLY_RESULTS_SQL = f"""
WITH cur AS ({_CURRENT})
SELECT m.row_id, m.name, m.organization, m.topics, m.url, m.email,
       CASE WHEN cur.row_id IS NOT NULL THEN cur.label ELSE m.label END AS label,
       CASE WHEN cur.row_id IS NOT NULL THEN cur.report ELSE m.report END AS report,
       m.source_file
FROM master_entries m LEFT JOIN cur ON m.row_id = cur.row_id
"""


def master_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows a write-back changes, and nothing else."""
    return RS.master_change_report(*_inputs(spark, root))


MASTER_CHANGE_REPORT_SQL = f"""
WITH cur AS ({_CURRENT})
SELECT m.row_id, m.label AS old_label, cur.label AS new_label,
       m.report IS DISTINCT FROM cur.report AS report_changed
FROM master_entries m JOIN cur ON m.row_id = cur.row_id
WHERE m.label IS DISTINCT FROM cur.label OR m.report IS DISTINCT FROM cur.report
"""


def error_retry_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows that failed in earlier runs and where they stand now."""
    return RS.error_retry_history(read_table(spark, root, "result_log"))


ERROR_RETRY_HISTORY_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM result_log), cur AS ({_CURRENT})
SELECT u.row_id, count(DISTINCT u.run_id) AS n_runs,
       CAST(count_if(u.status IN ('fetch_error', 'model_error')) AS BIGINT) AS n_errors,
       min(CASE WHEN u.status IN ('fetch_error', 'model_error') THEN u.run_id END)
         AS first_error_run,
       any_value(cur.status) AS last_status
FROM u JOIN cur ON u.row_id = cur.row_id
GROUP BY u.row_id
HAVING count_if(u.status IN ('fetch_error', 'model_error')) > 0
"""


def append_results(results: DataFrame, log: str) -> DataFrame:
    """Add results that ``log`` lacks to it, in a folder per run and batch, and return the whole log.

    A result is known by its ``result_id``, so appending a batch again, whole or in part, adds
    nothing twice.
    """
    spark = results.sparkSession
    results = results.dropDuplicates(["result_id"])
    if path_exists(spark, log):
        stored = spark.read.schema(results.schema).parquet(log).select(F.col("result_id").alias("stored_id"))
        results = results.join(stored, F.col("result_id").eqNullSafe(F.col("stored_id")), "left_anti")
    results.write.partitionBy("run_id", "batch_id").mode("append").parquet(log)
    return spark.read.schema(results.schema).parquet(log).select(results.columns)


def resume_enrichment(spark: SparkSession, root: str, table: str | None = None, log: str | None = None) -> DataFrame:
    """Append the recorded results to the log, apply its latest ones, and flag rows to queue again.

    ``log`` is a folder that grows by run and batch; restarts add no result twice. The master
    with the results is written as a new version of ``table``.
    """
    master, results = _inputs(spark, root)
    work = new_work_dir(spark, "resume_enrichment")
    results = append_results(results, log or f"{work}/results")
    table = table or f"{work}/master"
    version = versions.write_version(RS.apply_results(master, results), table)
    # Applying the current results again is a no-op on the new version, so the resume state
    # read from it shows the written labels together with the run each came from.
    return RS.resume_state(versions.read_version(spark, table, version), results)


RESUME_ENRICHMENT_SQL = f"""
WITH cur AS ({_CURRENT}),
n AS (
  SELECT m.row_id,
         CASE WHEN cur.row_id IS NOT NULL THEN cur.label ELSE m.label END AS label,
         CASE WHEN cur.row_id IS NOT NULL THEN cur.report ELSE m.report END AS report,
         cur.run_id AS from_run
  FROM master_entries m LEFT JOIN cur ON m.row_id = cur.row_id)
SELECT row_id, label, report, from_run, {pending_sql()} AS queued FROM n
"""


def stale_results(spark: SparkSession, root: str) -> DataFrame:
    """Classified rows whose home page has a usable fetch newer than their result."""
    master, results = _inputs(spark, root)
    return RS.stale_results(master, results, read_table(spark, root, "site_pages"))


STALE_RESULTS_SQL = """
WITH cur AS (
  SELECT row_id, status, label, written_at FROM result_log
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY run_id DESC, batch_id DESC,
                             result_id DESC, status DESC, label DESC, written_at DESC) = 1),
f AS (
  SELECT url, max(fetched_at) AS last_fetch FROM site_pages
  WHERE http_status BETWEEN 200 AND 299 AND html IS NOT NULL GROUP BY url)
SELECT m.row_id, m.url, cur.label, cur.written_at, f.last_fetch
FROM master_entries m JOIN cur USING (row_id) JOIN f ON f.url = m.url
WHERE cur.status = 'ok' AND f.last_fetch > cur.written_at
"""


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each organization's fit labels moved between the last two runs."""
    return RS.label_drift(*_inputs(spark, root))


LABEL_DRIFT_SQL = f"""
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS nth
              FROM (SELECT DISTINCT run_id FROM result_log)),
latest AS (
  SELECT nth, row_id, label FROM result_log JOIN runs USING (run_id) WHERE nth <= 2
  QUALIFY row_number() OVER (PARTITION BY nth, row_id ORDER BY batch_id DESC, result_id DESC) = 1),
kept AS (SELECT nth, latest.label, {strip_sql('organization')} AS organization
         FROM latest JOIN master_entries m USING (row_id)
         WHERE latest.label IN ({sql_list(config.FIT_LABELS)})),
totals AS (SELECT organization, count_if(nth = 2) AS p, count_if(nth = 1) AS l FROM kept GROUP BY ALL),
counts AS (
  SELECT t.organization, f.label, t.p, t.l, count(*) FILTER (k.nth = 2) AS np, count(*) FILTER (k.nth = 1) AS nl
  FROM totals t CROSS JOIN (SELECT unnest([{sql_list(config.FIT_LABELS)}]) AS label) f
  LEFT JOIN kept k ON k.organization IS NOT DISTINCT FROM t.organization AND k.label = f.label
  GROUP BY ALL)
SELECT organization, label, CAST(np AS BIGINT) AS n_previous, CAST(nl AS BIGINT) AS n_last,
       np / nullif(p, 0) AS share_previous, nl / nullif(l, 0) AS share_last,
       nl / nullif(l, 0) - np / nullif(p, 0) AS shift
FROM counts
"""


def report_facts(spark: SparkSession, root: str) -> DataFrame:
    """Score, strengths, gaps and verdict of each stored report."""
    return reports.report_facts(read_table(spark, root, "master_entries"))
