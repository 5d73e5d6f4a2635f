"""Jobs over the recorded model calls and the model fallback ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitefit import config
from sitefit.operators import models as M
from sitefit.plans.sql_text import defaulted_sql, parse_label_sql, quota_sql
from sitefit.sources.tables import read_table


def infer_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each row's model calls per run."""
    return M.infer_with_fallback(read_table(spark, root, "model_attempts"))


_ATTEMPTS = f"""
SELECT DISTINCT attempt_id, run_id, row_id, model_rank, model, response, error,
       response IS NOT NULL AS success, (error IS NOT NULL AND {quota_sql()}) AS quota
FROM model_attempts
"""

INFER_WITH_FALLBACK_SQL = f"""
WITH a AS ({_ATTEMPTS}),
g AS (
  SELECT run_id, row_id,
         min(CASE WHEN success THEN model_rank END) AS ok_rank,
         min(CASE WHEN quota THEN model_rank END) AS quota_rank,
         arg_max(error, model_rank) AS last_error
  FROM a GROUP BY run_id, row_id)
SELECT g.run_id, g.row_id,
       CASE WHEN ok_rank IS NOT NULL AND (quota_rank IS NULL OR ok_rank < quota_rank) THEN 'ok'
            WHEN quota_rank IS NOT NULL THEN 'deferred' ELSE 'model_error' END AS status,
       CAST(CASE WHEN ok_rank IS NOT NULL AND (quota_rank IS NULL OR ok_rank < quota_rank)
            THEN ok_rank END AS INTEGER) AS model_rank,
       CASE WHEN ok_rank IS NOT NULL AND (quota_rank IS NULL OR ok_rank < quota_rank)
              THEN (SELECT min(response) FROM a WHERE a.run_id = g.run_id AND a.row_id = g.row_id
                    AND a.model_rank = g.ok_rank AND a.success)
            WHEN quota_rank IS NOT NULL THEN NULL
            ELSE '{config.DEFAULT_ENRICH.all_failed_prefix}' || last_error END AS report
FROM g
"""


def quota_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the row where the quota stop happened."""
    return M.quota_cutoff(read_table(spark, root, "model_attempts"))


QUOTA_CUTOFF_SQL = f"""
WITH a AS ({_ATTEMPTS}),
r AS (SELECT run_id, row_id, bool_or(quota) AS q FROM a GROUP BY run_id, row_id),
c AS (SELECT run_id, min(row_id) AS cut FROM r WHERE q GROUP BY run_id)
SELECT r.run_id, r.row_id, (c.cut IS NULL OR r.row_id < c.cut) AS kept, c.cut AS cut_row_id
FROM r LEFT JOIN c ON r.run_id = c.run_id
"""


def parse_label(spark: SparkSession, root: str) -> DataFrame:
    """Fit label of each recorded model response."""
    return M.parse_attempt_labels(read_table(spark, root, "model_attempts"))


PARSE_LABEL_SQL = f"""
SELECT DISTINCT attempt_id, {parse_label_sql('response')} AS label,
       {defaulted_sql('response')} AS defaulted
FROM model_attempts WHERE response IS NOT NULL
"""


def model_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each model of the fallback ladder."""
    return M.model_usage_summary(
        read_table(spark, root, "model_attempts"), read_table(spark, root, "model_ladder")
    )


MODEL_USAGE_SUMMARY_SQL = f"""
WITH a AS ({_ATTEMPTS})
SELECT a.model_rank, l.model, count(*) AS attempts,
       CAST(count_if(success) AS BIGINT) AS successes,
       CAST(count_if(quota) AS BIGINT) AS quota_errors,
       CAST(count_if(NOT success AND NOT quota AND error IS NOT NULL) AS BIGINT) AS other_errors,
       count(DISTINCT row_id) AS rows
FROM a LEFT JOIN model_ladder l ON a.model_rank = l.model_rank
GROUP BY a.model_rank, l.model
"""
