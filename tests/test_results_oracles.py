"""Model-call and result jobs against their DuckDB reference SQL."""

import pytest

from conftest import assert_same
from sitefit.plans import models as M
from sitefit.plans import results as RS

PAIRS = [
    (M.infer_with_fallback, M.INFER_WITH_FALLBACK_SQL),
    (M.quota_cutoff, M.QUOTA_CUTOFF_SQL),
    (M.parse_label, M.PARSE_LABEL_SQL),
    (M.model_usage_summary, M.MODEL_USAGE_SUMMARY_SQL),
    (RS.apply_results, RS.APPLY_RESULTS_SQL),
    (RS.master_change_report, RS.MASTER_CHANGE_REPORT_SQL),
    (RS.error_retry_history, RS.ERROR_RETRY_HISTORY_SQL),
    (RS.resume_enrichment, RS.RESUME_ENRICHMENT_SQL),
    (RS.stale_results, RS.STALE_RESULTS_SQL),
    (RS.label_drift, RS.LABEL_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, root, odd_root, job, sql):
    assert_same(job(spark, root), root, sql)
    assert_same(job(spark, odd_root), odd_root, sql)
