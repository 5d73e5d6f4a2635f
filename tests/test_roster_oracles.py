"""Roster and explorer jobs against their DuckDB reference SQL, on sf0.01 and the odd tables."""

import pytest

from conftest import assert_same, rows_of
from sitefit.plans import explore as X
from sitefit.plans import roster as R

PAIRS = [
    (R.select_pending, R.SELECT_PENDING_SQL),
    (R.crawlable_pending, R.CRAWLABLE_PENDING_SQL),
    (R.next_work_batch, R.NEXT_WORK_BATCH_SQL),
    (R.url_keys, R.URL_KEYS_SQL),
    (R.dedup_keep_first, R.DEDUP_KEEP_FIRST_SQL),
    (R.dedup_keep_last, R.DEDUP_KEEP_LAST_SQL),
    (R.topic_fit_summary, R.TOPIC_FIT_SUMMARY_SQL),
    (R.scrub_legacy_labels, R.SCRUB_LEGACY_LABELS_SQL),
    (R.cascade_clear_reports, R.CASCADE_CLEAR_REPORTS_SQL),
    (R.label_state_counts, R.LABEL_STATE_COUNTS_SQL),
    (R.duplicate_site_groups, R.DUPLICATE_SITE_GROUPS_SQL),
    (R.label_report_audit, R.LABEL_REPORT_AUDIT_SQL),
    (X.filter_labels, X.FILTER_LABELS_SQL),
    (X.filter_topics, X.FILTER_TOPICS_SQL),
    (X.filter_organizations, X.FILTER_ORGANIZATIONS_SQL),
    (X.explore_roster, X.EXPLORE_ROSTER_SQL),
    (X.label_facet, X.LABEL_FACET_SQL),
    (X.topic_facet, X.TOPIC_FACET_SQL),
    (X.organization_facet, X.ORGANIZATION_FACET_SQL),
    (X.topic_label_matrix, X.TOPIC_LABEL_MATRIX_SQL),
    (X.fit_metrics, X.FIT_METRICS_SQL),
    (X.fit_metrics_by_organization, X.FIT_METRICS_BY_ORGANIZATION_SQL),
    (X.distinct_names, X.DISTINCT_NAMES_SQL),
    (X.detail_lookup, X.DETAIL_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, root, odd_root, job, sql):
    assert_same(job(spark, root), root, sql)
    assert_same(job(spark, odd_root), odd_root, sql)


def test_approx_distinct_sites_within_tolerance(spark, root):
    got = {(r[0], r[1]): r[2] for r in rows_of(R.approx_distinct_sites(spark, root))}
    from conftest import sql_rows
    want = {(r[0], r[1]): r[2] for r in sql_rows(root, R.APPROX_DISTINCT_SITES_SQL)}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)
