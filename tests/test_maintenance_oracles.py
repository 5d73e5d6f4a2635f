"""Snapshot, reset, CSV export and the two keyed streams against their DuckDB reference SQL."""

import pytest

from conftest import assert_same
from sitefit.plans import maintenance as MT
from sitefit.plans import streams as ST

PAIRS = [
    (MT.snapshot_master, MT.SNAPSHOT_MASTER_SQL),
    (MT.reset_results, MT.RESET_RESULTS_SQL),
    (MT.export_master_csv, MT.EXPORT_MASTER_CSV_SQL),
    (ST.stream_page_cache, ST.STREAM_PAGE_CACHE_SQL),
    (ST.stream_backlog_counts, ST.STREAM_BACKLOG_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, root, odd_root, job, sql):
    assert_same(job(spark, root), root, sql)
    assert_same(job(spark, odd_root), odd_root, sql)
