"""Writes that were interrupted or repeated leave complete, correct tables."""

import os
from datetime import datetime

from sitefit.plans.results import append_results
from sitefit.sources import versions
from sitefit.sources.tables import new_work_dir
from sitefit.streaming.page_cache import PageCache

FETCHES = "url string, page_id long, fetched_at timestamp, http_status int, html string"


def test_an_unfinished_version_blocks_no_later_write(spark, tmp_path):
    table = str(tmp_path / "table")
    assert versions.write_version(spark.range(3), table) == 1
    os.makedirs(f"{table}/v=2/_temporary")
    assert versions.write_version(spark.range(5), table) == 3
    assert versions.list_versions(spark, table) == [1, 3]
    assert versions.read_version(spark, table).count() == 5


def test_a_replayed_batch_loses_no_page(spark, tmp_path):
    cache = PageCache(str(tmp_path / "cache"))
    fetch = lambda url, n: (url, n, datetime(2024, 1, n), 200, f"page {n}")
    first = spark.createDataFrame([fetch("a", 1), fetch("b", 1)], FETCHES)
    second = spark.createDataFrame([fetch("a", 2)], FETCHES)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        cache.process_batch(batch, batch_id)
    assert {r["url"]: r["page_id"] for r in cache.current(spark).collect()} == {"a": 2, "b": 1}


def test_added_rows_are_written_alone(spark):
    table = new_work_dir(spark, "growing") + "/table"
    start, rows = spark.range(1000).toDF("n"), spark.range(1000, 1010).toDF("n")
    assert versions.append_version(rows, table, start) == 1
    assert versions.append_version(spark.range(1010, 1020).toDF("n"), table, start) == 2
    assert spark.read.parquet(versions.version_folders(spark, table, 2)[0]).count() == 10
    assert [versions.read_version(spark, table, v).count() for v in (1, 2)] == [1010, 1020]
    # A stopped write leaves its folder; the next version passes it over.
    spark.range(5).toDF("n").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v=3-after-2")
    assert versions.append_version(spark.range(1020, 1021).toDF("n"), table, start) == 4
    assert sorted(r.n for r in versions.read_version(spark, table).collect()) == list(range(1021))


def test_many_small_additions_end_in_a_whole_version(spark, monkeypatch):
    monkeypatch.setattr(versions, "MOST_FOLDERS", 2)
    table = new_work_dir(spark, "growing") + "/table"
    for k in range(4):
        versions.append_version(spark.range(k, k + 1), table, spark.range(0))
    assert [len(versions.version_folders(spark, table, v)) for v in (1, 2, 3, 4)] == [1, 2, 1, 2]
    assert [versions.read_version(spark, table, v).count() for v in (1, 2, 3, 4)] == [1, 2, 3, 4]


def test_results_are_appended_once(spark):
    # Made-up results: the second delivery repeats the first batch and brings another.
    schema = "result_id long, row_id long, run_id int, batch_id int, label string"
    log = new_work_dir(spark, "results")
    first = [(1, 7, 1, 1, "High"), (2, 8, 1, 1, None), (2, 8, 1, 1, None)]
    assert append_results(spark.createDataFrame(first, schema), log).count() == 2
    for _ in range(2):
        stored = append_results(spark.createDataFrame([*first, (3, 8, 1, 2, "Low")], schema), log)
        assert sorted(map(tuple, stored.collect())) == [(1, 7, 1, 1, "High"), (2, 8, 1, 1, None), (3, 8, 1, 2, "Low")]
    assert len(spark.read.parquet(f"{log}/run_id=1/batch_id=2").collect()) == 1
