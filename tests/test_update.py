"""The update job against a plain loop over rows; live runs with scripted clients."""

import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions.text import is_pending
from sitefit.operators import enrich as E
from sitefit.operators import models as M
from sitefit.operators.fetch import LiveFetcher
from sitefit.plans import crawl as CP
from sitefit.plans import enrich as N
from sitefit.plans import ingest, maintenance, update
from sitefit.sources import versions

# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def row_by_row(spark, root):
    """What the recorded runs make of the merged master, one run and one row after the other."""
    master = {r["row_id"]: r.asDict() for r in ingest.ingest_drop_files(spark, root).collect()}
    known = {r[0] for r in spark.read.parquet(f"{root}/master_entries.parquet").select("row_id").collect()}
    pending = {r[0] for r in spark.createDataFrame(
        [(i, r["label"]) for i, r in master.items()], "row_id long, label string").where(is_pending("label")).collect()}
    merged = spark.createDataFrame(
        [(i, *(r[c] for c in config.MASTER_COLUMNS[1:])) for i, r in master.items()],
        "row_id long, " + ", ".join(f"{c} string" for c in config.MASTER_COLUMNS[1:]))
    crawl = CP.Crawl(spark, merged, spark.read.parquet(f"{root}/site_pages.parquet"))
    documents = {r["url"]: r["document"] for r in crawl.documents.collect()}
    outcomes = {(r["run_id"], r["row_id"]): r for r in M.infer_with_fallback(
        spark.read.parquet(f"{root}/model_attempts.parquet")).collect()}
    for r in master.values():
        r.update(asked_runs=0, finished_run=None)
    for run in sorted({run for run, _ in outcomes}):
        for i in sorted(pending):
            row = master[i]
            if not row["url"] or "http" not in row["url"]:
                continue
            document = documents[row["url"]]
            if document is None:
                row.update(label="Erro", report="Erro ao acessar site")
            elif len(document) < 50:
                row.update(label="N/A", report=config.DEFAULT_ENRICH.thin_report)
            elif i in known and (found := outcomes.get((run, i))):
                row["asked_runs"] += 1
                if found["status"] == "deferred":
                    break
                if found["status"] == "model_error":
                    row.update(label="Erro", report=found["report"])
                else:
                    text = found["report"].lower()
                    label = next((label for phrase, label in config.LABEL_PHRASES if phrase in text), "Fit Baixo")
                    row.update(label=label, report=found["report"], finished_run=run)
                    pending.discard(i)
    return master


@pytest.fixture(scope="module")
def expected(spark, root):
    return row_by_row(spark, root)


def assert_expected(got, expected):
    rows = got.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row.asDict() == expected[row["row_id"]]


def test_replayed_runs_equal_a_loop_over_rows(spark, root, expected):
    assert Counter(r["asked_runs"] for r in expected.values()).keys() >= {0, 1, 2}
    assert_expected(update.update_roster(spark, root), expected)


def test_a_stopped_replay_continues_and_a_finished_one_changes_nothing(spark, root, expected, tmp_path, monkeypatch):
    places = {"table": str(tmp_path / "master"), "results_dir": str(tmp_path / "results")}
    add, calls = N.ResultLog.add, []

    def stopping(log, *args):
        calls.append(args)
        if len(calls) == 6:
            raise RuntimeError("stopped")
        add(log, *args)

    monkeypatch.setattr(N.ResultLog, "add", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        update.update_roster(spark, root, batches=2, **places)
    assert_expected(update.update_roster(spark, root, batches=2, **places), expected)
    written = versions.list_versions(spark, places["table"])
    assert_expected(update.update_roster(spark, root, **places), expected)
    assert versions.list_versions(spark, places["table"]) == written


def live_tables(spark, tmp_path, n=12):
    """A made-up roster whose people all have a site of their own, and no drop files."""
    rows = [(i, f"name {i}", "org", "ml", f"http://h{i % 3}.test/{i}", None, None, None, "f") for i in range(1, n + 1)]
    root = str(tmp_path / "tables")
    spark.createDataFrame(rows, "row_id long, name string, organization string, topics string, url string, "
                          "email string, label string, report string, source_file string").write.parquet(f"{root}/master_entries.parquet")
    spark.createDataFrame([], "file_id long, path string, kind string, batch long, arrived_at timestamp, body string"
                          ).write.parquet(f"{root}/csv_files.parquet")
    spark.createDataFrame([(1, "a profile")], "profile_id long, profile_text string").write.parquet(f"{root}/candidate_profiles.parquet")
    return root


def web(folder, broken=()):
    """A made-up web: each page links to a shared page; every request is noted in ``folder``."""
    def client():
        def get(url):
            import os
            import uuid
            os.makedirs(folder, exist_ok=True)
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as note:
                note.write(url)
            if url in broken:
                raise TimeoutError("no answer")
            return 200, f"<p>{url} {'words ' * 60}</p><a href='http://shared.test/lab'>research lab</a>"
        return get
    return client


def requested(folder):
    return Counter(note.read_text() for note in folder.iterdir()) if folder.exists() else Counter()


def model(folder, quota_at=None):
    """A made-up model that answers every prompt until it meets ``quota_at`` in one."""
    def client():
        def ask(name, prompt):
            import os
            import re
            import uuid
            os.makedirs(folder, exist_ok=True)
            url = re.search(r"HOME PAGE \((.*?)\)", prompt)[1]
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as note:
                note.write(url)
            if url == quota_at:
                raise RuntimeError("429 too many requests")
            return "Fit Alto"
        return ask
    return client


def test_a_live_run_fetches_once_stops_at_the_quota_and_continues(spark, tmp_path):
    root = live_tables(spark, tmp_path)
    places = {"table": str(tmp_path / "master"), "results_dir": str(tmp_path / "results"), "pages_dir": str(tmp_path / "pages")}
    fetcher = LiveFetcher(web(str(tmp_path / "gets"), {"http://h2.test/2"}), queues=2)
    ladder = E.LiveModelLadder(model(str(tmp_path / "asks"), "http://h1.test/7"), ["m1", "m2"], callers=1)
    got = {r["row_id"]: r for r in update.update_roster(spark, root, ladder, fetcher, batches=4, **places).collect()}
    assert [got[i]["label"] for i in range(1, 13)] == ["Fit Alto", "Erro", *["Fit Alto"] * 4, *[None] * 6]
    assert [got[i]["asked_runs"] for i in range(1, 13)] == [1, 0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]
    gets = requested(tmp_path / "gets")
    assert set(gets.values()) == {1} and len(gets) == 13 and "http://shared.test/lab" in gets
    asks = requested(tmp_path / "asks")
    assert sum(asks.values()) == 6

    ladder = E.LiveModelLadder(model(str(tmp_path / "asks2")), ["m1"], callers=1)
    fetcher = LiveFetcher(web(str(tmp_path / "gets2")), queues=2)
    again = {r["row_id"]: r for r in update.update_roster(spark, root, ladder, fetcher, **places).collect()}
    assert {r["label"] for r in again.values()} == {"Fit Alto"}
    assert requested(tmp_path / "gets2") == {"http://h2.test/2": 1}
    assert requested(tmp_path / "asks2").keys() == {f"http://h{i % 3}.test/{i}" for i in (2, 7, 8, 9, 10, 11, 12)}
    assert again[7]["asked_runs"] == 2 and again[7]["finished_run"] == 2


def test_no_batch_starts_after_a_quota_error_and_a_reset_counts(spark, tmp_path):
    root = live_tables(spark, tmp_path)
    places = {"table": str(tmp_path / "master"), "results_dir": str(tmp_path / "results"), "pages_dir": str(tmp_path / "pages")}
    fetcher = LiveFetcher(web(str(tmp_path / "gets")))
    ladder = E.LiveModelLadder(model(str(tmp_path / "asks"), "http://h1.test/4"), ["m1"], callers=1)
    N.enrich_pending(spark, root, ladder, batches=6, fetcher=fetcher, **places)
    assert sum(requested(tmp_path / "asks").values()) == 4
    maintenance.reset_results(spark, root, places["table"])
    ladder = E.LiveModelLadder(model(str(tmp_path / "asks2")), ["m1"])
    out = N.enrich_pending(spark, root, ladder, fetcher=fetcher, **places)
    assert out.where(F.col("status") == "ok").count() == 12
    assert sum(requested(tmp_path / "asks2").values()) == 12
    assert set(requested(tmp_path / "gets").values()) == {1}


def test_a_live_crawl_equals_one_over_its_pages(spark, tmp_path):
    root = live_tables(spark, tmp_path)
    fetcher = LiveFetcher(web(str(tmp_path / "gets")), pause_seconds=0.05)
    got = {r["url"]: r for r in CP.crawl_sites(spark, root, fetcher, str(tmp_path / "pages")).collect()}
    assert len(got) == 12
    assert {r["n_subpages"] for r in got.values()} == {1}
    assert all("Link: http://shared.test/lab" in r["document"] for r in got.values())
