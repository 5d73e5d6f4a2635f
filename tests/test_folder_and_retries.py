"""Raw CSV files in a folder, and the schedule of failed rows."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
from conftest import assert_same, rows_of

from sitefit.plans import ingest, streams
from sitefit.sources import versions
from sitefit.streaming.retries import RetrySchedule

MASTER = ("row_id long, name string, organization string, topics string, url string, email string, label string, "
          "report string, source_file string")


def test_a_folder_is_merged_run_after_run(spark, tmp_path):
    # Made-up drop files with different headers, one of them unreadable.
    drops, table = tmp_path / "drops", str(tmp_path / "master")
    (drops / "a").mkdir(parents=True)
    master = spark.createDataFrame([(7, "Ana", None, None, "http://ana", None, None, None, None)], MASTER)

    def run():
        rows = ingest.ingest_folder(spark, str(drops), master, table).collect()
        return sorted((r.row_id, r.name, r.url, r.source_file) for r in rows)

    (drops / "a" / "one.csv").write_text("Nome,Website\nAna 2,http://ana\nBia,http://bia\n")
    (drops / "two.csv").write_text("website;x,professor\nignored,Caio\n")
    (drops / "wide.csv").write_text("nome,website\na,b,c\n")
    (drops / "latin.csv").write_bytes(b"nome,website\n\xe9,http://e\n")
    (drops / "notes.txt").write_text("nome,website\nno,http://no\n")
    first = [(7, "Ana", "http://ana", None), (8, "Bia", "http://bia", "a/one.csv"), (9, "Caio", None, "two.csv")]
    assert run() == first and run() == first
    assert versions.list_versions(spark, table) == [1]
    rejects = {r.path: r.reason for r in spark.read.parquet(f"{table}-rejects").collect()}
    assert rejects == {"wide.csv": "too_many_fields", "latin.csv": "unparsable"}

    (drops / "a" / "one.csv").write_text("Nome,Website\nDuda,http://duda\nBia 2,http://bia\n")
    assert run() == [*first, (10, "Duda", "http://duda", "a/one.csv")]
    assert versions.list_versions(spark, table) == [1, 2]


def test_retries_match_their_definition_after_restarts(spark, root, odd_root, tmp_path):
    for tables in (root, odd_root):
        assert_same(streams.stream_retries(spark, tables), tables, streams.STREAM_RETRIES_SQL)
    results = pq.read_table(f"{root}/result_log.parquet")
    folder, work = tmp_path / "tables" / "result_log.parquet", str(tmp_path / "work")
    folder.mkdir(parents=True)
    half = results.num_rows // 2
    pq.write_table(results.slice(half), folder / "0.parquet")  # the later results arrive first
    streams.stream_retries(spark, str(tmp_path / "tables"), work)
    pq.write_table(results.slice(0, half + 9), folder / "1.parquet")
    got = streams.stream_retries(spark, str(tmp_path / "tables"), work)
    assert_same(got, root, streams.STREAM_RETRIES_SQL)


def test_only_failed_rows_come_back_once_their_delay_is_over(spark, tmp_path):
    at = datetime(2024, 1, 1)
    rows = [(k, run, 1, 10 * run + k, "x", label, at) for k, labels in enumerate([["Erro"], ["Erro"] * 4, ["Erro", "Fit Alto"], ["Fit Alto", "N/A"]])
            for run, label in enumerate(labels)]
    folder = str(tmp_path / "results")
    spark.createDataFrame(rows, "row_id long, run_id long, batch_id long, result_id long, status string, label string, "
                                "written_at timestamp").write.parquet(folder)
    retries = RetrySchedule(str(tmp_path / "updates"), timedelta(hours=1), timedelta(hours=6))
    source = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    assert retries.schedule(spark).count() == 0
    retries.start(source, str(tmp_path / "checkpoint")).awaitTermination()
    assert {r.row_id: (r.failures, r.retry_at - at) for r in retries.schedule(spark).collect()} == {
        0: (1, timedelta(hours=1)), 1: (4, timedelta(hours=6)), 3: (1, timedelta(hours=1))}
    assert rows_of(retries.due(spark, at + timedelta(hours=2)).select("row_id")) == [(0,), (3,)]


def test_a_run_over_few_new_files_starts_few_jobs(spark, tmp_path):
    # Made-up drop files; what a run costs is mostly the start of its jobs.
    (tmp_path / "drops").mkdir()
    master = spark.createDataFrame([(1, "Ana", None, None, "http://ana", None, None, None, None)], MASTER)
    jobs = []
    for k in range(3):
        (tmp_path / "drops" / f"{k}.csv").write_text(f"nome,website\nBia,http://b{k}\n")
        spark.sparkContext.setJobGroup(f"run {k} of {tmp_path}", "")
        assert ingest.ingest_folder(spark, str(tmp_path / "drops"), master, str(tmp_path / "master")).count() == k + 2
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"run {k} of {tmp_path}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(jobs) <= 25, jobs
