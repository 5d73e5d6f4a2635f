"""Keeping the roster up to date, run after run: intake of new people, then enrichment of pending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as TX
from sitefit.operators import enrich as E
from sitefit.operators import ingest as I
from sitefit.operators import results as RS
from sitefit.operators.fetch import LiveFetcher
from sitefit.plans.crawl import Crawl, site_pages
from sitefit.plans.enrich import ResultLog, requests_for, run_batches
from sitefit.plans.ingest import drop_records
from sitefit.sources import versions
from sitefit.sources.tables import materialize, new_work_dir, read_table

MERGED_COLUMNS = (*config.MASTER_COLUMNS, "is_new")
ASKED_STATUSES = ("ok", "model_error", "deferred")


def take_in(spark: SparkSession, root: str, table: str, work: str) -> tuple[DataFrame, int]:
    """The latest master with the drop files' new rows, and its version (0 if none is stored yet)."""
    version = versions.latest_version(spark, table) or 0
    if version:
        master = versions.read_version(spark, table, version).select(*MERGED_COLUMNS)
    else:
        master = read_table(spark, root, "master_entries").withColumn("is_new", F.lit(False))
    added = materialize(I.new_rows(master, drop_records(spark, root)), f"{work}/added")
    if added.isEmpty():
        return master, version
    version = versions.append_version(added, table, master.select(*MERGED_COLUMNS))
    return versions.read_version(spark, table, version), version


def unfinished_runs(attempts: DataFrame, log: ResultLog) -> list[int]:
    """Recorded runs still to be replayed, in order; the last one replayed unless a quota stop ended it."""
    done = log.rows()
    last = done.agg(F.max("run_id")).first()[0] or 0
    stopped = last and not done.where((F.col("run_id") == last) & (F.col("status") == "deferred")).isEmpty()
    runs = attempts.where(F.col("run_id") >= last + int(bool(stopped))).select("run_id").distinct()
    return sorted(r[0] for r in runs.collect())


def update_roster(spark: SparkSession, root: str, backend=None, fetcher: LiveFetcher | None = None,
                  table: str | None = None, results_dir: str | None = None, pages_dir: str | None = None,
                  profile_id: int = 1, batches: int = 1) -> DataFrame:
    """Merge the drop files into the master, then crawl and classify every pending row.

    With a ``backend``, this is one run: it asks the model about each pending row in table order
    and stops at the first quota error. Without one, the recorded runs of ``model_attempts`` are
    replayed, each over the master that the one before left. Finished rows are never asked about
    again. ``fetcher`` requests live pages; by default pages come from the stored fetch log.

    Results are saved after each of a run's ``batches``. Called again with the same ``table``,
    ``results_dir`` and ``pages_dir``, the job continues after the last saved batch.

    Returns the new master with ``asked_runs``, the runs in which the model was asked about the
    row, and ``finished_run``, the run that classified it, both over all runs in ``results_dir``.
    """
    work = new_work_dir(spark, "update")
    table, log = table or f"{work}/master", ResultLog(spark, results_dir or f"{work}/results")
    master, base = take_in(spark, root, table, work)
    waiting = materialize(
        RS.apply_results(master, log.since(base)).where(TX.is_pending("label")), f"{work}/waiting")
    crawl = Crawl(spark, waiting, site_pages(spark, root, waiting, fetcher, pages_dir))
    documents = materialize(crawl.documents, f"{work}/documents") if backend else crawl.documents
    rows = materialize(E.site_outcomes(waiting.select("row_id", "url", "label", "report"), crawl.fetched, documents),
                       f"{work}/rows")

    if backend:
        requests = requests_for(rows.where("status IS NULL"), documents, read_table(spark, root, "candidate_profiles"), profile_id)
        run_batches(log, log.next_run(), base, rows, requests, backend, batches, f"{work}/resolved")
    else:
        # Attempts for rows that the stored master lacks belong to no row, also if a new row has that id.
        attempts = read_table(spark, root, "model_attempts").join(
            read_table(spark, root, "master_entries").select("row_id"), "row_id", "left_semi")
        attempts = materialize(attempts, f"{work}/attempts")
        for run_id in unfinished_runs(attempts, log):
            over = log.rows().where((F.col("status") == "ok") & (F.col("base_version") == base)
                                    | (F.col("run_id") == run_id)).select("row_id")
            left = materialize(rows.join(over, "row_id", "left_anti"), f"{work}/left/{run_id}")
            run_batches(log, run_id, base, left, left.where("status IS NULL"), E.RecordedRun(attempts, run_id),
                        batches, f"{work}/resolved")

    asked = log.rows().groupBy("row_id").agg(
        F.countDistinct(F.when(F.col("status").isin(*ASKED_STATUSES), F.col("run_id"))).alias("asked_runs"),
        F.max(F.when(F.col("status") == "ok", F.col("run_id"))).cast("long").alias("finished_run"))
    # Label and report of the new version; a row's other columns are those of the master.
    updated = RS.apply_results(master, log.since(base)).join(master.select("row_id", "is_new"), "row_id")
    updated = updated.join(asked, "row_id", "left").select(
        *MERGED_COLUMNS, F.coalesce("asked_runs", F.lit(0)).alias("asked_runs"), "finished_run")
    if log.since(base).isEmpty():
        return updated
    return versions.read_version(spark, table, versions.write_version(updated, table))
