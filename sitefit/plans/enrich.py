"""Enrichment jobs: gate, prompts, outcome resolution, and the write-back of a whole run.

``enrich_pending`` is the end-to-end job: crawl the pending crawlable rows' sites, gate the
documents, ask the backend (recorded calls by default, or a live model ladder), append the
run's results per batch, and write the master with the results applied as a new version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as TX
from sitefit.operators import enrich as E
from sitefit.operators import results as RS
from sitefit.operators.fetch import LiveFetcher
from sitefit.plans.crawl import Crawl, site_pages
from sitefit.sources import versions
from sitefit.sources.tables import materialize, new_work_dir, path_exists, read_table

RESULTS_SCHEMA = ("result_id long, row_id long, status string, label string, report string, "
                  "written_at timestamp, base_version int, run_id int, batch_id int")
WRITTEN_STATUSES = ("ok", "fetch_error", "gated", "model_error")


@dataclass
class ResultLog:
    """Results of enrichment runs under ``path``, in a folder per run and batch that is only ever added.

    Each result names the master version it was computed from and is applied to that version
    alone. So a version that has taken in its results, or was reset since, never gets them again.
    """

    spark: SparkSession
    path: str

    def rows(self) -> DataFrame:
        """All results, and the rows at which runs stopped (status 'deferred')."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RESULTS_SCHEMA)
        return self.spark.read.schema(RESULTS_SCHEMA).parquet(self.path)

    def since(self, version: int) -> DataFrame:
        """The results to apply to a master version."""
        return self.rows().where((F.col("base_version") == version) & (F.col("status") != "deferred"))

    def next_run(self) -> int:
        return versions.next_number(self.spark, self.path, "run_id")

    def add(self, resolved: DataFrame, run_id: int, base_version: int) -> None:
        """Keep a batch's results."""
        run = f"{self.path}/run_id={run_id}"
        batch_id = versions.next_number(self.spark, run, "batch_id")
        written_at = datetime.now(timezone.utc).replace(tzinfo=None)
        resolved.where(F.col("status").isin(*WRITTEN_STATUSES, "deferred")).select(
            F.col("row_id").alias("result_id"), "row_id", "status", "label", "report",
            F.lit(written_at).alias("written_at"), F.lit(base_version).alias("base_version"),
        ).write.mode("errorifexists").parquet(f"{run}/batch_id={batch_id}")


def run_batches(log: ResultLog, run_id: int, base_version: int, rows: DataFrame, requests: DataFrame,
                backend, batches: int, work: str) -> DataFrame:
    """Ask the model about ``rows`` in table order, batch by batch, and keep each batch's results.

    ``rows`` are stored ``site_outcomes``, ``requests`` what the backend needs of those that a
    model must judge. The first deferred row ends the run: no later batch starts, and if the
    backend asks row by row, later rows of the batch stay as they are too. Returns ``row_id``
    and ``status`` of the rows that the run reached.
    """
    cuts = rows.agg(F.percentile_approx("row_id", [k / batches for k in range(1, batches)] or [1.0])).first()[0]
    bounds = [None, *(cuts or [])[:batches - 1], None]
    reached = None
    for batch, (low, high) in enumerate(zip(bounds, bounds[1:])):
        inside = F.lit(True)
        if low is not None:
            inside = inside & (F.col("row_id") > low)
        if high is not None:
            inside = inside & (F.col("row_id") <= high)
        # Model calls have side effects and cost money: their outcomes are written before any reuse.
        resolved = materialize(
            E.with_model_outcomes(rows.where(inside), backend.outcomes(requests.where(inside))), f"{work}/{run_id}/{batch}")
        stop = resolved.where("status = 'deferred'").agg(F.min("row_id")).first()[0]
        if stop is not None and getattr(backend, "serial", False):
            resolved = resolved.where(F.col("row_id") <= stop)
        log.add(resolved, run_id, base_version)
        found = resolved.select("row_id", "status")
        reached = found if reached is None else reached.unionByName(found)
        if stop is not None:
            break
    return reached


def gate_content(spark: SparkSession, root: str, backend_configured: bool = True) -> DataFrame:
    """Site documents that are not sent to the model."""
    return E.gate_content(Crawl.from_root(spark, root).documents, backend_configured)


def build_prompt(spark: SparkSession, root: str, profile_id: int = 1) -> DataFrame:
    """The model prompt of each document that passes the gate."""
    docs = Crawl.from_root(spark, root).documents
    return E.build_prompt(docs, read_table(spark, root, "candidate_profiles"), profile_id) \
        .select("url", "doc_chars_used", "prompt")


def _pending_rows(crawl: Crawl) -> DataFrame:
    return crawl.master.where(TX.is_pending("label")).select("row_id", "url", "label", "report")


def resolve_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Final status, label and report of every pending row, from recorded model calls."""
    crawl = Crawl.from_root(spark, root)
    pending = _pending_rows(crawl)
    backend = E.RecordedModelCalls(read_table(spark, root, "model_attempts"))
    return E.resolve_outcome(pending, crawl.fetched, crawl.documents, backend.outcomes(pending))


def requests_for(pending: DataFrame, documents: DataFrame, profiles: DataFrame,
                 profile_id: int = 1) -> DataFrame:
    """One model request per pending row whose site document passes the gate."""
    prompts = E.build_prompt(documents, profiles, profile_id).select(
        F.col("url").alias("__url"), "prompt")
    return pending.join(prompts, pending["url"] == prompts["__url"]).select("row_id", "prompt")


def enrich_pending(spark: SparkSession, root: str, backend=None, table: str | None = None,
                   results_dir: str | None = None, profile_id: int = 1, batches: int = 1,
                   fetcher: LiveFetcher | None = None, pages_dir: str | None = None) -> DataFrame:
    """Crawl, gate, classify and write back every pending crawlable row.

    The job continues from the latest version in ``table`` and from the results in
    ``results_dir`` that this version lacks, so finished rows are neither crawled nor sent to
    the model again, unless they were reset. Results are saved after each of ``batches`` parts
    of the work: a stopped run loses one part at most. With a ``fetcher``, pages are requested
    and kept in ``pages_dir``; without one, they come from the stored fetch log.

    Output: the new master version, with ``status`` (this run's outcome; null for rows that
    were not pending or that a quota stop left for the next run). Rows that are skipped,
    deferred or not attempted keep their values and stay pending.
    """
    work = new_work_dir(spark, "enrich")
    table, log = table or f"{work}/master", ResultLog(spark, results_dir or f"{work}/results")
    base = versions.latest_version(spark, table) or 0
    master = versions.read_version(spark, table, base) if base else read_table(spark, root, "master_entries")
    master = materialize(RS.apply_results(master, log.since(base)), f"{work}/resumed")
    waiting = master.where(TX.is_pending("label"))
    crawl = Crawl(spark, waiting, site_pages(spark, root, waiting, fetcher, pages_dir))
    rows = materialize(E.site_outcomes(_pending_rows(crawl), crawl.fetched, crawl.documents), f"{work}/rows")
    requests = rows.where("status IS NULL")
    if backend is None:
        backend = E.RecordedModelCalls(read_table(spark, root, "model_attempts"))
    else:
        requests = requests_for(requests, crawl.documents, read_table(spark, root, "candidate_profiles"), profile_id)
    status = run_batches(log, log.next_run(), base, rows, requests, backend, batches, f"{work}/resolved")
    version = versions.write_version(RS.apply_results(master, log.since(base)), table)
    return versions.read_version(spark, table, version).join(status, "row_id", "left")


def _labelled_pages(crawl: Crawl) -> DataFrame:
    """Master rows with their home page's clean text, for rows whose fetch was usable."""
    pages = crawl.home.select(F.col("url").alias("__url"), "text")
    return crawl.master.join(pages, crawl.master["url"] == pages["__url"])


def classify_fit_local(spark: SparkSession, root: str) -> DataFrame:
    """Predict the fit label of crawlable pending rows from their home page, trained on
    the rows that already have a final label."""
    from sitefit.operators import classify as K

    crawl = Crawl.from_root(spark, root)
    rows = _labelled_pages(crawl)
    training = rows.where(F.col("label").isin(list(config.FIT_LABELS))).select("text", "label")
    model = K.train(training)
    targets = rows.where(TX.is_pending("label") & TX.is_crawlable("url")).select("row_id", "text")
    return K.predict(model, targets, ["row_id"])
