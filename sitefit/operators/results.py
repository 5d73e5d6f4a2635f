"""Written results: the current result per row, write-back into the master, retry history.

The current result of a row is the one with the highest (run_id, batch_id, result_id);
write times never decide. ``max(struct(run_id, batch_id, result_id, ...))`` computes it as
a partial aggregate, and replayed copies of a result (same result_id, same values) cannot
change a maximum, so replays are harmless without a deduplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T

MASTER = list(config.MASTER_COLUMNS)


def current_results(results: DataFrame) -> DataFrame:
    """One row per row_id: the latest result by (run_id, batch_id, result_id)."""
    best = results.groupBy("row_id").agg(
        F.max(F.struct("run_id", "batch_id", "result_id", "status", "label", "report")).alias("r")
    )
    return best.select(
        "row_id", F.col("r.run_id").alias("run_id"), F.col("r.batch_id").alias("batch_id"),
        F.col("r.result_id").alias("result_id"), F.col("r.status").alias("status"),
        F.col("r.label").alias("label"), F.col("r.report").alias("report"),
    )


def _joined(master: DataFrame, results: DataFrame) -> DataFrame:
    cur = current_results(results).select(
        F.col("row_id").alias("__rid"), F.col("run_id").alias("__run"),
        F.col("label").alias("__label"), F.col("report").alias("__report"),
    )
    return master.join(cur, master["row_id"] == cur["__rid"], "left")


def apply_results(master: DataFrame, results: DataFrame) -> DataFrame:
    """Label and report of every row that has a result become the result's; nothing else changes."""
    j = _joined(master, results)
    has = F.col("__rid").isNotNull()
    out = []
    for c in MASTER:
        if c in ("label", "report"):
            out.append(F.when(has, F.col(f"__{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def resume_state(master: DataFrame, results: DataFrame) -> DataFrame:
    """The master after applying the latest results, with the run applied and the new queue flag."""
    j = _joined(master, results)
    has = F.col("__rid").isNotNull()
    label = F.when(has, F.col("__label")).otherwise(F.col("label"))
    report = F.when(has, F.col("__report")).otherwise(F.col("report"))
    return j.select(
        "row_id", label.alias("label"), report.alias("report"),
        F.col("__run").alias("from_run"), T.is_pending(label).alias("queued"),
    )


def master_change_report(master: DataFrame, results: DataFrame) -> DataFrame:
    """Rows whose label or report a write-back changes (null-safe comparison)."""
    j = _joined(master, results).where(F.col("__rid").isNotNull())
    label_changed = ~F.col("label").eqNullSafe(F.col("__label"))
    report_changed = ~F.col("report").eqNullSafe(F.col("__report"))
    return j.where(label_changed | report_changed).select(
        "row_id", F.col("label").alias("old_label"), F.col("__label").alias("new_label"),
        report_changed.alias("report_changed"),
    )


ERROR_STATUSES = ("fetch_error", "model_error")


def error_retry_history(results: DataFrame) -> DataFrame:
    """Rows that failed at least once: runs, failures, first failing run and current status."""
    unique = results.dropDuplicates(["result_id"])
    err = F.col("status").isin(list(ERROR_STATUSES))
    per_row = unique.groupBy("row_id").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.count_if(err).alias("n_errors"),
        F.min(F.when(err, F.col("run_id"))).alias("first_error_run"),
        F.max(F.struct("run_id", "batch_id", "result_id", "status")).alias("__cur"),
    )
    return per_row.where(F.col("n_errors") > 0).select(
        "row_id", "n_runs", "n_errors", "first_error_run",
        F.col("__cur.status").alias("last_status"),
    )


def stale_results(master: DataFrame, results: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Classified rows whose site was fetched again, usably, after their result was written.

    These rows carry a label computed from older pages: the queue for re-enrichment. The
    current result per row and the latest usable fetch per URL are both partial aggregates. A
    later failed fetch doesn't hide a usable one.
    """
    cur = results.groupBy("row_id").agg(F.max(F.struct(
        "run_id", "batch_id", "result_id", "status", "label", "written_at")).alias("r"))
    classified = cur.where(F.col("r.status") == "ok").select(
        "row_id", F.col("r.label").alias("label"), F.col("r.written_at").alias("written_at"))
    fetches = site_pages.where(T.http_ok("http_status", "html")).groupBy("url").agg(
        F.max("fetched_at").alias("last_fetch"))
    rows = master.select("row_id", "url").join(classified, "row_id").join(fetches, "url")
    return rows.where(F.col("last_fetch") > F.col("written_at")).select(
        "row_id", "url", "label", "written_at", "last_fetch")


def label_drift(master: DataFrame, results: DataFrame) -> DataFrame:
    """Per organization and fit label, counts and shares in the last two runs and their shift.

    The runs are the two highest run ids. An organization without results in one of them has
    no shares there and no shift.
    """
    runs = [r[0] for r in results.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    last, previous = (runs + [None, None])[:2]
    latest = results.where(F.col("run_id").isin(runs)).groupBy("run_id", "row_id").agg(
        F.max(F.struct("batch_id", "result_id", "label")).alias("r")).select("run_id", "row_id", "r.label")
    counted = latest.where(F.col("label").isin(*config.FIT_LABELS)).join(
        master.select("row_id", T.strip("organization").alias("organization")), "row_id")
    counts = [F.count_if((F.col("run_id") == F.lit(run)) & (F.col("label") == label)).alias(f"{name}{i}")
              for name, run in (("previous", previous), ("last", last)) for i, label in enumerate(config.FIT_LABELS)]
    each = [F.struct(F.lit(label).alias("label"), F.col(f"previous{i}").alias("n_previous"), F.col(f"last{i}").alias("n_last"))
            for i, label in enumerate(config.FIT_LABELS)]

    def total(name: str) -> F.Column:
        return F.expr(" + ".join(f"{name}{i}" for i in range(len(config.FIT_LABELS)))).alias(name)

    grouped = counted.groupBy("organization").agg(*counts).select(
        "organization", total("previous"), total("last"), F.inline(F.array(*each)))
    return grouped.select(
        "organization", "label", "n_previous", "n_last",
        F.try_divide("n_previous", "previous").alias("share_previous"),
        F.try_divide("n_last", "last").alias("share_last")).withColumn(
        "shift", F.col("share_last") - F.col("share_previous"))
