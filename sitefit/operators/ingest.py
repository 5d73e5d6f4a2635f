"""From delivered CSV files to the master: consolidation, legacy-grade cleaning, drop merges.

Record order is (path, position). A record's global rank in that order is its file's
offset (the record count of all earlier paths, summed over range partitions of the per-file
counts) plus its position, so no step needs a window over all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T
from sitefit.functions.ranking import rank_sorted, total_before
from sitefit.sources import csv_bodies as CB
from sitefit.sources.tables import materialize, new_work_dir

ROSTER = list(config.ROSTER_COLUMNS)
#: So many rows are numbered faster in one task than over several jobs.
FEW_ROWS = 10_000


def with_global_order(recs: DataFrame, order_col: str = "path", out: str = "ord") -> DataFrame:
    """Add ``out`` = 1-based rank of each record in (``order_col``, pos) order."""
    per_file = recs.groupBy(F.col(order_col).alias("__file")).agg(F.max("pos").alias("__n"))
    offsets = total_before(per_file, "__file", "__n", "__off").drop("__n")
    j = recs.join(offsets, recs[order_col] == offsets["__file"])
    return j.withColumn(out, (F.col("__off") + F.col("pos")).cast("long")).drop("__file", "__off")


def consolidate(legacy: DataFrame) -> DataFrame:
    """Keep the last record per normalized URL, with its global rank ``ord``."""
    ranked = with_global_order(legacy)
    packed = F.struct("ord", "path", *ROSTER)
    last = ranked.groupBy(T.url_key("url").alias("__key")).agg(F.max(packed).alias("r"))
    return last.select(
        F.col("r.ord").alias("ord"), F.col("r.path").alias("source_file"),
        *[F.col(f"r.{c}").alias(c) for c in ROSTER],
    )


def consolidation_audit(legacy_files: DataFrame, legacy: DataFrame, kept: DataFrame) -> DataFrame:
    """Per readable legacy file and in total: records read, duplicates removed, kept."""
    readable = legacy_files.where(F.col("reason").isNull()).select("path")
    read = legacy.groupBy("path").agg(F.count(F.lit(1)).alias("rows_read"))
    survived = kept.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("kept"))
    per_file = (
        readable.join(read, "path", "left").join(survived, "path", "left")
        .select("path", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                F.coalesce("kept", F.lit(0)).alias("kept"))
    )
    total = per_file.agg(
        F.lit(None).cast("string").alias("path"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "kept")])
    return per_file.unionByName(total).select(
        "path", "rows_read", (F.col("rows_read") - F.col("kept")).alias("duplicates_removed"), "kept")


def clean_legacy_grades(legacy: DataFrame, grades=config.LEGACY_GRADES) -> DataFrame:
    """Null legacy grades in the first 'fit' column and clear reports in affected files.

    Only files with a header that is 'fit' (stripped, lower-cased) qualify; the per-file
    "had a removal" flag is a partial aggregate joined back (AQE broadcasts it when small).
    """
    fit_idx = F.array_position("keys", F.lit("fit"))
    qualifying = legacy.where(fit_idx > 0)
    raw_label = F.try_element_at("cells", fit_idx.cast("int"))
    cleaned = qualifying.select(
        "path", "pos", raw_label.alias("label_before"), "report",
        T.scrub_label(raw_label, grades).alias("label"),
        T.is_legacy_grade(raw_label, grades).alias("scrubbed"),
    )
    affected = cleaned.groupBy(F.col("path").alias("__p")).agg(
        F.max(F.col("scrubbed").cast("int")).alias("__any")
    )
    j = cleaned.join(affected, cleaned["path"] == affected["__p"])
    clear = (F.col("__any") == 1) & F.col("label").isNull()
    return j.select(
        "path", "pos", "label_before", "label",
        F.when(clear, F.lit(None).cast("string")).otherwise(F.col("report")).alias("report"),
        "scrubbed",
    )


def scrub_audit(legacy_files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Labels before and after cleaning, per readable file with a 'fit' column, records or not."""
    qualifying = legacy_files.where(F.col("reason").isNull() & F.array_contains("keys", "fit")).select("path")
    counts = cleaned.groupBy("path").agg(
        F.count("label_before").alias("before"), F.count("label").alias("after"))
    return qualifying.join(counts, "path", "left").na.fill(0, ["before", "after"]).withColumn(
        "removed", F.col("before") - F.col("after"))


def unknown_records(master: DataFrame, incoming: DataFrame, order_col: str = "path") -> DataFrame:
    """The incoming records (``path``, ``pos``, the seven columns) whose raw url no master row has.

    Of records with one url, the first in (``order_col``, pos) order stays; null matches null. The
    result is stored; ``file`` and ``pos`` are its order.
    """
    packed = F.struct(F.col(order_col).alias("file"), "pos", "path", *ROSTER)
    first = incoming.where(F.col(order_col).isNotNull()).groupBy(F.col("url").alias("__url")).agg(F.min(packed).alias("r"))
    known = master.select(F.col("url").alias("__murl")).distinct()
    return materialize(first.join(known, F.expr("__url <=> __murl"), "left_anti").select("r.*"),
                       new_work_dir(master.sparkSession, "unknown-records"))


def numbered_rows(unknown: DataFrame, n_rows: int, last_id: int | None) -> DataFrame:
    """The ``n_rows`` stored ``unknown_records`` as rows with ids above ``last_id``, ascending in their order.

    Up to ``FEW_ROWS`` of them are numbered in one task, more of them over range partitions.
    """
    order = [F.col("file"), F.col("pos"), F.col("path")]
    if n_rows <= FEW_ROWS:
        numbered = unknown.coalesce(1).withColumn("__n", F.row_number().over(Window.orderBy(*order)))
    else:
        numbered = rank_sorted(unknown, order, "__n")
    return numbered.select((F.lit(last_id or 0) + F.col("__n")).cast("long").alias("row_id"), *ROSTER,
                           F.col("path").alias("source_file"), F.lit(True).alias("is_new"))


def new_rows(master: DataFrame, incoming: DataFrame, order_col: str = "path") -> DataFrame:
    """The rows an insert-only merge on the raw URL (null matches null) adds to ``master``.

    They are the ``unknown_records``, with row_ids above the master's, ascending in insertion
    order, and ``is_new`` true.
    """
    unknown = unknown_records(master, incoming, order_col)
    return numbered_rows(unknown, unknown.count(), master.agg(F.max("row_id")).first()[0])


def with_new_rows(master: DataFrame, inserted: DataFrame) -> DataFrame:
    """The merged master: every master row unchanged (``is_new`` false) plus the inserted rows."""
    kept = master.select(*config.MASTER_COLUMNS, F.lit(False).alias("is_new"))
    return kept.unionByName(inserted.select(*config.MASTER_COLUMNS, "is_new"))


def merge_new_rows(master: DataFrame, incoming: DataFrame, order_col: str = "path") -> DataFrame:
    """Insert-only merge: master rows are never changed or removed; new keys are appended."""
    return with_new_rows(master, new_rows(master, incoming, order_col))


def backlog_audit(merged: DataFrame) -> DataFrame:
    """Rows loaded, added by the merge, and pending / crawlable afterwards (one aggregate)."""
    return merged.agg(
        F.count_if(~F.col("is_new")).alias("loaded"),
        F.count_if("is_new").alias("added"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(T.is_pending("label")).alias("pending"),
        F.count_if(T.is_pending("label") & T.is_crawlable("url")).alias("crawlable"),
    )


def rebuild(master: DataFrame, delivered: DataFrame) -> DataFrame:
    """One fullest record per site from the master and all delivered records.

    Records count in this order: the master by row_id, then files by path and position. Those of
    one normalized URL are one site; a record without a crawlable URL stays alone. Each field is
    the first that isn't blank; label and report come together from the first record with a fit
    label. Every field is a partial minimum over the order, so a site with very many records is
    reduced before the shuffle.
    """
    place = ["__new", "__row", "__path", "__pos"]
    known = master.select(F.lit(0).alias("__new"), F.col("row_id").alias("__row"), F.lit("").alias("__path"),
                          F.lit(0).cast("long").alias("__pos"), *ROSTER)
    files = delivered.select(F.lit(1).alias("__new"), F.lit(None).cast("long").alias("__row"), F.col("path").alias("__path"),
                             F.col("pos").alias("__pos"), *ROSTER)
    records = known.unionByName(files)
    filled = {c: T.strip(c) != "" for c in ("name", "organization", "topics", "email")}
    fits = T.in_set(F.lower(T.strip("label")), [label.lower() for label in config.FIT_LABELS])

    sites = records.where(T.is_crawlable("url")).groupBy(T.url_key("url").alias("__key")).agg(
        F.min("__row").alias("first_row_id"), F.count(F.lit(1)).alias("n_records"), F.min(F.struct(*place, "url"))["url"].alias("url"),
        *[F.min(F.when(ok, F.struct(*place, c)))[c].alias(c) for c, ok in filled.items()],
        F.min(F.when(fits, F.struct(*place, "label", "report"))).alias("fit"))
    lone = records.where(~T.is_crawlable("url")).select(
        F.col("__row").alias("first_row_id"), F.lit(1).cast("long").alias("n_records"), "url",
        *[F.when(ok, F.col(c)).alias(c) for c, ok in filled.items()],
        F.when(fits, F.col("label")).alias("label"), F.when(fits, F.col("report")).alias("report"))
    return sites.withColumns({"label": F.col("fit.label"), "report": F.col("fit.report")}).select(*lone.columns).unionByName(
        lone).select("first_row_id", "n_records", *ROSTER)
