"""Operators over the master roster: pending work, URL keys, deduplication, label hygiene.

All of them are plain DataFrame -> DataFrame functions built from native expressions.
Deduplication uses a grouped ``min``/``max`` over a struct that leads with ``row_id``: the
aggregate is partial (one candidate per key per task before the shuffle), so a hot key such
as the null-URL group never lands whole in one task, unlike a window partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T
from sitefit.functions.ranking import rank_sorted

MASTER = list(config.MASTER_COLUMNS)


def _survivor(df: DataFrame, key, pick, columns: list[str]) -> DataFrame:
    """One whole row per ``key`` value: the row with the smallest (``pick=F.min``) or largest row_id."""
    rest = [c for c in columns if c != "row_id"]
    packed = F.struct(F.col("row_id"), *[F.col(c) for c in rest])
    return (
        df.groupBy(key.alias("__key"))
        .agg(pick(packed).alias("__row"))
        .select(*[F.col(f"__row.{c}").alias(c) for c in columns], F.col("__key"))
    )


def select_pending(master: DataFrame) -> DataFrame:
    """Rows still to be analysed, with their 1-based work rank in row_id order."""
    pending = master.where(T.is_pending("label")).select("row_id", "label", "url")
    return rank_sorted(pending, [F.col("row_id")], "work_rank")


def crawlable_pending(master: DataFrame) -> DataFrame:
    """Pending rows whose URL the crawler will try, ranked in row_id order."""
    rows = master.where(T.is_pending("label") & T.is_crawlable("url")).select("row_id", "url")
    return rank_sorted(rows, [F.col("row_id")], "work_rank")


def next_work_batch(master: DataFrame, n: int = 100, after: int | None = None) -> DataFrame:
    """The next ``n`` crawlable pending rows after row_id ``after``, in table order.

    ``orderBy(...).limit(n)`` plans as a top-n per task plus one merge of n rows per task,
    so the batch size, not the backlog size, bounds the work after the scan.
    """
    rows = master.where(T.is_pending("label") & T.is_crawlable("url"))
    if after is not None:
        rows = rows.where(F.col("row_id") > F.lit(after))
    batch = rows.select("row_id", "url").orderBy("row_id").limit(n)
    return batch.withColumn("batch_pos", F.row_number().over(Window.orderBy("row_id")))


def url_keys(master: DataFrame) -> DataFrame:
    return master.select("row_id", "url", T.url_key("url").alias("url_key"))


def dedup_keep_first(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One whole row per raw URL (byte for byte, nulls as one group): the smallest row_id."""
    columns = columns or MASTER
    return _survivor(df, F.col("url"), F.min, columns).drop("__key")


def dedup_keep_last(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One whole row per normalized URL (nulls as one group): the largest row_id, own spelling."""
    columns = columns or MASTER
    return _survivor(df, T.url_key("url"), F.max, columns).withColumnRenamed("__key", "url_key")


def scrub_legacy_labels(master: DataFrame,
                        grades: tuple[str, ...] = config.LEGACY_GRADES) -> DataFrame:
    """Null manual legacy grades; ``scrubbed`` marks labels that were removed."""
    return master.select(
        "row_id",
        T.scrub_label("label", grades).alias("label"),
        T.is_legacy_grade("label", grades).alias("scrubbed"),
    )


def cascade_clear_reports(master: DataFrame,
                          grades: tuple[str, ...] = config.LEGACY_GRADES) -> DataFrame:
    """In each source file where a grade was scrubbed, null the report of every unlabelled row.

    The per-file flag is a partial aggregate (one row per file); joining it back lets AQE
    broadcast it when its measured size is small and fall back to a shuffle join otherwise.
    """
    scrubbed = master.select(
        "row_id", "source_file", "report",
        T.scrub_label("label", grades).alias("label"),
        T.is_legacy_grade("label", grades).alias("scrubbed"),
    )
    affected = (
        scrubbed.where("scrubbed").select(F.col("source_file").alias("__file")).distinct()
        .withColumn("__affected", F.lit(True))
    )
    joined = scrubbed.join(
        affected, scrubbed["source_file"].eqNullSafe(affected["__file"]), "left"
    )
    clear = F.coalesce(F.col("__affected"), F.lit(False)) & F.col("label").isNull()
    return joined.select(
        "row_id", "source_file", "label",
        F.when(clear, F.lit(None).cast("string")).otherwise(F.col("report")).alias("report"),
    )


def label_state(label: str = "label"):
    """Processing state of a label in the label state machine."""
    lab = F.col(label)
    norm = F.lower(T.strip(lab))
    return (
        F.when(lab.isNull(), "pending_null")
        .when(lab == "N/A", "pending_na")
        .when(norm.isin("", "nan", "none"), "pending_blank")
        .when(norm == "erro", "pending_error")
        .when(lab.isin(list(config.FIT_LABELS)), "final")
        .when(T.is_legacy_grade(lab), "legacy")
        .otherwise("other")
    )


def label_state_counts(master: DataFrame) -> DataFrame:
    return master.groupBy(label_state().alias("state")).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_site_groups(master: DataFrame) -> DataFrame:
    """Normalized URLs held by two or more rows, and which row consolidation keeps."""
    keyed = master.select("row_id", "url", "label", T.url_key("url").alias("url_key")).where(
        F.col("url_key").isNotNull()
    )
    groups = keyed.groupBy("url_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("url").alias("n_spellings"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count_if(~T.is_pending("label")).alias("n_labelled"),
    )
    return groups.where(F.col("n_rows") >= 2)


def topic_fit_summary(master: DataFrame, topic: str = "ML") -> DataFrame:
    """After keeping the last row per site, entries matching ``topic``: total, high fit, analysed."""
    survivors = dedup_keep_last(master)
    hits = survivors.where(F.coalesce(F.col("topics").contains(topic), F.lit(False)))
    return hits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(T.is_high_fit("label")).alias("high_fit"),
        F.count_if(~T.is_pending("label")).alias("not_pending"),
    ).select(F.lit(topic).alias("topic"), "total", "high_fit", "not_pending")


def approx_distinct_sites(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct normalized sites per source file and overall."""
    keyed = master.select("source_file", T.url_key("url").alias("url_key"))
    est = keyed.rollup("source_file").agg(
        F.approx_count_distinct("url_key", rsd).cast("double").alias("approx_sites"),
        F.grouping("source_file").alias("__g"),
    )
    return est.select(
        "source_file", (F.col("__g") == 1).alias("overall"), "approx_sites"
    )


def label_report_audit(master: DataFrame) -> DataFrame:
    """Final labels checked against the label parsed from the stored report."""
    rows = master.where(F.col("label").isin(list(config.FIT_LABELS)) & F.col("report").isNotNull())
    parsed = T.parse_label("report")
    return rows.select(
        "row_id", "label", parsed.alias("parsed"),
        (F.col("label") == parsed).alias("agrees"),
        T.label_defaulted("report").alias("defaulted"),
    )


def reset_results(master: DataFrame) -> DataFrame:
    """Null label and report on every row so that all rows are processed again."""
    return master.select(
        *[F.lit(None).cast("string").alias(c) if c in ("label", "report") else F.col(c)
          for c in MASTER]
    )
