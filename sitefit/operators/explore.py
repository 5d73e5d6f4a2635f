"""The explorer: filters, facet options, KPIs, name list and detail records.

Facets are computed on the unfiltered table so they never narrow one another. Facet
options are aggregated first (a partial aggregate per task, then one row per option), and
only that small option table is ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit import config
from sitefit.functions import text as T
from sitefit.functions.ranking import rank_sorted

LISTING_COLUMNS = ["row_id", "name", "organization", "label", "topics", "url", "report"]


def label_filter(labels: Iterable[str | None] | None) -> "F.Column":
    """Exact label membership; ``None`` in the selection selects null labels.

    ``labels=None`` means every value (the default selection); an empty selection keeps nothing.
    """
    if labels is None:
        return F.lit(True)
    labels = list(labels)
    values = [v for v in labels if v is not None]
    cond = T.in_set(F.col("label"), values)
    if any(v is None for v in labels):
        cond = cond | F.col("label").isNull()
    return cond


def topic_filter(topics: Iterable[str] | None) -> "F.Column":
    """Any selected topic is a case-sensitive substring of the raw topics; empty keeps all."""
    topics = [t for t in (topics or []) if t is not None]
    if not topics:
        return F.lit(True)
    hit = F.lit(False)
    for t in topics:
        hit = hit | F.col("topics").contains(t)
    return F.coalesce(hit, F.lit(False))


def organization_filter(orgs: Iterable[str] | None) -> "F.Column":
    """Stripped organization equals a stripped selection; empty keeps all; null never matches."""
    orgs = [o for o in (orgs or []) if o is not None]
    if not orgs:
        return F.lit(True)
    wanted = F.array(*[T.strip(F.lit(o)) for o in orgs])
    return F.coalesce(F.array_contains(wanted, T.strip("organization")), F.lit(False))


def filter_labels(master: DataFrame, labels=None) -> DataFrame:
    return master.where(label_filter(labels)).select("row_id", "label")


def filter_topics(master: DataFrame, topics=None) -> DataFrame:
    return master.where(topic_filter(topics)).select("row_id", "topics")


def filter_organizations(master: DataFrame, orgs=None) -> DataFrame:
    return master.where(organization_filter(orgs)).select("row_id", "organization")


def filtered(master: DataFrame, labels=None, topics=None, orgs=None) -> DataFrame:
    """The three explorer filters, ANDed."""
    return master.where(label_filter(labels) & topic_filter(topics) & organization_filter(orgs))


def explore_roster(master: DataFrame, labels=None, topics=None, orgs=None) -> DataFrame:
    """The filtered listing; email is left out."""
    return filtered(master, labels, topics, orgs).select(*LISTING_COLUMNS)


def label_facet(master: DataFrame, order: Sequence[str] = config.LABEL_DISPLAY_ORDER) -> DataFrame:
    """Labels that occur: known ones in business order, then the rest by first row."""
    seen = master.groupBy("label").agg(F.min("row_id").alias("first_row"))
    known = F.array(*[F.lit(v) for v in order])
    rank = F.when(F.col("label").isNull(), F.lit(None)).otherwise(
        F.nullif(F.array_position(known, F.col("label")), F.lit(0))
    )
    ranked = rank_sorted(seen, [rank.asc_nulls_last(), F.col("first_row").asc()], "position")
    return ranked.select("label", F.col("position").cast("int"))


def topic_facet(master: DataFrame) -> DataFrame:
    """Distinct stripped comma-separated topic tokens, sorted by code point."""
    tokens = (
        master.where(F.col("topics").isNotNull())
        .select(F.explode(F.split("topics", ",", -1)).alias("tok"))
        .select(T.strip("tok").alias("topic"))
        .distinct()
    )
    ranked = rank_sorted(tokens, [F.col("topic").asc()], "position")
    return ranked.select("topic", F.col("position").cast("int"))


def topic_label_matrix(master: DataFrame) -> DataFrame:
    """Rows per (topic, label), to see which research areas fit best.

    Topics are the stripped comma-separated tokens of ``topics`` (as in ``topic_facet``); a
    row counts once per distinct token it lists, under its stored label (null is a group).
    The explode runs before a partial aggregation, so a very common topic is combined per
    task before the shuffle.
    """
    tokens = F.array_distinct(F.transform(F.split("topics", ",", -1), lambda t: T.strip(t)))
    exploded = master.where(F.col("topics").isNotNull()).select(
        F.explode(tokens).alias("topic"), "label")
    return exploded.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def organization_facet(master: DataFrame) -> DataFrame:
    """Distinct stripped non-null organizations, sorted by code point."""
    orgs = (
        master.where(F.col("organization").isNotNull())
        .select(T.strip("organization").alias("organization"))
        .distinct()
    )
    ranked = rank_sorted(orgs, [F.col("organization").asc()], "position")
    return ranked.select("organization", F.col("position").cast("int"))


def fit_metrics(master: DataFrame, labels=None, topics=None, orgs=None) -> DataFrame:
    """Total, high-fit count and percent analysed over the filtered rows."""
    rows = filtered(master, labels, topics, orgs)
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(T.is_high_fit("label")).alias("high_fit"),
        F.count_if(~T.is_pending("label")).alias("__analysed"),
    )
    pct = F.when(F.col("total") > 0, F.col("__analysed") * F.lit(100.0) / F.col("total"))
    return agg.select("total", "high_fit", pct.cast("double").alias("analysed_pct"))


def fit_metrics_by_organization(master: DataFrame) -> DataFrame:
    """KPIs per stripped organization (null is one group)."""
    grouped = master.groupBy(T.strip("organization").alias("organization")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(T.is_high_fit("label")).alias("high_fit"),
        F.count_if(T.is_pending("label")).alias("pending"),
    )
    pct = (F.col("total") - F.col("pending")) * F.lit(100.0) / F.col("total")
    return grouped.withColumn("analysed_pct", pct.cast("double"))


def distinct_names(master: DataFrame, labels=None, topics=None, orgs=None) -> DataFrame:
    """Distinct non-null names of the filtered rows, ranked by the first row holding each."""
    names = (
        filtered(master, labels, topics, orgs).where(F.col("name").isNotNull())
        .groupBy("name").agg(F.min("row_id").alias("first_row"))
    )
    ranked = rank_sorted(names, [F.col("first_row")], "position")
    return ranked.select("name", F.col("position").cast("int"))


def detail_lookup(master: DataFrame, names: Iterable[str] | None = None,
                  labels=None, topics=None, orgs=None) -> DataFrame:
    """The first filtered row for each selected name (every name when ``names`` is None)."""
    rows = filtered(master, labels, topics, orgs).where(F.col("name").isNotNull())
    if names is not None:
        rows = rows.where(T.in_set(F.col("name"), [n for n in names if n is not None]))
    first = rows.groupBy("name").agg(
        F.min(F.struct("row_id", "label", "topics", "url", "report")).alias("r")
    )
    return first.select("name", "r.row_id", "r.label", "r.topics", "r.url", "r.report")
