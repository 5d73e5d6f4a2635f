"""Comparing site documents with candidate profiles by the words they share.

Words count by how often a text uses them and how few documents do. The documents' side stays
partitioned by document and is only ever joined with one row per word; profiles are few short
texts, so their words travel to the documents' words and not the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefit.functions.skew import join_spread
from sitefit.sources.tables import materialize

NO_TERM = r"[^\p{L}\p{Nd}]+"


def terms(text: str | Column) -> Column:
    """The runs of letters and decimal digits of the lower-cased text."""
    return F.filter(F.split(F.lower(text), NO_TERM), lambda t: t != "")


def term_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``term`` and ``n``, its occurrences in the text."""
    return texts.select(key, F.explode(terms(text)).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def match_profiles(documents: DataFrame, profiles: DataFrame, work: str) -> DataFrame:
    """Cosine similarity of every profile and every document (``url``, ``document``), 0 to 1.

    A word weighs its occurrences times ln((N + 1) / (df + 1)), with N documents of which df
    hold it. Texts whose words all weigh nothing score 0. ``documents`` must be a stored table.
    """
    documents = documents.where("document IS NOT NULL")
    total = documents.count()
    counts = materialize(term_counts(documents, "url", "document"), f"{work}/terms")
    found = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    profile_counts = term_counts(profiles, "profile_id", "profile_text")

    def weight(df: Column) -> Column:
        return F.col("n") * F.log(F.lit(total + 1) / (df + 1))

    wanted = materialize(
        profile_counts.join(found, "term", "left").select("profile_id", "term", weight(F.coalesce("df", F.lit(0))).alias("weight")),
        f"{work}/profiles")
    lengths = wanted.groupBy("profile_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("profile_length"))
    # One row per word: what it weighs in a document, and the profiles that use it.
    words = found.join(wanted.groupBy("term").agg(F.collect_list(F.struct("profile_id", "weight")).alias("uses")), "term", "left")
    weighed = join_spread(counts, materialize(words, f"{work}/words"), "term").withColumn("weight", weight(F.col("df")))
    weighed = materialize(weighed.select("url", "weight", "uses"), f"{work}/weighed")
    document_lengths = weighed.groupBy("url").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("document_length"))
    shared = weighed.select("url", "weight", F.explode("uses").alias("use")).groupBy("url", "use.profile_id").agg(
        F.sum(F.col("weight") * F.col("use.weight")).alias("product"))

    # Every document meets every profile, as its scores are asked for: profiles are dealt out as one array.
    ids = profiles.select("profile_id").distinct().join(lengths, "profile_id", "left").collect()
    known = F.array(*[F.struct(F.lit(r[0]).cast("long").alias("profile_id"), F.lit(r[1] or 0.0).alias("profile_length")) for r in ids])
    if not ids:
        known = F.array().cast("array<struct<profile_id: bigint, profile_length: double>>")
    pairs = documents.select("url", F.explode(known).alias("p")).select("url", "p.*")
    scored = pairs.join(shared, ["url", "profile_id"], "left").join(document_lengths, "url", "left")
    cosine = F.try_divide(F.col("product"), F.col("profile_length") * F.col("document_length"))
    return scored.select("profile_id", "url", F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0)).alias("score"))
