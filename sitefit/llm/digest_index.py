"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's digest.
A new batch of documents is hashed and anti-joined with it by a sort-merge join that leaves the
index where it lies; texts that it lacks are appended. Every document then learns from the
index which document stays for its text.

Running a batch again changes nothing: its digests are found, with the same documents staying.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit.sources.tables import materialize, new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


class DigestIndex:
    """The index kept at ``path``; ``buckets`` must stay the same for the life of the index.

    The session that opens it registers its files as a table, and ``close`` forgets the table
    again but keeps the files.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.name = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'")
        self.buckets = buckets

    def rows(self) -> DataFrame:
        """One row per indexed text: its digest and the document that stays."""
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and return one row per document of it.

        Texts are equal if they are without white space; null and empty texts are equal. Of
        equal new texts the longest original stays, then the smallest id (null ids last). A
        text that the index already holds stays with its earlier document. ``group_size``
        counts the batch's rows of the text. Rows that repeat an id are kept or dropped
        together; an empty batch adds nothing.
        """
        batch = materialize(
            docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
                        F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256")),
            new_work_dir(self.spark, "digests"))
        best = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))
        texts = batch.groupBy("text_sha256").agg(
            (-F.max(best)["minus_id"]).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = texts.hint("merge").join(self.rows(), "text_sha256", "left_anti")
        (new.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
         .write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.name))
        stays = texts.drop("keep_id").hint("merge").join(self.rows(), "text_sha256")
        return batch.join(stays, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256")

    def close(self) -> None:
        """Forget the session's table; the index files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def index_buckets(spark: SparkSession) -> int:
    """A bucket for each task of a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate one table by itself, through a new index."""
    spark = docs.sparkSession
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"), index_buckets(spark))
    return materialize(index.add(docs, id_col, text_col), new_work_dir(spark, "deduplicated"))
