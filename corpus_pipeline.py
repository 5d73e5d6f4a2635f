"""From raw documents to packed training sequences.

Quality votes, exact and near deduplication, source mixing and packing run in turn, each over
everything its predecessor kept. Every stage's result is written to the shared folder and read
back, so a lost executor costs a stage's tasks and not the stages before it.

Each row is a document of its own, also if its id is null or repeated: stages judge rows by their
number in the stored table, from its files in name order, and drop that number again. Of equal
texts the first row stays. All columns of the input are kept until the last stage. Null texts are
empty; the quality votes reject them. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefit.llm.digest_index import deduplicate
from sitefit.llm.jobs import tokenizer_file
from sitefit.llm.near_duplicates import near_duplicate_classes
from sitefit.llm.packing import pack_in_order, token_pieces
from sitefit.llm.quality_votes import judge_quality
from sitefit.llm.source_mix import mix_sources
from sitefit.sources.tables import materialize, new_work_dir, read_table


KEY = "__row_number"
FILE = "__row_file"
SEQUENCE_TOKENS = 2048


def _with_numbers(docs: DataFrame) -> DataFrame:
    """Add ``KEY``, the number of each row of a stored table. One row per file is joined to the rows."""
    placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(KEY))
    earlier = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy(FILE).agg(F.count(F.lit(1)).alias("n")).select(
        FILE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__rows_before"))
    files = materialize(files, new_work_dir(docs.sparkSession, "row-numbers"))
    return placed.join(files, FILE).withColumn(KEY, F.col(KEY) + F.col("__rows_before")).drop(FILE, "__rows_before")


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    keyed = _with_numbers(docs)
    kept = judge(keyed, id_col=KEY).where("kept").select(F.col("doc_id").alias(KEY))
    return keyed.join(kept, KEY, "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality votes reject."""
    return _kept(docs, judge_quality)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return _kept(docs, deduplicate)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return _kept(docs, near_duplicate_classes)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order of the source mix; files in name order hold that order."""
    keyed = _with_numbers(docs)
    order = mix_sources(keyed, id_col=KEY).select(F.col("doc_id").alias(KEY), F.struct("slot", "place").alias("mix_order"))
    placed = keyed.select(KEY, F.struct(*docs.columns).alias("document")).join(order, KEY)
    return placed.repartitionByRange("mix_order").sortWithinPartitions("mix_order").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them in stretches of the source mix.

    ``row`` tells documents apart whose ids are null or repeated.
    """
    keyed = _with_numbers(docs)
    pieces = materialize(token_pieces(keyed, tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS, id_col=KEY),
                         new_work_dir(spark, "pieces"))
    packed = pack_in_order(pieces, SEQUENCE_TOKENS).withColumnRenamed("doc_id", "row")
    return keyed.select("doc_id", F.col(KEY).alias("row")).join(packed, "row")


STAGES = [
    ("quality votes", keep_good),
    ("exact deduplication", keep_distinct),
    ("near deduplication", keep_dissimilar),
    ("source mix", interleave_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{step}")
    return docs
