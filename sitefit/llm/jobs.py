"""The document jobs: functions of (spark, root), the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitefit.llm import (
    digest_index, near_duplicates, packing, quality_votes, repeated_passages, rule_ensemble,
    separator_scan, source_mix, token_alignment, token_archive,
)
from sitefit.sources.tables import materialize, new_work_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_votes.judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "posterior")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return digest_index.deduplicate(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the interleaved corpus."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def archive_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token archives and describe them from the files."""
    return token_archive.archive_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, from flat token files."""
    return separator_scan.document_token_counts(
        read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=49407)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return rule_ensemble.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and checksum without passages of earlier documents."""
    return repeated_passages.remove_repeated(read_table(spark, root, "documents")).drop("kept_text")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers align in each document."""
    aligned = token_alignment.align_tokens(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return token_alignment.describe_alignment(materialize(aligned, new_work_dir(spark, "aligned")))
