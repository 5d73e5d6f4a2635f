"""Removing passages that an earlier document already holds.

A passage of ``size`` words counts as repeated if a document with a smaller id has the same
words in a row. Finding them by comparing every window of the corpus would shuffle a row per
word, and almost all windows occur once. So short windows are compared first, and only where
one is repeated are windows of twice the length compared, level by level, until no candidates
survive or the full size is reached:

* at the shortest level one window stands for its surroundings: of all short windows in a
  window of the next level, the one with the smallest hash. Equal windows choose the same one,
  so no repeat is missed, and about a quarter of the positions are compared;
* at each later level a window is a candidate if the two halves it consists of are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit.llm.words import Words, covered, find_words, text_runs, windows
from sitefit.sources.tables import materialize, new_work_dir

PASSAGE_WORDS = 13
SHORTEST = 8


def level_sizes(size: int) -> list[int]:
    """Window lengths from short to ``size``, each twice the one before, less a word if odd."""
    sizes = [size]
    while sizes[0] > SHORTEST:
        sizes.insert(0, (sizes[0] + 1) // 2)
    return sizes


def chosen(words: Words, small: int, large: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word that starts a window of ``large`` words: the word where its chosen window of
    ``small`` words starts; and the hashes of the small windows, and which words start a large one."""
    short, _ = windows(words, small)
    _, whole = windows(words, large)
    best = np.arange(len(whole))
    for k in range(1, large - small + 1):
        other = np.arange(len(whole)) + k
        best = np.where(short[other] < short[best], other, best)
    return best, short, whole


def _marked(marks: pa.Array, words: Words, row: int, end: int) -> np.ndarray:
    """Which words of the run the rows' lists of word positions mark."""
    out = np.zeros(len(words.rows) + 1, bool)
    part = marks[row:end]
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    places = part.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], counts)
    out[places[places < len(words.rows)]] = True
    return out[:-1]


def _rows(ids: pa.Array, words: Words, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    rows = words.rows[at]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows)), pa.array((at - words.bounds[rows]).astype(np.int32)), pa.array(hashes.view(np.int64))],
        names=["doc_id", "at", "hash"])


WINDOW_SCHEMA = "doc_id long, at int, hash long"


def first_windows(docs: DataFrame, small: int, large: int) -> DataFrame:
    """The chosen short windows of every text, or all of them if there is no longer level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                words = find_words(data, offsets)
                best, short, whole = chosen(words, small, large)
                at = best[whole]
                at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
                yield _rows(batch.column(0)[row:end], words, at, short[at])

    return docs.mapInArrow(run, WINDOW_SCHEMA)


def longer_windows(marked: DataFrame, small: int, large: int, first: bool) -> DataFrame:
    """The windows of ``large`` words whose windows of ``small`` words are marked as repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                words = find_words(data, offsets)
                again = _marked(batch.column(2), words, row, end)
                long, whole = windows(words, large)
                if first:
                    whole &= again[chosen(words, small, large)[0]]
                else:
                    whole &= again[: len(long)] & again[large - small: large - small + len(long)]
                at = np.flatnonzero(whole)
                yield _rows(batch.column(0)[row:end], words, at, long[at])

    return marked.mapInArrow(run, WINDOW_SCHEMA)


def positions(found: DataFrame, later_only: bool) -> DataFrame:
    """``doc_id`` and ``marks``, its windows that other documents hold too (or earlier ones do)."""
    holders = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = found.join(holders.select("hash", "first"), "hash")
    if later_only:
        shared = shared.where("first < doc_id")
    return shared.groupBy("doc_id").agg(F.collect_list("at").alias("marks"))


def cut(marked: DataFrame, size: int) -> DataFrame:
    """Remove the words in marked windows of (doc_id, text, marks) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                words = find_words(data, offsets)
                gone = covered(_marked(batch.column(2), words, row, end), size, len(words.rows))
                raw, kept, removed = data.tobytes(), [], []
                for k, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                    removed.append(int(gone[a:b].sum()))
                    if removed[-1]:
                        stay = np.flatnonzero(~gone[a:b]) + a
                        parts = [raw[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]
                    else:
                        parts = raw[offsets[k]: offsets[k + 1]].split()
                    kept.append(b" ".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
                     pa.array([hashlib.sha256(t).hexdigest() for t in kept]), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeated(docs: DataFrame, size: int = PASSAGE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages of ``size`` words that a document of smaller id holds.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``: the words
    that stay, joined by one space. Passages are judged on the input, not on what is left of it.
    Null, empty and short texts lose nothing, nor do rows with a null id, which are not compared.
    Rows that repeat an id are one document.
    """
    folder = new_work_dir(docs.sparkSession, "passages")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    sizes = level_sizes(size)
    found = first_windows(known, sizes[0], sizes[min(1, len(sizes) - 1)])
    for level, (small, large) in enumerate(zip(sizes, sizes[1:])):
        marks = materialize(positions(found, False), f"{folder}/repeats-{small}")
        found = longer_windows(known.join(marks, "doc_id").select("doc_id", "text", "marks"), small, large, level == 0)
        found = materialize(found, f"{folder}/windows-{large}")
        if not found.take(1):
            break
    marks = materialize(positions(found, True), f"{folder}/removed")
    return cut(docs.join(marks, "doc_id", "left").select("doc_id", "text", "marks"), size)
