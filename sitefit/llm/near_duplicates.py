"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a bag of five-word shingles, each weighted by how often it occurs. Every shingle
produces a stream of exponential arrivals, faster for heavier ones, and each arrival falls on a
register of the signature; a register keeps the shingle that came first. A stream stops as soon
as its next arrival is later than everything the registers hold, so a long document costs little
more than one arrival per shingle. Two signatures agree on a register with the probability
Jaccard similarity of the two bags. A text that repeats shingles has a second signature, in which
each distinct shingle weighs 1, as texts count as similar by their sets of shingles.

Documents that agree on a band of registers are candidates. In each band's bucket, members are
compared with two hubs first: the member that shares most buckets with others, and one that each
band chooses differently. The shingle sets of every candidate pair are then compared exactly, and
linked documents form classes.

Texts on one template can resemble each other more than any hub. Members of a bucket that are
still in different classes are therefore joined on their rarest shingles: sets that are similar
enough must share one of those. Shingles of a whole template are no rare ones, and joining all
texts that use it would take the square of their number. But if two texts A and B share nothing
but common shingles, B is also similar to the smallest text a with the same common shingles as A:
a holds all that A and B share, and no more besides. In the same way A is similar to b, the
smallest text with the common shingles of B, and b to a. So it is enough that every text meets
these smallest texts, one for each set of common shingles, and of them only those whose sizes
leave the required similarity possible. Copies of a template with different short insertions
have one such set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit.llm.components import connected_components
from sitefit.llm.words import (
    Words, find_words, mix, row_keys, sequence_keys, text_runs, windows,
)
from sitefit.sources.tables import materialize, new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 5
#: A prime, so that every step size visits all registers; the last one is in no band.
REGISTERS = 101
#: Shingles in more texts than this are common. Texts that share only such ones meet one text for each set of them.
COMMON = 50

U = np.uint64


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their rows. A text of fewer than five words is one shingle."""
    hashes, whole = windows(words, SHINGLE_WORDS)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    return (np.concatenate([hashes[whole], sequence_keys(words)[0][short].view(U)]),
            np.concatenate([words.rows[: len(hashes)][whole], short]))


def signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """The shingle that reached each register first; 0 in all registers of rows without shingles."""
    first = np.full((n_rows, REGISTERS), np.inf)
    winner = np.zeros(n_rows * REGISTERS, U)
    place = (hashes % U(REGISTERS)).astype(np.int64)
    stride = (mix(hashes) % U(REGISTERS - 1)).astype(np.int64) + 1
    arrival = np.zeros(len(hashes))
    live = np.arange(len(hashes))
    for turn in range(REGISTERS):
        if not len(live):
            break
        draw = mix(hashes[live] + U((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        uniform = ((draw >> U(11)).astype(float) + 0.5) * 2.0**-53
        arrival[live] -= np.log(uniform) / (weights[live] * (REGISTERS - turn))
        live = live[arrival[live] < first.max(axis=1)[rows[live]]]
        slot = rows[live] * REGISTERS + (place[live] + turn * stride[live]) % REGISTERS
        flat = first.reshape(-1)
        np.minimum.at(flat, slot, arrival[live])
        won = flat[slot] == arrival[live]
        winner[slot[won]] = hashes[live][won]
    return winner.reshape(n_rows, REGISTERS)


def band_hashes(found: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures."""
    bands = np.tile(np.arange(1, BANDS + 1, dtype=U), (len(found), 1))
    for k in range(BAND_REGISTERS):
        bands = mix(bands + found[:, k * BANDS: (k + 1) * BANDS])
    return bands


def sketch_run(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Two sequence keys, word counts and the distinct band hashes of the texts of a run."""
    words = find_words(data, offsets)
    hashes, rows = shingles(words)
    n_rows = len(offsets) - 1
    _, at, counts = np.unique(row_keys(hashes, rows), return_index=True, return_counts=True)
    hashes, rows = hashes[at], rows[at]
    bands = np.tile(band_hashes(signatures(hashes, rows, counts.astype(float), n_rows)), 2)
    repeats = np.unique(rows[counts > 1])
    some = np.isin(rows, repeats)
    bands[repeats, BANDS:] = band_hashes(
        signatures(hashes[some], np.searchsorted(repeats, rows[some]), np.ones(some.sum()), len(repeats)))
    new = np.ones(bands.shape, bool)
    new[:, BANDS:] = bands[:, BANDS:] != bands[:, :BANDS]
    bounds = np.concatenate([[0], np.cumsum(new.sum(axis=1))]).astype(np.int32)
    return *sequence_keys(words), np.diff(words.bounds), pa.ListArray.from_arrays(bounds, pa.array(bands[new].view(np.int64)))


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, a key of the word sequence and the band hashes of each document with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                key, key2, n_words, bands = sketch_run(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(key), pa.array(key2), bands],
                    names=["doc_id", "key", "key2", "bands"]).filter(pa.array(n_words > 0))

    return docs.mapInArrow(run, "doc_id long, key long, key2 long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its distinct shingles as sorted 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                hashes, rows = shingles(find_words(data, offsets))
                keys = np.unique((rows.astype(U) << U(32)) | (hashes >> U(32)))
                bounds = np.searchsorted(keys >> U(32), np.arange(end - row + 1))
                short = keys.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end],
                     pa.array([short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def bucket_members(texts: DataFrame) -> DataFrame:
    """``hash``, ``node`` and the bucket's size ``n`` for each text of a bucket with several."""
    banded = texts.select("node", F.explode("bands").alias("hash"))
    return banded.join(banded.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "hash")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct (node, hub) pairs of the texts that share a band, at most two per band and node."""
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    members = members.join(reach, "node")
    hubs = members.groupBy("hash").agg(
        F.max(F.struct("reach", (-F.col("node")).alias("minus"))).alias("top"),
        F.min(F.struct(F.xxhash64("node", "hash").alias("draw"), "node")).alias("drawn"))
    pairs = members.join(hubs, "hash").select(
        "node", F.explode(F.array(-F.col("top.minus"), F.col("drawn.node"))).alias("hub"))
    return pairs.where("node <> hub").select(
        F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()


def shingle_rows(sets: DataFrame) -> DataFrame:
    """One row per text and shingle, from ``node``, ``component`` and the set ``shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = np.frombuffer(batch.column(2)[row].as_buffer(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), batch.column(k)[row].as_py())) for k in (0, 1)]
                    + [pa.array(np.full(len(found), len(found), np.int32)), pa.array(found)],
                    names=["node", "component", "size", "shingle"])

    return sets.select("node", "component", "shingles").mapInArrow(run, "node long, component long, size int, shingle int")


def mixed_buckets(members: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """``hash``, ``node`` and ``component`` of the texts in buckets that hold several classes."""
    labelled = materialize(members.select("hash", "node").join(classes, "node", "left").select(
        "hash", "node", F.coalesce("component", "node").alias("component")), f"{folder}/labelled")
    mixed = labelled.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(labelled.join(mixed.where("low < high").select("hash"), "hash", "left_semi"), f"{folder}/mixed")


def pairs_across_classes(sets: DataFrame, min_similarity: float, folder: str) -> DataFrame:
    """(node, hub) pairs that link all similar texts of different classes.

    Sets of the required similarity share one of their rarest shingles, as many as a set can lack
    in the other and one more. Shingles of a single class come first in that order, as no pair
    shares them. All pairs with such a shingle in at most ``COMMON`` texts are returned. What is
    left are pairs that share only common shingles: there, every text meets one text for each
    different set of common shingles. See the module's description for why no link is lost.
    """
    rows = materialize(shingle_rows(sets), f"{folder}/shingles")
    shared = materialize(
        rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("shingle", "n"), f"{folder}/shared")
    texts = rows.join(shared, "shingle").groupBy("node", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    rarest = F.col("size") - F.ceil(F.col("size") * min_similarity - 1e-6) + 1 - (F.col("size") - F.size("found"))
    texts = texts.withColumn("rarest", rarest.cast("int")).where("rarest > 0").select(
        "node", "component", "size", F.expr("slice(found, 1, rarest)").alias("first"),
        F.expr(f"transform(filter(found, x -> x.n > {COMMON}), x -> x.shingle)").alias("common"))
    texts = texts.withColumns({"n_common": F.size("common"),
                               "common": F.sha2(F.concat_ws(",", F.col("common").cast("array<string>")), 256)})
    keys = materialize(texts.withColumn("x", F.explode("first")).select(
        "node", "component", "size", "n_common", "common", "x.n", "x.shingle"), f"{folder}/rarest")

    rare = keys.where(F.col("n") <= COMMON).select("shingle", "node", "component")
    pairs = rare.join(rare.select("shingle", F.col("node").alias("hub"), F.col("component").alias("other")), "shingle").where(
        "node < hub AND component <> other").select("node", "hub")

    alike = materialize(keys.where(F.col("n") > COMMON).drop("n"), f"{folder}/common")
    smallest = materialize(alike.groupBy("common").agg(F.min(F.struct("size", "node")).alias("s")).select(F.col("s.node").alias("node")),
                           f"{folder}/smallest")
    hubs = alike.join(smallest, "node", "left_semi").select(
        "shingle", F.col("node").alias("hub"), F.col("component").alias("other"), F.col("size").alias("hub_size"),
        F.col("n_common").alias("hub_common"))
    # Sets that share nothing but common shingles have at most the smaller number of these in common.
    most = F.least("n_common", "hub_common")
    met = alike.join(hubs, "shingle").where(
        (F.col("component") != F.col("other")) & (most >= min_similarity * (F.col("size") + F.col("hub_size") - most) - 1e-6)).select(
        F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub"))
    return pairs.union(met).distinct()


def similar(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of ``min_similarity`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                common = 0
                if min(len(a), len(b)) >= min_similarity * max(len(a), len(b)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= min_similarity * (len(a) + len(b) - common) - 1e-9 and common > 0)
            yield batch.select(["node", "hub"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "node long, hub long")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = SIMILARITY,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id of its class) and ``kept``.

    ``kept`` is true for the one document of each class that stays. Documents with the same
    words in the same order are one text from the start, so thousands of copies cost one
    signature each and no comparison. Null, empty and blank texts resemble nothing and form
    classes of their own; rows with a null id are left out, as no link could name them.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    sketches = materialize(sketch(docs), f"{folder}/sketches")
    first = sketches.groupBy("key", "key2").agg(F.min("doc_id").alias("node"))
    texts = sketches.join(first.select(F.col("node").alias("doc_id"), "node"), "doc_id").dropDuplicates(["node"])
    members = materialize(bucket_members(texts), f"{folder}/members")
    sets = materialize(
        shingle_sets(docs.join(members.select(F.col("node").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi"))
        .withColumnRenamed("doc_id", "node"), f"{folder}/sets")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        compared = (pairs.hint("merge").join(sets.select("node", F.col("shingles").alias("a")), "node")
                    .hint("merge").join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("b")), "hub"))
        return materialize(similar(compared, min_similarity), f"{folder}/{name}")

    near_hubs = links(materialize(hub_pairs(members), f"{folder}/pairs"), "near-hubs")
    classes = connected_components(near_hubs, "node", "hub")
    buckets = mixed_buckets(members, classes, folder)
    unsettled = sets.join(buckets.select("node", "component").distinct(), "node")
    across = links(materialize(pairs_across_classes(unsettled, min_similarity, folder), f"{folder}/pairs-across"), "across")
    if across.take(1):
        classes = connected_components(near_hubs.union(across), "node", "hub")
    by_text = first.join(classes, "node", "left").select(
        "key", "key2", F.coalesce("component", "node").alias("class_id"))
    worded = sketches.join(by_text, ["key", "key2"]).select("doc_id", "class_id")
    return (docs.select("doc_id").join(worded.distinct(), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
