"""Packing token sequences of many lengths into as few training sequences as possible.

Lengths are bounded by the sequence length, so the plan needs only how many pieces have each
length, never the pieces themselves:

1. linear grouping: pieces over a third of a sequence, by falling length, form groups of
   equal size, each rounded up to its longest piece;
2. the few rounded sizes are packed by a linear program over ways to fill one sequence;
3. real pieces take the rounded places, all but the smallest place of each sequence, as
   rounding has left more room there than its size says;
4. the remaining and the small pieces go where they fit best, the longest first.

A corpus whose order matters is packed in stretches of that order, each by a plan of its own.

The plan is a list of runs ("the pieces of length 700 ranked 5,000 to 9,000 go one each to
sequences 12,000 to 16,000"), whose number depends on the lengths, not on the documents. Each
piece finds its run by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit.functions.ranking import total_before
from sitefit.llm.encode import encoder
from sitefit.sources.tables import materialize, new_work_dir

GROUPS = 128
SMALL_PART = 3
#: Ranks within one length are counted in this many parts, so that no task ranks a whole length.
RANK_PARTS = 1024
#: Sequences in a stretch of an ordered corpus, about.
STRETCH = 4096
#: A piece counts as this many tokens more in the size of a stretch, which bounds the number of its pieces.
PIECE_COST = 100


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``size`` ids; the first may be shorter.

    A null or empty text is its end id alone. Strings of special tokens become those tokens.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, special_as_text=False).encode
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % size + 1, n + 1, size)]
                rows += ((doc, k, a, b - a, zlib.crc32(ids[4 * a: 4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill one sequence, as a count per size."""
    best, taken = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        after, choice = best.copy(), np.full(capacity + 1, -1)
        for i, (s, v) in enumerate(zip(sizes, values)):
            better = best[:-s] + v > after[s:] + 1e-12
            after[s:][better] = (best[:-s] + v)[better]
            choice[s:][better] = i
        if (choice < 0).all():
            break
        best, taken = after, [*taken, choice]
    counts, room = np.zeros(len(sizes), int), capacity
    for choice in reversed(taken):
        if (i := choice[room]) >= 0:
            counts[i] += 1
            room -= sizes[i]
    return float(best[capacity]), counts


def fill_few_sizes(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Ways to fill a sequence and how often to use each, from the linear program rounded down."""
    ways = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        value, way = best_filling(sizes, np.linalg.solve(ways.T, np.ones(len(sizes))), capacity)
        if value <= 1 + 1e-7:
            break
        use, change = np.linalg.solve(ways, demand), np.linalg.solve(ways, way)
        steps = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        ways[:, int(np.argmin(steps))] = way
    use = np.floor(np.linalg.solve(ways, demand) + 1e-9).astype(int)
    return [(int(n), w.astype(int)) for n, w in zip(use, ways.T) if n > 0]


class Plan:
    """Runs of equally long pieces: rank of the first, its sequence, pieces a sequence, offset."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next_rank = dict.fromkeys(counts, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.rooms: dict[int, list[tuple[int, int]]] = {}
        self.sequences = 0
        self._place_large()
        for length in sorted(self.left, reverse=True):
            self._place_best(length)

    def _run(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.next_rank[length], sequence, each, offset))
        self.next_rank[length] += n
        self.left[length] -= n

    def _place_large(self) -> None:
        large = sorted((x for x in self.left if x > self.capacity // SMALL_PART), reverse=True)
        total = sum(self.left[x] for x in large)
        if not total:
            return
        each = -(-total // GROUPS)
        groups: dict[int, list[list[int]]] = {}
        taken, size = 0, large[0]
        for length in large:
            n = self.left[length]
            while n:
                if taken % each == 0:
                    size = length
                part = min(n, each - taken % each)
                groups.setdefault(size, []).append([length, part])
                taken, n = taken + part, n - part
        sizes = np.array(list(groups))
        demand = np.array([sum(n for _, n in groups[s]) for s in groups])
        for n, way in fill_few_sizes(sizes, demand, self.capacity):
            places = [groups[s] for s, k in zip(groups, way) for _ in range(k)]
            self._substitute(n, places[:-1] or places)

    def _substitute(self, n: int, places: list[list[list[int]]]) -> None:
        """Fill ``n`` sequences alike, each place with the next pieces of its group."""
        first, done = self.sequences, 0
        self.sequences += n
        columns = []
        for group in places:
            column, need = [], n
            while need:
                length, there = group[0]
                part = min(there, need)
                column.append([length, part])
                group[0][1] -= part
                need -= part
                if not group[0][1]:
                    group.pop(0)
            columns.append(column)
        while done < n:
            part = min(c[0][1] for c in columns)
            offset = 0
            for c in columns:
                self._run(c[0][0], part, first + done, 1, offset)
                offset += c[0][0]
                c[0][1] -= part
                if not c[0][1]:
                    c.pop(0)
            self._leave(self.capacity - offset, first + done, part)
            done += part

    def _leave(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            self.rooms.setdefault(room, []).append((sequence, n))

    def _place_best(self, length: int) -> None:
        """Put the remaining pieces of a length into the least room that holds them."""
        rooms = [r for r in self.rooms if r >= length]
        heapq.heapify(rooms)
        while self.left[length]:
            if rooms:
                room = rooms[0]
                if not self.rooms.get(room):
                    self.rooms.pop(heapq.heappop(rooms), None)
                    continue
                sequence, n = self.rooms[room].pop()
            else:
                room, sequence = self.capacity, self.sequences
                n = -(-self.left[length] // (room // length))
                self.sequences += n
            each, offset = room // length, self.capacity - room
            full = min(n, self.left[length] // each)
            if full:
                self._run(length, full * each, sequence, each, offset)
                self._leave(room - each * length, sequence, full)
            if full < n and (rest := self.left[length]):
                self._run(length, rest, sequence + full, each, offset)
                self._leave(room - rest * length, sequence + full, 1)
                full += 1
            self._leave(room, sequence + full, n - full)


def planned_runs(counts: dict[int, int], size: int) -> np.ndarray:
    """The runs of the plan for ``counts`` pieces of each length, by length and rank."""
    return np.array(sorted(Plan(counts, size).runs), np.int64).reshape(-1, 5)


def run_places(runs: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, from their lengths and ranks among pieces of that length."""
    keys = (runs[:, 0] << 44) + runs[:, 1]
    _, first, sequence, each, offset = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
    nth = rank - first
    return sequence + nth // each, offset + nth % each * length


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table with ``doc_id``, ``piece`` and ``length``.

    Lengths lie between 1 and ``size``. Every piece is placed once and each sequence is filled
    without gaps from 0. An empty table stays empty.
    """
    counts = {int(r["length"]): int(r["n"]) for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = planned_runs(counts, size)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    parted = pieces.withColumn("rank_part", part)
    before = Window.partitionBy("length").orderBy("rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("length", "rank_part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "rank_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    inside = Window.partitionBy("length", "rank_part").orderBy("doc_id", "piece")
    ranked = (parted.withColumn("rank_inside", F.row_number().over(inside) - 1)
              .join(offsets, ["length", "rank_part"])
              .select(*pieces.columns, (F.col("rank_before") + F.col("rank_inside")).alias("rank")))

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, run_places(runs, length, rank))],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_in_order(pieces: DataFrame, size: int, stretch: int = STRETCH) -> DataFrame:
    """``pack`` for a corpus in the order of ``doc_id``, which must be unique to each document.

    Each stretch of about ``stretch`` sequences is packed by itself, in one task, and its
    sequences are numbered in a drawn order. Whatever mix of documents the order holds, each run
    of sequences therefore holds it too. Numbers of sequences ascend but leave gaps.
    """
    span = size * stretch
    costs = pieces.groupBy("doc_id").agg(F.sum(F.col("length") + PIECE_COST).alias("cost"))
    before = total_before(costs, "doc_id", "cost", "before").select("doc_id", "before")
    start = F.col("before") + F.col("start") + F.col("piece") * PIECE_COST

    def place(table: pa.Table) -> pa.Table:
        doc, piece, length = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "piece", "length"))
        order = np.lexsort((piece, doc, length))
        lengths, first, counts = np.unique(length[order], return_index=True, return_counts=True)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.repeat(first, counts)
        sequence, offset = run_places(planned_runs(dict(zip(lengths.tolist(), counts.tolist())), size), length, rank)
        number = table.column("stretch")[0].as_py()
        drawn = np.random.default_rng(number).permutation(int(sequence.max()) + 1)
        return table.drop_columns("stretch").append_column("sequence_id", pa.array(number * span + drawn[sequence])).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return pieces.join(before, "doc_id").select(*pieces.columns, F.floor(start / span).alias("stretch")).groupBy(
        "stretch").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece.

    Null ids, repeated rows and ties are pieces like any other.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, end_id, size, id_col, text_col),
                         new_work_dir(spark, "pieces"))
    return pack(pieces, size)
