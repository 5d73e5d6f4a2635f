"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens, and some cuts fall on the same byte. These shared cuts
divide the text into groups, the smallest parts that both tokenizers spell with whole tokens. They
are found by divide and conquer: in the middle of a stretch of tokens, the nearest token end that
the other tokenizer has too is located by bisection; both halves are then treated alike. A stretch
without any is part of one group. All stretches of a batch of texts take each step together.

The last tokens of a group end together and are linked. As one of two linked tokens always ends
with the bytes of the other, there are at most as many different links as the two vocabularies
have bytes, whatever the size of the corpus; so their counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitefit.llm.words import text_runs

#: Aligned texts are read back in parts of about this many tokens.
PART_TOKENS = 1 << 19
SPACE_MARK = "▁"
#: How byte-level tokenizers split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, n_a int, n_b int, n_groups int, a_ids binary, b_ids binary, a_last binary, b_last binary"


class Vocabulary:
    """The bytes of each token, to check that tokens spell their text."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def ends_in(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray | None:
        """Where each token ends in ``text``, or None if the tokens' bytes are not those of ``text``."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ends) or ends[-1] != len(text):
            return None
        spelled = self.data[np.arange(len(text)) + np.repeat(self.starts[ids] - ends + sizes, sizes)]
        return ends if np.array_equal(spelled, text) else None


class ByteLevelEncoder:
    """Encodes texts with the vocabulary of a byte-level tokenizer file whose ids follow its merges."""

    def __init__(self, path: str):
        # These vocabularies write each byte as a printable character: itself, or one from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        value = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(value[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.vocabulary = Vocabulary(tokens)
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)


class PieceEncoder:
    """Encodes texts with a sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.vocabulary = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.uint32)


@lru_cache(maxsize=2)
def encoders(byte_level: str, pieces: str) -> tuple[ByteLevelEncoder, PieceEncoder]:
    """The worker's encoders for two model files, kept between tasks."""
    return ByteLevelEncoder(byte_level), PieceEncoder(pieces)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end together, in order.

    Ends ascend through all texts; ``a_bounds`` holds each text's first token and the end.
    """
    partner = np.full(len(a_ends), -1)
    low, high = a_bounds[:-1], a_bounds[1:]
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        looking, away = np.flatnonzero(high > low), 0
        while len(looking):
            for at in ((away, -away) if away else (0,)):
                token = middle[looking] + at
                inside = (token >= low[looking]) & (token < high[looking])
                token = np.where(inside, token, 0)
                other = np.minimum(np.searchsorted(b_ends, a_ends[token]), len(b_ends) - 1)
                hit = inside & (b_ends[other] == a_ends[token])
                cut[looking[hit]] = token[hit]
                partner[token[hit]] = other[hit]
                looking = looking[~hit]
            away += 1
            looking = looking[(middle[looking] - away >= low[looking]) | (middle[looking] + away < high[looking])]
        split = cut >= 0
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    a = np.flatnonzero(partner >= 0)
    return a, partner[a]


def packed(values: np.ndarray, bounds: np.ndarray, largest: int) -> pa.Array:
    """Each text's values as little-endian integers of as few bytes as ``largest`` needs, 2 or 4."""
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * kind.itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])


def bit_shifts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each text's marks, one bit a token, and how far its bits lie behind its tokens."""
    first = np.append(0, np.cumsum(-(-np.diff(bounds) // 8)))
    return first, 8 * first[:-1] - bounds[:-1]


def marked(places: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's tokens as bits, lowest first, with those at ``places`` set; ``counts`` says how many each text has."""
    first, shifts = bit_shifts(bounds)
    bits = np.zeros(8 * first[-1], bool)
    bits[places + np.repeat(shifts, counts)] = True
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def marks(column: pa.Array, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The places that ``marked`` set; ``bounds`` holds each text's first token and the end."""
    _, shifts = bit_shifts(bounds)
    found = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(column.to_pylist()), np.uint8), bitorder="little"))
    return found - np.repeat(shifts, counts)


def unpacked(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The values of all texts in a column written by ``packed``; ``counts`` says how many each has."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, f"<u{len(data) // max(int(counts.sum()), 1) or 2}").astype(np.int64)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each text by two tokenizers and the groups in which they align.

    ``byte_level`` is a byte-level tokenizer file (side a), ``pieces`` a sentencepiece model that
    starts each text with a space (side b); side a gets the same space. ``a_last`` and ``b_last``
    mark the last token of each group with one bit a token, so that rows stay small for those who
    read many at once. ``unpacked`` reads ids and ``marks`` these bits. Strings of special tokens are ordinary text. All are empty for null and empty texts and those that one tokenizer alters, so
    that its tokens don't spell them. Rows stand alone: null and repeated ids and repeated rows
    are rows like others. Long texts are aligned whole; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = encoders(byte_level, pieces)
        schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int32()) for c in ("n_a", "n_b", "n_groups")),
                            *((c, pa.binary()) for c in ("a_ids", "b_ids", "a_last", "b_last"))])
        for batch in batches:
            for row, stop, data, offsets in text_runs(batch.column(1)):
                found = [[np.zeros(0, np.int64)] for _ in range(4)]
                counts = np.zeros((2, stop - row + 1), np.int64)
                before = 0
                for k, (start, end) in enumerate(zip(offsets, offsets[1:])):
                    if start == end:
                        continue
                    spelled = b" " + data[start:end].tobytes()
                    text = spelled.decode()
                    a, b = side_a.encode(text), side_b.encode(text[1:])
                    spelled = np.frombuffer(spelled, np.uint8)
                    a_ends, b_ends = side_a.vocabulary.ends_in(a, spelled), side_b.vocabulary.ends_in(b, spelled)
                    if a_ends is None or b_ends is None:
                        continue
                    for out, values in zip(found, (a, b, a_ends + before, b_ends + before)):
                        out.append(values)
                    before += len(spelled)
                    counts[:, k + 1] = len(a), len(b)
                a, b, a_ends, b_ends = map(np.concatenate, found)
                a_bounds, b_bounds = np.cumsum(counts, axis=1)
                a_cuts, b_cuts = shared_cuts(a_ends, b_ends, a_bounds)
                cuts = np.searchsorted(a_cuts, a_bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:stop], *(pa.array(np.diff(x), pa.int32()) for x in (a_bounds, b_bounds, cuts)),
                     packed(a, a_bounds, len(side_a.vocabulary.sizes)), packed(b, b_bounds, len(side_b.vocabulary.sizes)),
                     marked(a_cuts, np.diff(cuts), a_bounds), marked(b_cuts, np.diff(cuts), b_bounds)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_TOKENS`` tokens, which bounds a task's memory."""
    for batch in batches:
        part = np.cumsum(batch.column("n_a").to_numpy(), dtype=np.int64) // PART_TOKENS
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(i, j - i) for i, j in zip(bounds, bounds[1:]) if j > i)


class Aligned:
    """The columns of a batch of aligned texts as flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        n_a, n_b, n_groups = (batch.column(c).to_numpy() for c in ("n_a", "n_b", "n_groups"))
        self.a, self.b = unpacked(batch.column("a_ids"), n_a), unpacked(batch.column("b_ids"), n_b)
        self.a_bounds, self.b_bounds, self.cuts = (np.append(0, np.cumsum(n, dtype=np.int64)) for n in (n_a, n_b, n_groups))
        self.a_ends = marks(batch.column("a_last"), n_groups, self.a_bounds) + 1
        self.b_ends = marks(batch.column("b_last"), n_groups, self.b_bounds) + 1
        self.links = (self.a[self.a_ends - 1] << 32) | self.b[self.b_ends - 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id`` and ``n``: how often two tokens end together in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            links, n = np.unique(Aligned(batch).links, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(links >> 32, pa.int32()), pa.array(links & 0xFFFFFFFF, pa.int32()), pa.array(n)],
                names=["a_id", "b_id", "n"])

    return aligned.mapInArrow(run, "a_id int, b_id int, n long").groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def spelled_groups(found: Aligned) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group."""
    sizes_a, sizes_b = (np.diff(ends, prepend=0) for ends in (found.a_ends, found.b_ends))
    place_a = np.arange(len(found.a)) + np.repeat(found.b_ends - sizes_b, sizes_a)
    place_b = np.arange(len(found.b)) + np.repeat(found.a_ends, sizes_b)
    items = np.empty(len(found.a) + len(found.b), np.int64)
    items[place_a], items[place_b] = found.a * 3, found.b * 3
    items[place_a[found.a_ends - 1]] += 1
    items[place_b[found.b_ends - 1]] += 2
    known = id_texts(1 << (int(items.max(initial=0)) // 3).bit_length())
    bounds = found.a_bounds + found.b_bounds
    return [b"".join(map(known.__getitem__, items[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def id_texts(size: int) -> list[bytes]:
    """Each id below ``size`` in decimal with each of the three marks that can follow it."""
    return [b"%d%c" % (i, mark) for i in range(size) for mark in b",|;"]


def describe_alignment(aligned: DataFrame) -> DataFrame:
    """One row per text of a stored table of ``align_tokens``: how well its links agree with the corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links; ``n_best`` the
    links that are their b token's most frequent ones in the corpus, ties included; ``count_sum``
    adds up the corpus counts of all links. ``groups_sha256`` is a checksum of the groups, and
    empty for texts without tokens. The link counts that each task receives are bounded by the
    bytes of both vocabularies.
    """
    table = link_counts(aligned).toArrow()
    keys = (table["a_id"].to_numpy().astype(np.int64) << 32) | table["b_id"].to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], table["n"].to_numpy()[order]
    highest = np.zeros(int((keys & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, keys & 0xFFFFFFFF, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((keys, counts, counts == highest[keys & 0xFFFFFFFF]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = sent.value
        for batch in parts(batches):
            found = Aligned(batch)
            at = np.searchsorted(keys, found.links)
            sums = [np.diff(np.append(0, np.cumsum(x[at]))[found.cuts]) for x in (best.astype(np.int64), counts)]
            n_groups = np.diff(found.cuts)
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in spelled_groups(found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (np.diff(found.a_bounds), np.diff(found.b_bounds),
                                                         n_groups, n_groups, *sums, digests))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
