"""Words, word hashes and word windows of whole Arrow text columns.

The functions work on the bytes of many texts at once, so a task spends no Python step per
word. A word is a run of characters other than space, tab, newline, vertical tab, form feed
and carriage return, taken unchanged. Hashes are 64-bit and depend on the content alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 21
#: Longest span hashed by prefix sums; longer ones go through a cryptographic hash.
SPAN_BYTES = 1 << 20

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15)
_BASE_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = U(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(29))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SPAN_BYTES + 1)
_DOWN = _powers(_BASE_INVERSE, SPAN_BYTES + 1)


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row offsets into them); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per byte, word or line) within each row of ``offsets``."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=np.int64)
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; the spans ascend and don't overlap."""
    out = np.zeros(len(starts), U)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + SPAN_BYTES, "right"))
        if j <= i:
            digest = hashlib.blake2b(data[starts[i]: ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        first = starts[i]
        block = data[first: ends[j - 1]]
        sums = np.zeros(len(block) + 1, U)
        np.cumsum(_BYTE_VALUES[block] * _UP[: len(block)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * _DOWN[s])
        i = j
    return out


@dataclass
class Words:
    """The words of a run of texts: byte spans, the row of each, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that ``offsets`` marks in ``data``."""
    inside = ~IS_SPACE[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = ~inside[:-1]
    opens[offsets] = True
    starts = np.flatnonzero(inside & opens[:-1])
    closes = opens[1:].copy()
    closes[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & closes) + 1
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1,
                 np.searchsorted(starts, offsets), span_hashes(data, starts, ends))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and which of them lie in one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U), np.zeros(0, bool)
    h = words.hashes[:n].copy()
    for k in range(1, size):
        h *= _STEP
        h += words.hashes[k: n + k]
    return mix(h), words.rows[:n] == words.rows[size - 1:]


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that ``starts`` marks."""
    out = np.zeros(n_words, bool)
    for k in range(size):
        out[k: k + len(starts)] |= starts[: n_words - k]
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Make equal hashes of different rows different."""
    return hashes ^ mix((rows.astype(U) + U(1)) * _BASE)


def sequence_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each row's whole word sequence, as signed 64-bit values."""
    place = (np.arange(len(words.rows)) - words.bounds[words.rows]).astype(U)
    keys = []
    for salt in (U(0xA0761D6478BD642F), U(0xE7037ED1A0B428DB)):
        terms = mix(words.hashes + mix(place * _BASE + salt))
        out = np.zeros(len(words.bounds) - 1, U)
        full = np.flatnonzero(words.bounds[1:] > words.bounds[:-1])
        if len(full):
            out[full] = np.add.reduceat(terms, words.bounds[:-1][full])
        keys.append(mix(out).view(np.int64))
    return keys[0], keys[1]
