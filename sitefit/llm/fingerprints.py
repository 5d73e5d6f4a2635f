"""Short fingerprints of whole texts, from which the likeness of two texts can be estimated.

A text is the set of its five-word shingles. Each shingle is hashed once; the upper bits of the
hash choose one of the fingerprint's bins, and a bin keeps its smallest hash. Bins that stay empty
borrow from a full one: every bin has its own fixed order of the others and takes the first that
is full. So two texts agree on a bin with the probability of their Jaccard similarity, also if
they have few shingles. Each bin hashes its shingle once more, so that bins with the same shingle
differ, and only the lowest bits are stored. Unlike bins then agree by chance once in 2**bits,
which the estimate takes out again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitefit.llm.words import Words, find_words, mix, text_runs

SHINGLE_WORDS = 5
BINS = 256
#: Stored bits of a bin: 1, 2, 4 or 8.
BITS = 4

U = np.uint64
_BEFORE_TEXT = U(0x8CB92BA72F3D8DD7)


def _donor_order() -> np.ndarray:
    bins = np.arange(BINS, dtype=U)
    return np.argsort(mix(mix(bins + U(1))[:, None] + bins), axis=1)


DONORS = _donor_order()


def shingle_hashes(words: Words) -> np.ndarray:
    """Hash of the five words up to each word; words before the text count as one fixed word.

    A text thus has as many shingles as words, and short texts that begin alike share some.
    """
    place = np.arange(len(words.rows)) - words.bounds[words.rows]
    hashes = np.zeros(len(place), U)
    for back in range(SHINGLE_WORDS - 1, -1, -1):
        term = np.where(place >= back, np.roll(words.hashes, back), _BEFORE_TEXT)
        hashes = hashes * U(0xD6E8FEB86659FD93) + term
    return mix(hashes)


def smallest_in_bins(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The smallest hash of each row's bins, hashed by bin; empty bins borrow. Rows without shingles are 0."""
    found = np.full((n_rows, BINS), ~U(0))
    slot = (hashes >> U(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(found.reshape(-1), rows * BINS + slot, hashes)
    full = found != ~U(0)
    row, slot = np.nonzero(~full & full.any(axis=1)[:, None])
    for turn in range(BINS):
        if not len(row):
            break
        donor = DONORS[slot, turn]
        hit = full[row, donor]
        found[row[hit], slot[hit]] = found[row[hit], donor[hit]]
        row, slot = row[~hit], slot[~hit]
    return np.where(full.any(axis=1)[:, None], mix(found + np.arange(BINS, dtype=U)), U(0))


def packed(values: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of each value, side by side in bytes."""
    low = (values & U(2**BITS - 1)).astype(np.uint8).reshape(len(values), -1, 8 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 8, BITS, dtype=np.uint8), axis=2)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column, as binary of ``BINS * BITS / 8`` bytes.

    Texts with the same words in the same order have the same fingerprint. Null, empty and blank
    texts have no words; their fingerprint is all zeros. Long texts are read whole; each row
    stands alone, so repeated rows and empty tables need no care.
    """
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        out: list[bytes] = []
        for row, end, data, offsets in text_runs(pa.array(texts, pa.string(), from_pandas=True)):
            words = find_words(data, offsets)
            out += map(bytes, packed(smallest_in_bins(shingle_hashes(words), words.rows, end - row)))
        return pd.Series(out, texts.index, dtype=object)

    return run(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1; null if one is null.

    Equal fingerprints, those of texts without words included, give 1.
    """
    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        known = (left.notna() & right.notna()).to_numpy()
        x, y = (np.frombuffer(b"".join(s[known]), np.uint8).reshape(-1, BINS * BITS // 8) for s in (left, right))
        differ = (x ^ y)[:, :, None] >> np.arange(0, 8, BITS, dtype=np.uint8) & (2**BITS - 1)
        agree = (differ == 0).mean(axis=(1, 2))
        chance = 2.0**-BITS
        out = pd.Series(np.nan, left.index)
        out[known] = np.clip((agree - chance) / (1 - chance), 0, 1)
        return out.astype(object).where(known, None)

    return run(a, b)
