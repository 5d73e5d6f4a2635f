"""Surface statistics of whole documents, the input of the quality operators.

One pass over the texts gives one narrow row per document. A null or empty text has every
count zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefit.llm.words import (
    covered, find_words, per_row, repeated, row_keys, span_hashes, text_runs, windows,
)

REPEAT_WINDOW = 5

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line of the text",
    "n_repeat_words": "words in five-word windows found twice or more in the text",
    "n_distinct_words": "distinct words",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_upper": "ASCII capitals",
    "n_digits": "ASCII digits",
    "n_short_words": "words of at most three bytes",
    "n_common_words": "words that are function words of English, French, German or Spanish",
    "n_ended_lines": "lines with a word whose last word ends in . ! or ?",
}

#: Frequent function words: English, French, German, Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on or are this from "
    "de la le et les des en un du une est que pour qui dans au par pas sur avec "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la que el en y a los del se las por un para con no una su al lo"
).split()


def _is(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS = _is(b"#*$%&|<>")
UPPER = _is(bytes(range(65, 91)))
DIGITS = _is(bytes(range(48, 58)))
LETTERS = _is(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
ENDINGS = _is(b".!?")
CODE_POINTS = ~_is(bytes(range(128, 192)))


def _common_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(COMMON_WORDS).encode(), np.uint8)
    return np.unique(find_words(text, np.array([0, len(text)])).hashes)


COMMON_HASHES = _common_hashes()


def count_run(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of the texts that ``offsets`` marks in ``data``."""
    words = find_words(data, offsets)
    n = len(words.rows)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    opens = np.union1d(offsets[:-1][offsets[1:] > offsets[:-1]], np.flatnonzero(data == 10) + 1)
    opens = opens[opens < len(data)]
    closes = np.append(opens[1:], len(data))
    closes = closes - (data[closes - 1] == 10)
    first, after = np.searchsorted(words.starts, opens), np.searchsorted(words.starts, closes)
    full = after > first
    opens, closes, after = opens[full], closes[full], after[full]
    line_rows = words.rows[after - 1]
    lines = row_keys(span_hashes(data, opens, closes), line_rows)
    first_lines = np.unique(lines, return_index=True)[1]
    rows = len(offsets) - 1
    n_lines = np.bincount(line_rows, minlength=rows)

    in_window, same_text = windows(words, REPEAT_WINDOW)
    twice = np.zeros(len(in_window), bool)
    at = np.flatnonzero(same_text)
    twice[at] = repeated(row_keys(in_window[at], words.rows[at]))
    repeats = covered(twice, REPEAT_WINDOW, n)
    distinct = np.unique(row_keys(words.hashes, words.rows), return_index=True)[1]
    letters = np.add.reduceat(LETTERS[data], words.starts, dtype=np.int64) if n else np.zeros(0)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": per_row(inside & CODE_POINTS[data], offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_rows[first_lines], minlength=rows),
        "n_repeat_words": per_row(repeats, words.bounds),
        "n_distinct_words": np.bincount(words.rows[distinct], minlength=rows),
        "n_letter_words": per_row(letters > 0, words.bounds),
        "n_upper": per_row(UPPER[data], offsets),
        "n_digits": per_row(DIGITS[data], offsets),
        "n_short_words": per_row(words.ends - words.starts <= 3, words.bounds),
        "n_common_words": per_row(np.isin(words.hashes, COMMON_HASHES), words.bounds),
        "n_ended_lines": np.bincount(line_rows[ENDINGS[data[words.ends[after - 1] - 1]]], minlength=rows),
    }


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the counts of ``COUNTS``; other columns are ignored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_runs(batch.column(1)):
                counts = count_run(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                    names=["doc_id", *COUNTS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, schema)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def ratios() -> dict[str, Column]:
    """Length-independent statistics over the columns of ``document_statistics``."""
    return {
        "words": F.log1p(F.col("n_words").cast("double")),
        "word_length": _share("word_chars", "n_words"),
        "symbols": _share("n_symbols", "n_words"),
        "dup_lines": _share("n_dup_lines", "n_lines"),
        "repeats": _share("n_repeat_words", "n_words"),
        "variety": F.col("n_distinct_words") / F.sqrt(F.greatest(F.col("n_words"), F.lit(1))),
        "letter_words": _share("n_letter_words", "n_words"),
        "capitals": _share("n_upper", "word_chars"),
        "digits": _share("n_digits", "word_chars"),
        "short_words": _share("n_short_words", "n_words"),
        "common_words": (F.col("n_common_words") + 1) / (F.col("n_words") + 10),
        "ended_lines": _share("n_ended_lines", "n_lines"),
    }
