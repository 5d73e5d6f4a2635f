"""Finding and collapsing passages that repeat themselves word by word.

Broken scrapers and generators write the same words over and over. A run is a stretch of words in
which each word equals the one a fixed number of words before it, its period, and which holds at
least two periods. All runs of a text are found with a dictionary of basic factors, the names of
its stretches of 1, 2, 4, 8, ... words:

* at each length, a stretch is compared with its successors, the later places of the same name,
  at two to four times its length. One stretch in as many words stands for its surroundings, as
  every run with such a period holds one of them twice;
* successors at equal distances of at most the length are an arithmetic progression: they propose
  its difference, which a shorter length has found, and not the multiples;
* each proposed period is extended to both sides by comparing names from the longest to the
  shortest, so an extension takes as many steps as there are lengths. Proposals that end up with
  the same stretch are one run, whose period is the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefit.llm.words import Words, find_words, mix, row_keys, text_runs

#: Runs of fewer words are no runs: phrases such as "on and on and on".
SHORTEST_RUN = 12

U = np.uint64
SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed_text string")


def factor_names(keys: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words from each word on, and 0 after the last word."""
    names, size = [np.append(keys, U(0))], 1
    while 2 * size <= longest:
        half = names[-1]
        later = np.zeros(len(half), U)
        later[:-size] = half[size:]
        names.append(mix(half * U(0x9E3779B97F4A7C15) + mix(later)))
        names[-1][-1] = 0
        size *= 2
    return names


def proposed_pairs(names: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of equal stretches of ``size`` words among ``places``, and the places with an equal one.

    The first of a pair starts at a multiple of ``size``, the second two to four times ``size``
    later; for single words, one to four words later.
    """
    if not len(places):
        return places, places, places
    order = np.argsort(names[places], kind="stable")
    at, found = places[order], names[places[order]]
    same = found[1:] == found[:-1]
    shared = np.append(same, False) | np.append(False, same)
    at, found = at[shared], found[shared]
    if not len(at):
        return at, at, at
    group = np.cumsum(np.append(False, found[1:] != found[:-1]))
    reach = int(at.max()) + 4 * size + 1
    keys = group * reach + at
    gaps = np.append(np.diff(keys), -1)
    ends = np.append(np.flatnonzero(gaps[1:] != gaps[:-1]) + 1, len(gaps))
    progression_end = ends[np.searchsorted(ends, np.arange(len(gaps)), "right")]

    first = np.flatnonzero(at % size == 0)
    low = np.searchsorted(keys, keys[first] + (2 * size if size > 1 else 1))
    close = (gaps[first] > 0) & (gaps[first] <= size) & (size > 1)
    low = np.where(close, np.maximum(low, progression_end[first] + 1), low)
    counts = np.maximum(np.searchsorted(keys, keys[first] + 4 * size) - low, 0)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(at[first], counts), at[np.repeat(low, counts) + nth], np.sort(at)


def extended(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the end of the stretch around each pair in which the distance is a period."""
    start, end = a.copy(), b.copy()
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        here = name[end - b + a]
        end += np.where((here == name[end]) & (here != 0), size, 0)
        back = start - size
        start = np.where((back >= 0) & (name[back] == name[back + b - a]), back, start)
    return start, end


def find_runs(words: Words, shortest: int = SHORTEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by text, first word and period."""
    longest = int(np.diff(words.bounds).max(initial=0))
    keys = row_keys(words.hashes, words.rows)
    names = factor_names(keys, longest)
    places, size = np.arange(len(keys)), 1
    found = [np.zeros((3, 0), np.int64)]
    for name in names:
        a, b, places = proposed_pairs(name, places, size)
        start, end = extended(names, a, b)
        long = end - start >= np.maximum(shortest, 2 * (b - a))
        found.append(np.unique(np.stack([start, end, b - a])[:, long], axis=1))
        size *= 2
        if not len(places):
            break
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def repeated_words(n_words: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return np.cumsum(depth)[:-1] > 0


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST_RUN,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's runs and its text with only the first period of each run.

    Returns ``doc_id``, ``n_words``, ``runs`` (first word, length and period in words, by first
    word and period) and ``collapsed_text``, the words that stay, joined by one space. Rows are
    judged alone, so null and repeated ids and repeated rows are rows like others, and an empty
    table stays empty. Null, empty and blank texts have no words and no runs. Texts of any length
    are handled whole, in memory that grows with the longest text. Other columns are ignored.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_runs(batch.column(1)):
                words = find_words(data, offsets)
                start, length, period = find_runs(words, shortest)
                gone = repeated_words(len(words.rows), start, length, period)
                owners = words.rows[start]
                raw, kept = data.tobytes(), []
                for k, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                    if gone[a:b].any():
                        stay = np.flatnonzero(~gone[a:b]) + a
                        parts = [raw[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]
                    else:
                        parts = raw[offsets[k]: offsets[k + 1]].split()
                    kept.append(b" ".join(parts))
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.bounds[owners]), pa.array(length), pa.array(period)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:stop], pa.array(np.diff(words.bounds)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(stop - row + 1)), pa.int32()), runs),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)
