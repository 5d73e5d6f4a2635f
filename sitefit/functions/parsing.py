"""Python parsers over text columns, a bounded amount of text at a time.

Parsed pages and files take many times the memory of their text, and Spark hands a task up to
10,000 rows at once. So a task parses a stretch of them, hands over what it found and goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are parsed before the results are handed over; one longer text is parsed alone.
STRETCH_BYTES = 2_000_000


def stretches(texts: pa.Array, most: int = STRETCH_BYTES) -> Iterator[tuple[int, int]]:
    """First row and end of consecutive rows with at most ``most`` bytes of text, or of one row with more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def with_parsed(rows: DataFrame, text: str, inputs: list[str], parse: Callable[..., tuple], found: dict[str, tuple[T.DataType, pa.DataType]],
                drop: bool = False) -> DataFrame:
    """``rows`` with the columns ``found`` that ``parse`` makes of each row's ``inputs``.

    ``parse`` takes the values of the inputs and returns one value for each new column. ``text`` is
    the input whose length counts; ``drop`` leaves it out of the result.
    """
    kept = [f.name for f in rows.schema if not (drop and f.name == text)]
    kinds = [kind for _, kind in found.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in stretches(batch.column(text)):
                part = batch.slice(start, end - start)
                made = [parse(*values) for values in zip(*(part.column(c).to_pylist() for c in inputs))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(values, kind) for values, kind in zip(zip(*made), kinds))],
                    names=[*kept, *found])

    schema = [T.StructField(c, rows.schema[c].dataType) for c in kept] + [T.StructField(c, kind) for c, (kind, _) in found.items()]
    return rows.mapInArrow(run, T.StructType(schema))
