"""Delivered CSV files stored as whole bodies in a table (``csv_files``).

Each body is one value, so the tokenizing of a body is a per-value step: the standard
library's C ``csv`` reader splits it into records (quoted cells may span lines, ``""`` is a
quote, CR LF and LF both end a record). Everything after that is native Spark: latest
delivery per path, header aliases, null tokens, padding of short records, rejects.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefit import config
from sitefit.functions import text as TX
from sitefit.functions.parsing import with_parsed

RECORDS = {"__rows": (T.ArrayType(T.ArrayType(T.StringType())), pa.list_(pa.list_(pa.string())))}
BOM_PATTERN = r"^\x{feff}"


def split_records(body: str | None) -> list[list[str]] | None:
    """All records of a CSV text, the header first; empty lines are skipped. None if unreadable."""
    if body is None:
        return None
    csv.field_size_limit(sys.maxsize)
    try:
        return [r for r in csv.reader(io.StringIO(body, newline=""), strict=False) if r]
    except csv.Error:
        return None


def latest_deliveries(csv_files: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per path: its latest delivery (largest arrived_at, then file_id)."""
    files = csv_files if kind is None else csv_files.where(F.col("kind") == kind)
    best = files.groupBy("path").agg(
        F.max(F.struct("arrived_at", "file_id", "kind", "batch", "body")).alias("d")
    )
    return best.select("path", "d.kind", "d.file_id", "d.batch", "d.arrived_at", "d.body")


def first_arrivals(csv_files: DataFrame) -> DataFrame:
    """One row per path: its first delivery (smallest arrived_at, then file_id)."""
    best = csv_files.groupBy("path").agg(
        F.min(F.struct("arrived_at", "file_id", "kind", "batch", "body")).alias("d")
    )
    return best.select("path", "d.kind", "d.file_id", "d.batch", "d.arrived_at", "d.body")


def _text(value: str) -> str:
    """``value`` as a SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize(deliveries: DataFrame, aliases: dict[str, str] = config.HEADER_ALIASES) -> DataFrame:
    """Add ``header`` (raw), ``keys`` (stripped, lower-cased), ``targets`` (master column or
    null), ``records`` (data records) and ``reason`` (why the file is rejected, or null).

    Like ``records``, this is written as SQL text: an intake builds these steps for every run,
    and building them column by column took longer than running them.
    """
    no_bom = F.regexp_replace(F.col("body"), BOM_PATTERN, "")
    known = ", ".join(_text(x) for pair in aliases.items() for x in pair)
    read = with_parsed(deliveries.withColumn("__nobom", no_bom), "__nobom", ["__nobom"], lambda body: (split_records(body),), RECORDS)
    return read.selectExpr(
        "*", "coalesce(try_element_at(__rows, 1), CAST(array() AS array<string>)) AS header",
        "if(size(__rows) > 1, slice(__rows, 2, size(__rows) - 1), CAST(array() AS array<array<string>>)) AS records",
    ).selectExpr(
        "*", f"transform(header, h -> lower(regexp_replace(h, r'{TX.STRIP_PATTERN}', ''))) AS keys",
        f"""CASE WHEN regexp_replace(__nobom, r'{TX.STRIP_PATTERN}', '') = '' THEN 'empty'
                 WHEN __rows IS NULL THEN 'unparsable'
                 WHEN exists(records, r -> size(r) > size(header)) THEN 'too_many_fields' END AS reason""",
    ).selectExpr("* EXCEPT (__rows, __nobom, reason)", f"transform(keys, k -> try_element_at(map({known}), k)) AS targets", "reason")


def header_fields(tokenized: DataFrame) -> DataFrame:
    """One row per header field of each readable file: raw text, target and collisions."""
    ok = tokenized.where(F.col("reason").isNull())
    z = ok.select("path", "targets", F.posexplode("header").alias("__i", "raw"))
    earlier = F.slice("targets", 1, F.col("__i"))
    collision = F.col("target").isNotNull() & F.coalesce(
        F.array_contains(earlier, F.col("target")), F.lit(False))
    return z.withColumn("target", F.try_element_at("targets", F.col("__i") + 1)).select(
        "path", (F.col("__i") + 1).cast("int").alias("position"), "raw", "target",
        collision.alias("collision"),
    )


def records(tokenized: DataFrame, columns=config.ROSTER_COLUMNS,
            tokens=config.CSV_NULL_TOKENS) -> DataFrame:
    """One row per data record of each readable file, mapped to the master columns.

    A master column takes the leftmost non-null cell among the headers mapped to it; other
    headers go to ``extra`` by stripped lower-cased name (first occurrence of a name wins).
    Short records are padded with nulls.
    """
    nulls = ", ".join(_text(t) for t in tokens)
    return tokenized.where("reason IS NULL").selectExpr(
        "path", "kind", "file_id", "arrived_at", "keys", "targets", "posexplode(records) AS (__i, __cells)",
    ).selectExpr(
        "*", f"transform(__cells, v -> if(array_contains(array({nulls}), v), NULL, v)) AS cells",
    ).selectExpr(
        # arrays_zip pads the shorter arrays with nulls, which pads short records.
        "*", "arrays_zip(keys, targets, cells) AS __z",
    ).selectExpr(
        "path", "kind", "file_id", "arrived_at", "CAST(__i + 1 AS long) AS pos",
        *[f"try_element_at(filter(__z, x -> x.targets = {_text(c)} AND x.cells IS NOT NULL), 1).cells AS {c}" for c in columns],
        """map_from_entries(transform(
            filter(__z, (x, i) -> x.targets IS NULL AND x.keys IS NOT NULL AND array_position(keys, x.keys) = i + 1),
            x -> struct(x.keys AS key, x.cells AS value))) AS extra""",
        "keys", "cells",
    )
