"""The roster as header CSV: writing it and reading it back.

Writing keeps padding (no whitespace trimming), quotes fields with commas, quotes or line
breaks, doubles quotes, and writes nulls as empty fields. Reading accepts quoted cells that
span lines and doubled quotes, and turns cells exactly equal to a null token into null.

The export is a folder of CSV parts, each with the header, written in parallel; reading the
folder gives the whole table. (A single file would force the whole table through one task.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefit import config

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_roster_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (all columns as text) as header CSV under ``path``; never overwrites."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_roster_csv(spark: SparkSession, path: str, columns: list[str],
                    null_tokens=config.CSV_NULL_TOKENS) -> DataFrame:
    """Read header CSV written by ``write_roster_csv``; all columns as text, tokens as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true") \
        .option("mode", "PERMISSIVE").schema(schema).csv(path)
    tokens = list(null_tokens)
    return raw.select(*[
        F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in columns
    ])
