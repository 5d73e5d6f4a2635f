"""Raw CSV files in a folder, each read whole under its own header, and again only if it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefit.sources import versions

FILE_KEYS = ["path", "modified_at", "length"]
SEEN_TYPE = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
                          T.StructField("length", T.LongType())])


def _files(spark: SparkSession, folder: str, places: list[str] | str, pattern: str) -> DataFrame:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(fs.makeQualified(hpath).toString()) + 2
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(places)
    return found.select(F.col("path").alias("place"), F.expr(f"substring(path, {start})").alias("path"),
                        F.col("modificationTime").alias("modified_at"), "length", "content")


def merged_files(spark: SparkSession, seen: str) -> DataFrame | None:
    """The files that the table ``seen`` remembers, if it has a version."""
    version = versions.latest_version(spark, seen)
    return versions.read_version(spark, seen, version, SEEN_TYPE) if version else None


def changed_files(spark: SparkSession, folder: str, merged: DataFrame | None, pattern: str = "*.csv") -> DataFrame | None:
    """Files under ``folder`` that ``merged`` lacks in their present state, with their text.

    Returns ``path`` below the folder, ``modified_at``, ``length`` and ``body``, which is null if
    the file isn't UTF-8; None if there is no such file. Only the listing of other files is read.
    """
    listed = _files(spark, folder, folder, pattern).drop("content")
    if merged:
        listed = listed.join(merged, FILE_KEYS, "left_anti")
    places = [r[0] for r in listed.select("place").collect()]
    if not places:
        return None
    return _files(spark, folder, places, pattern).select(
        *FILE_KEYS, F.try_validate_utf8(F.col("content").cast("string")).alias("body"))
