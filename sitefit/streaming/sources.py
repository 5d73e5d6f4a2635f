"""Streaming reads of stored tables.

A table is a folder of Parquet files (or one file inside a folder of tables). The file
stream picks up files that appear later; ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitefit.sources.tables import is_dir


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of parts or a single ``*.parquet`` file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
