"""Numbered, immutable table versions on any Hadoop-compatible file system.

A versioned table is a folder holding ``v=1``, ``v=2``, ... sub-folders of Parquet. A new
version is written with ``errorifexists`` under a number past every existing folder, finished
or not, so an existing version is never changed and an interrupted write blocks no later one.
A version that only adds rows to an earlier one holds just those rows, in a folder such as
``v=5-after-4``; reading version 5 then reads both. So a table grows at the cost of what is new.
One writer at a time: the check isn't atomic on every file system. Destructive updates (reset,
write-back, merge) write a new version instead of overwriting what they read, which also
avoids reading and overwriting one path in the same job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"^v=(\d+)(?:-after-(\d+))?$")
#: A version that would need more folders than this is written whole. Spark lists up to 32 without a job for it.
MOST_FOLDERS = 30


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _folders(spark: SparkSession, table: str) -> dict[int, tuple[str, int | None]]:
    """Path of each version's folder under ``table``, finished or not, and the version whose rows it adds to."""
    return {int(m[1]): (f"{table.rstrip('/')}/{m[0]}", int(m[2]) if m[2] else None)
            for m in map(_VERSION_DIR.match, _names(spark, table)) if m}


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, fetched from the JVM as one text: a call for each would add up."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hpath)))
    return [path.rpartition("/")[2] for path in found.strip("{}").split(",")]


def _finished(spark: SparkSession, folder: str) -> bool:
    fs, marker = _fs_and_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers present under ``table``, ascending (only completed writes count)."""
    return sorted(v for v, (folder, _) in _folders(spark, table).items() if _finished(spark, folder))


def version_folders(spark: SparkSession, table: str, version: int) -> list[str]:
    """The folders that hold the rows of a version, the newest first."""
    folders, paths = _folders(spark, table), []
    step: int | None = version
    while step is not None:
        # Rows are only ever added to a finished version, so one look is enough.
        if step not in folders or step == version and not _finished(spark, folders[step][0]):
            raise FileNotFoundError(f"no version {step} written under {table}")
        path, step = folders[step]
        paths.append(path)
    return paths


def next_number(spark: SparkSession, folder: str, prefix: str) -> int:
    """One more than the highest ``<prefix>=N`` sub-folder, finished or not; 1 for a new folder."""
    return max((int(m[1]) for n in _names(spark, folder) if (m := re.fullmatch(rf"{prefix}=(\d+)(-after-\d+)?", n))), default=0) + 1


def latest_version(spark: SparkSession, table: str) -> int | None:
    folders = _folders(spark, table)
    return next((v for v in sorted(folders, reverse=True) if _finished(spark, folders[v][0])), None)


def write_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of ``table`` and return its number."""
    spark = df.sparkSession
    nxt = next_number(spark, table, "v")
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/v={nxt}")
    return nxt


def append_version(rows: DataFrame, table: str, start: DataFrame | None = None, latest: DataFrame | None = None) -> int:
    """Add ``rows`` to the latest version of ``table`` and return the new version's number.

    Only ``rows`` are written, with the columns of the latest version. While there is no version,
    ``start`` is what they are added to, and both are written. The same happens once a version
    would lie in more than ``MOST_FOLDERS`` folders, so that reading stays fast. A caller that has
    read the latest version can hand it over as ``latest``.
    """
    spark = rows.sparkSession
    base = latest_version(spark, table)
    if base is None:
        return write_version(rows if start is None else start.unionByName(rows.select(start.columns)), table)
    before = latest or read_version(spark, table, base)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in before.schema])
    if len(version_folders(spark, table, base)) >= MOST_FOLDERS:
        return write_version(before.unionByName(rows), table)
    nxt = next_number(spark, table, "v")
    rows.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/v={nxt}-after-{base}")
    return nxt


def read_version(spark: SparkSession, table: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Read one version (the latest by default). A known ``schema`` saves a look into the files."""
    if version is None:
        version = latest_version(spark, table)
        if version is None:
            raise FileNotFoundError(f"no version written under {table}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*version_folders(spark, table, version))


def read_with_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return read_version(spark, table, version).withColumn("version", F.lit(version).cast("long"))
