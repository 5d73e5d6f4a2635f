"""Reading the stored tables and choosing where jobs write their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "master_entries", "csv_files", "site_pages", "model_attempts", "result_log",
    "model_ladder", "candidate_profiles",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables (``spark.checkpoint.dir``).

    On a cluster this must be configured, because every executor has to reach it. Only a
    local session without a setting gets a private temporary folder, which is then also set
    as the session's checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that every executor reaches"
        )
    local = tempfile.mkdtemp(prefix="sitefit-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/sitefit/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from the
    start) and makes every later reader share one evaluation of expensive Python steps.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` at ``path`` bucketed and sorted by ``key``; read it back as a table.

    The bucket count is the session's shuffle partition count, so a later join on ``key``
    shuffles only the other side into matching partitions and reads this side in place.
    The table is registered in the session catalog under a fresh name (its files live at
    ``path``, like ``materialize``).
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sitefit_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key) \
        .option("path", path).saveAsTable(name)
    return spark.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
