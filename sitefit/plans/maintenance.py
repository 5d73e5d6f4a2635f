"""Table maintenance jobs: numbered snapshots, result resets and the CSV export round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.operators import roster as R
from sitefit.sources import versions
from sitefit.sources.roster_csv import read_roster_csv, write_roster_csv
from sitefit.sources.tables import new_work_dir, read_table


def snapshot(master: DataFrame, table: str) -> DataFrame:
    """Keep ``master`` as the next numbered version of ``table``; return it read back."""
    version = versions.write_version(master, table)
    return versions.read_with_version(master.sparkSession, table, version)


def snapshot_master(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the current master as a new numbered version and read it back."""
    table = table or f"{new_work_dir(spark, 'snapshots')}/master"
    snap = snapshot(read_table(spark, root, "master_entries"), table)
    return snap.select("version", *config.MASTER_COLUMNS)


def reset_results(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Snapshot the master, then write a version with label and report nulled on every row."""
    table = table or f"{new_work_dir(spark, 'reset')}/master"
    master = read_table(spark, root, "master_entries")
    versions.write_version(master, table)
    version = versions.write_version(R.reset_results(master), table)
    return versions.read_version(spark, table, version).select(*config.MASTER_COLUMNS)


def export_master_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the master as header CSV and read it back with the roster reader."""
    path = path or f"{new_work_dir(spark, 'export')}/master_csv"
    write_roster_csv(read_table(spark, root, "master_entries"), path)
    back = read_roster_csv(spark, path, list(config.MASTER_COLUMNS))
    return back.withColumn("row_id", F.col("row_id").cast("long"))


_MASTER_LIST = ", ".join(config.MASTER_COLUMNS)

SNAPSHOT_MASTER_SQL = f"SELECT CAST(1 AS BIGINT) AS version, {_MASTER_LIST} FROM master_entries"

RESET_RESULTS_SQL = """
SELECT row_id, name, organization, topics, url, email,
       CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS report, source_file
FROM master_entries
"""


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_TOKENS_SQL = ", ".join(_sql_text(t) for t in config.CSV_NULL_TOKENS)

EXPORT_MASTER_CSV_SQL = "SELECT CAST(row_id AS BIGINT) AS row_id, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"
    for c in config.MASTER_COLUMNS if c != "row_id"
) + " FROM master_entries"
