"""Jobs over the delivered CSV files: parsing, rejects, consolidation, cleaning, merges.

Jobs that change data write new table versions in a fresh folder under the session's
shared folder and return what they wrote, read back. They also write their reports (rejected
files, audits) as tables in ``reports``, a folder for this run alone.

Each job tokenizes the files once, into a written table that all its steps read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefit import config
from sitefit.operators import ingest as I
from sitefit.sources import csv_bodies as CB
from sitefit.sources import csv_folder, versions
from sitefit.sources.tables import materialize, new_work_dir, read_table


def _tokenized(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    files = CB.latest_deliveries(read_table(spark, root, "csv_files"), kind)
    return materialize(CB.tokenize(files).drop("body"), new_work_dir(spark, "tokenized"))


def _rejects(files: DataFrame) -> DataFrame:
    return files.where(F.col("reason").isNotNull()).select("path", "kind", "file_id", "reason")


def parse_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every readable delivered file parsed under its own header."""
    return CB.records(_tokenized(spark, root)).select("path", "kind", "pos", *config.ROSTER_COLUMNS, "extra")


def csv_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files that cannot be read, with the reason."""
    return _rejects(_tokenized(spark, root))


def header_mapping(spark: SparkSession, root: str) -> DataFrame:
    """How each raw header of each readable file maps to a master column."""
    return CB.header_fields(_tokenized(spark, root))


def _legacy(spark: SparkSession, root: str):
    files = _tokenized(spark, root, "legacy")
    return files, CB.records(files)


def consolidate_legacy_files(spark: SparkSession, root: str, table: str | None = None,
                             reports: str | None = None) -> DataFrame:
    """One deduplicated master from all legacy files; written only if some file is readable.

    Reports: ``rejects`` and, with a master, ``audit``.
    """
    files, legacy = _legacy(spark, root)
    reports = reports or new_work_dir(spark, "consolidate_reports")
    _rejects(files).write.parquet(f"{reports}/rejects")
    kept = I.consolidate(legacy)
    if files.where(F.col("reason").isNull()).isEmpty():
        return kept
    table = table or f"{new_work_dir(spark, 'consolidate')}/master"
    master = kept.select(F.col("ord").alias("row_id"), *config.ROSTER_COLUMNS, "source_file")
    version = versions.write_version(master, table)
    written = versions.read_version(spark, table, version)
    I.consolidation_audit(files, legacy, written).write.parquet(f"{reports}/audit")
    return written.select(F.col("row_id").alias("ord"), "source_file", *config.ROSTER_COLUMNS)


def consolidation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records read, duplicates removed and kept, per legacy file and in total."""
    files, legacy = _legacy(spark, root)
    return I.consolidation_audit(files, legacy, I.consolidate(legacy))


def clean_legacy_grades(spark: SparkSession, root: str, out: str | None = None,
                        reports: str | None = None) -> DataFrame:
    """Cleaned records of the legacy files with a label column, written partitioned by file.

    Reports: ``audit``, the labels removed per file.
    """
    files, legacy = _legacy(spark, root)
    cleaned = I.clean_legacy_grades(legacy)
    out = out or f"{new_work_dir(spark, 'clean_legacy')}/cleaned"
    cols = cleaned.select("path", "pos", "label", "report", "scrubbed")
    cols.write.partitionBy("path").mode("errorifexists").parquet(out)
    reports = reports or new_work_dir(spark, "clean_legacy_reports")
    I.scrub_audit(files, cleaned).write.parquet(f"{reports}/audit")
    return spark.read.schema(cols.schema).parquet(out).select(*cols.columns)


def scrub_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels before and after cleaning, per qualifying legacy file."""
    files, legacy = _legacy(spark, root)
    return I.scrub_audit(files, I.clean_legacy_grades(legacy))


def drop_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of all readable drop files."""
    return CB.records(_tokenized(spark, root, "drop"))


def ingest_drop_files(spark: SparkSession, root: str, table: str | None = None,
                      reports: str | None = None) -> DataFrame:
    """Insert-only merge of the drop files into the master; a new version only if rows are added.

    The master is the latest version of ``table``, or the stored master entries while there is
    none. A new version of an existing table holds only the inserted rows and refers to the
    version before for the others. Reports: ``audit``, the rows loaded, added and pending.
    """
    work = new_work_dir(spark, "ingest")
    table = table or f"{work}/master"
    stored = versions.latest_version(spark, table)
    master = versions.read_version(spark, table, stored) if stored else read_table(spark, root, "master_entries")
    inserted = materialize(I.new_rows(master, drop_records(spark, root)), f"{work}/inserted")
    merged = I.with_new_rows(master, inserted)
    I.backlog_audit(merged).write.parquet(f"{reports or work + '/reports'}/audit")
    if inserted.isEmpty():
        return merged
    version = versions.append_version(inserted, table, master.select(*config.MASTER_COLUMNS))
    first = inserted.agg(F.min("row_id")).first()[0]
    return versions.read_version(spark, table, version).withColumn(
        "is_new", F.coalesce(F.col("row_id") >= first, F.lit(False)))


def backlog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, added by the merge, pending and crawlable."""
    master = read_table(spark, root, "master_entries")
    return I.backlog_audit(I.merge_new_rows(master, drop_records(spark, root)))


def rebuild_roster(spark: SparkSession, root: str, table: str | None = None, reports: str | None = None) -> DataFrame:
    """The roster rebuilt from the master and every delivered file, one fullest record per site.

    The master is kept as a version of ``table`` before the rebuilt roster becomes the next one.
    Reports: ``rejects``, the files that can't be read.
    """
    work = new_work_dir(spark, "rebuild")
    table = table or f"{work}/master"
    files = _tokenized(spark, root)
    _rejects(files).write.parquet(f"{reports or work + '/reports'}/rejects")
    master = read_table(spark, root, "master_entries")
    versions.write_version(master, table)
    version = versions.write_version(I.rebuild(master, CB.records(files)), table)
    return versions.read_version(spark, table, version)


def ingest_folder(spark: SparkSession, folder: str, master: DataFrame, table: str, pattern: str = "*.csv") -> DataFrame:
    """Merge the raw CSV files lying in ``folder`` into the latest version of ``table``.

    ``master`` is the roster to start from while ``table`` has no version. Every file is parsed
    under its own header; records come by path and position, and only those with a new URL are
    added. ``<table>-files`` remembers the files merged, so the next run reads only new and
    replaced ones, and ``<table>-rejects`` the unreadable ones with the reason. The master is
    written before the files are remembered: a run that stops in between repeats harmlessly.

    Returns the master after this run.
    """
    merged = csv_folder.merged_files(spark, f"{table}-files")
    changed = csv_folder.changed_files(spark, folder, merged, pattern)
    master = master.select(*config.MASTER_COLUMNS)
    version = versions.latest_version(spark, table)
    if version:
        master = versions.read_version(spark, table, version, master.schema)
    if changed is None:
        return master
    changed = changed.selectExpr("*", "'drop' AS kind", "CAST(NULL AS long) AS file_id", "modified_at AS arrived_at")
    files = materialize(CB.tokenize(changed).drop("body"), f"{new_work_dir(spark, 'drop-folder')}/tokenized")
    unknown = I.unknown_records(master, CB.records(files))
    # One query for the three figures: a run of few files costs little more than its jobs' start.
    n_new, n_rejected, last_id = unknown.agg(F.count("*")).crossJoin(files.agg(F.count("reason"))).crossJoin(
        master.agg(F.max("row_id"))).first()
    if n_new:
        added = I.numbered_rows(unknown, n_new, last_id)
        version = versions.append_version(added, table, master, master if version else None)
        master = versions.read_version(spark, table, version, master.schema)
    if n_rejected:
        versions.write_version(files.where("reason IS NOT NULL").select("path", "modified_at", "reason"), f"{table}-rejects")
    versions.append_version(files.select(csv_folder.FILE_KEYS), f"{table}-files", latest=merged)
    return master
