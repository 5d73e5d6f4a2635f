"""Snapshots, resets and the CSV round trip."""

from conftest import assert_same, rows_of
from sitefit import config
from sitefit.plans import maintenance as MT
from sitefit.sources import versions
from sitefit.sources.roster_csv import read_roster_csv, write_roster_csv
from sitefit.sources.tables import new_work_dir

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.CSV_NULL_TOKENS)
ROUND_TRIP_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END" for c in config.MASTER_COLUMNS[1:]
) + " FROM master_entries"


def test_export_round_trip_loses_only_null_tokens(spark, root, odd_root):
    assert_same(MT.export_master_csv(spark, root), root, ROUND_TRIP_SQL)
    assert_same(MT.export_master_csv(spark, odd_root), odd_root, ROUND_TRIP_SQL)


def test_csv_edge_cells_survive(spark):
    # Made-up cells with padding, quotes, commas, line breaks and null tokens.
    rows = [("1", ' padded ', 'a "quote", comma', "line\nbreak\r\nx", " N/A", "N/A", "", None)]
    cols = ["a", "b", "c", "d", "e", "f", "g", "h"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = f"{new_work_dir(spark, 'test')}/csv"
    write_roster_csv(df, path)
    back = read_roster_csv(spark, path, cols).collect()[0]
    assert tuple(back) == ("1", " padded ", 'a "quote", comma', "line\nbreak\r\nx", " N/A",
                           None, None, None)


def test_snapshots_never_overwrite(spark, root):
    table = f"{new_work_dir(spark, 'test')}/master"
    first = MT.snapshot_master(spark, root, table)
    second = MT.snapshot_master(spark, root, table)
    assert {r["version"] for r in first.collect()} == {1}
    assert {r["version"] for r in second.collect()} == {2}
    assert versions.list_versions(spark, table) == [1, 2]
    assert_same(versions.read_version(spark, table, 1).select(*config.MASTER_COLUMNS), root,
                "SELECT * FROM master_entries")


def test_reset_keeps_a_restorable_snapshot(spark, root):
    table = f"{new_work_dir(spark, 'test')}/master"
    out = MT.reset_results(spark, root, table)
    assert out.where("label IS NOT NULL OR report IS NOT NULL").count() == 0
    assert_same(versions.read_version(spark, table, 1), root, "SELECT * FROM master_entries")
    again = MT.reset_results(spark, root)
    assert rows_of(again) == rows_of(out)
