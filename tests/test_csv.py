"""Delivered-CSV parsing, consolidation, cleaning and drop merges.

Hand-written bodies cover the format edge cases; a brute-force pass in plain Python over
the sf0.1 files checks consolidation, cleaning and the insert-only merge.
"""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitefit import config
from sitefit.operators import ingest as I
from sitefit.plans import ingest as G
from sitefit.sources import csv_bodies as CB

T0 = dt.datetime(2024, 1, 1)

# Made-up delivered files exercising the CSV format rules.
FILES = [
    (1, "legacy/a.csv", "legacy", 1, T0,
     "\ufeffNome , Website,fit,analise_llm,Notes\r\n"
     '"Ana, B",http://a/,High,"line1\nline ""2""",x\r\n'
     "Caio,N/A, N/A ,,\r\n"
     "Short,http://s\r\n"),
    (2, "legacy/b.csv", "legacy", 1, T0, "professor,email,EMAIL,website\nDi,,d@x,http://d\n"),
    (3, "legacy/c.csv", "legacy", 1, T0, "nome,website\nEd,http://e,extra\n"),
    (4, "legacy/d.csv", "legacy", 1, T0, "   \n"),
    (5, "legacy/e.csv", "legacy", 1, T0, "nome,website\n"),
    (6, "legacy/b.csv", "legacy", 2, T0 - dt.timedelta(days=1), "nome\nOld\n"),
]
SCHEMA = "file_id long, path string, kind string, batch long, arrived_at timestamp, body string"


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, SCHEMA)


def test_records_follow_the_format_rules(files):
    recs = {(r["path"], r["pos"]): r for r in CB.records(CB.tokenize(CB.latest_deliveries(files)))
            .collect()}
    a1 = recs[("legacy/a.csv", 1)]
    assert a1["name"] == "Ana, B" and a1["url"] == "http://a/" and a1["label"] == "High"
    assert a1["report"] == 'line1\nline "2"' and a1["extra"] == {"notes": "x"}
    a2 = recs[("legacy/a.csv", 2)]
    assert a2["url"] is None and a2["label"] == " N/A " and a2["report"] is None
    a3 = recs[("legacy/a.csv", 3)]
    assert a3["url"] == "http://s" and a3["label"] is None and a3["extra"] == {"notes": None}
    b1 = recs[("legacy/b.csv", 1)]
    assert b1["name"] == "Di" and b1["email"] == "d@x"
    assert not any(p == "legacy/c.csv" for p, _ in recs)


def test_rejects_and_header_mapping(files):
    tok = CB.tokenize(CB.latest_deliveries(files))
    reasons = {r["path"]: r["reason"] for r in tok.collect()}
    assert reasons == {"legacy/a.csv": None, "legacy/b.csv": None,
                       "legacy/c.csv": "too_many_fields", "legacy/d.csv": "empty",
                       "legacy/e.csv": None}
    fields = {(r["path"], r["position"]): (r["raw"], r["target"], r["collision"])
              for r in CB.header_fields(tok).collect()}
    assert fields[("legacy/a.csv", 1)] == ("Nome ", "name", False)
    assert fields[("legacy/a.csv", 5)] == ("Notes", None, False)
    assert fields[("legacy/b.csv", 3)] == ("EMAIL", "email", True)


def test_clean_legacy_grades_cascades_within_file(files):
    legacy = CB.records(CB.tokenize(CB.latest_deliveries(files, "legacy")))
    rows = {(r["path"], r["pos"]): r for r in I.clean_legacy_grades(legacy).collect()}
    assert set(p for p, _ in rows) == {"legacy/a.csv"}
    assert rows[("legacy/a.csv", 1)]["scrubbed"] and rows[("legacy/a.csv", 1)]["report"] is None
    assert rows[("legacy/a.csv", 2)]["label"] == " N/A "


def written(spark, tmp_path, rows):
    """A tables folder whose delivered files are ``rows``."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/csv_files.parquet")
    return str(tmp_path)


def test_jobs_write_their_reports(spark, tmp_path):
    header_only = (7, "legacy/f.csv", "legacy", 1, T0, "nome,fit\n")
    root = written(spark, tmp_path, [*FILES, header_only])
    G.consolidate_legacy_files(spark, root, reports=f"{root}/merge")
    rejects = spark.read.parquet(f"{root}/merge/rejects").collect()
    assert {(r["path"], r["reason"]) for r in rejects} == {
        ("legacy/c.csv", "too_many_fields"), ("legacy/d.csv", "empty")}
    audit = {r["path"]: tuple(r)[1:] for r in spark.read.parquet(f"{root}/merge/audit").collect()}
    assert audit == {"legacy/a.csv": (3, 0, 3), "legacy/b.csv": (1, 0, 1), "legacy/e.csv": (0, 0, 0),
                     "legacy/f.csv": (0, 0, 0), None: (4, 0, 4)}
    G.clean_legacy_grades(spark, root, reports=f"{root}/clean")
    for scrubbed in (spark.read.parquet(f"{root}/clean/audit"), G.scrub_audit(spark, root)):
        assert {tuple(r) for r in scrubbed.collect()} == {("legacy/a.csv", 2, 1, 1), ("legacy/f.csv", 0, 0, 0)}


def test_total_row_without_readable_files(spark, tmp_path):
    root = written(spark, tmp_path, [FILES[3]])
    assert [tuple(r) for r in G.consolidation_audit(spark, root).collect()] == [(None, 0, 0, 0)]
    assert G.consolidate_legacy_files(spark, root).count() == 0


def test_merge_is_insert_only_and_idempotent(spark):
    master = spark.createDataFrame(
        [(1, "m1", None, None, "http://a", None, None, None, None),
         (5, "m5", None, None, None, None, None, None, None)],
        ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in config.MASTER_COLUMNS))
    incoming = spark.createDataFrame(
        [("f1", 1, "x", "http://a"), ("f1", 2, "y", "http://b"), ("f2", 1, "z", "http://b"),
         ("f2", 2, "w", None), ("f0", 1, "v", "http://c")],
        "path string, pos long, name string, url string")
    for c in config.ROSTER_COLUMNS:
        if c not in incoming.columns:
            incoming = incoming.withColumn(c, F.lit(None).cast("string"))
    merged = I.merge_new_rows(master, incoming)
    rows = sorted((r["row_id"], r["name"], r["url"], r["is_new"]) for r in merged.collect())
    assert rows == [(1, "m1", "http://a", False), (5, "m5", None, False),
                    (6, "v", "http://c", True), (7, "y", "http://b", True)]
    again = I.new_rows(merged.drop("is_new"), incoming)
    assert again.count() == 0


def _brute_files(root, kind):
    rows = pq.read_table(f"{root}/csv_files.parquet").to_pylist()
    latest = {}
    for r in sorted(rows, key=lambda r: (r["arrived_at"], r["file_id"])):
        latest[r["path"]] = r
    out = {}
    for path, r in sorted(latest.items()):
        if r["kind"] != kind:
            continue
        body = r["body"].removeprefix("\ufeff")
        if not body.strip():
            continue
        recs = [x for x in csv.reader(io.StringIO(body, newline="")) if x]
        header, data = recs[0], recs[1:]
        if any(len(x) > len(header) for x in data):
            continue
        keys = [h.strip().lower() for h in header]
        mapped = []
        for x in data:
            cells = [None if v in config.CSV_NULL_TOKENS else v for v in x]
            cells += [None] * (len(keys) - len(cells))
            rec = {c: None for c in config.ROSTER_COLUMNS}
            for k, v in zip(keys, cells):
                t = config.HEADER_ALIASES.get(k)
                if t and rec[t] is None:
                    rec[t] = v
            rec["__fit"] = cells[keys.index("fit")] if "fit" in keys else "__absent"
            mapped.append(rec)
        out[path] = mapped
    return out


def _key(url):
    if url is None:
        return None
    return url.strip().rstrip("/")


def test_consolidation_matches_bruteforce(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    files = _brute_files(root, "legacy")
    last, order = {}, 0
    for path, recs in files.items():
        for rec in recs:
            order += 1
            last[_key(rec["url"])] = (order, path, rec["name"], rec["url"], rec["label"])
    want = sorted(last.values())
    got = sorted((r["ord"], r["source_file"], r["name"], r["url"], r["label"])
                 for r in G.consolidate_legacy_files(spark, root).collect())
    assert got == want
    audit = {r["path"]: (r["rows_read"], r["kept"]) for r in G.consolidation_audit(spark, root)
             .collect()}
    assert audit[None] == (order, len(want))


def test_cleaning_matches_bruteforce(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want = {}
    for path, recs in _brute_files(root, "legacy").items():
        if not recs or recs[0]["__fit"] == "__absent":
            continue
        labels = [None if (r["__fit"] or "").strip().lower() in config.LEGACY_GRADES
                  and r["__fit"] is not None else r["__fit"] for r in recs]
        hit = any(a != b for a, b in zip(labels, [r["__fit"] for r in recs]))
        for pos, (r, lab) in enumerate(zip(recs, labels), start=1):
            want[(path, pos)] = (lab, None if hit and lab is None else r["report"])
    got = {(r["path"], r["pos"]): (r["label"], r["report"])
           for r in G.clean_legacy_grades(spark, root).collect()}
    assert got == want


def test_ingest_matches_bruteforce(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    master = pq.read_table(f"{root}/master_entries.parquet").to_pylist()
    known = {m["url"] for m in master}
    base = max(m["row_id"] for m in master)
    added = []
    for path, recs in _brute_files(root, "drop").items():
        for rec in recs:
            if rec["url"] not in known:
                known.add(rec["url"])
                added.append((base + len(added) + 1, rec["name"], rec["url"], path))
    got = sorted((r["row_id"], r["name"], r["url"], r["source_file"])
                 for r in G.ingest_drop_files(spark, root).collect() if r["is_new"])
    assert got == added
    audit = G.backlog_audit(spark, root).collect()[0]
    assert audit["loaded"] == len(master) and audit["added"] == len(added)
