"""Streaming jobs: stopped after some files, resumed from the checkpoint, equal to batch answers."""

import csv
import io
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from sitefit import config
from sitefit.operators import crawl as C
from sitefit.operators import results as RS
from sitefit.plans import streams as S
from sitefit.sources.tables import new_work_dir, read_table


def write_chunks(folder, table, chunks, start=0):
    """Write row chunks as separate Parquet files with ascending modification times."""
    os.makedirs(folder, exist_ok=True)
    now = time.time()
    for i, rows in enumerate(chunks, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=table.schema), path)
        os.utime(path, (now + i, now + i))


@pytest.fixture()
def stream_root(spark, root):
    """A scratch folder of tables: master copied, streamed tables filled in by each test."""
    base = new_work_dir(spark, "stream-test").removeprefix("file:")
    os.makedirs(base)
    pq.write_table(pq.read_table(f"{root}/master_entries.parquet"),
                   f"{base}/master_entries.parquet")
    return base


def split_in_three(rows):
    n = len(rows)
    return [rows[: n // 3], rows[n // 3: 2 * n // 3], rows[2 * n // 3:]]


def brute_stream_ingest(root):
    files = pq.read_table(f"{root}/csv_files.parquet").to_pylist()
    master = pq.read_table(f"{root}/master_entries.parquet").to_pylist()
    first = {}
    for f in sorted(files, key=lambda f: (f["arrived_at"], f["file_id"])):
        if f["kind"] == "drop" and f["path"] not in first:
            first[f["path"]] = f
    known = {m["url"] for m in master}
    nxt = max(m["row_id"] for m in master)
    added = []
    for f in first.values():
        body = f["body"].removeprefix("\ufeff")
        if not body.strip():
            continue
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, data = recs[0], recs[1:]
        if any(len(r) > len(header) for r in data):
            continue
        keys = [h.strip().lower() for h in header]
        for r in data:
            cells = [None if v in config.CSV_NULL_TOKENS else v for v in r]
            url = next((v for k, v in zip(keys, cells)
                        if config.HEADER_ALIASES.get(k) == "url" and v is not None), None)
            if url not in known:
                known.add(url)
                nxt += 1
                added.append((nxt, url, f["path"]))
    return added


def test_stream_ingest_resumes_without_loss_or_repeats(spark, root, stream_root):
    table = pq.read_table(f"{root}/csv_files.parquet")
    rows = sorted(table.to_pylist(), key=lambda r: (r["arrived_at"], r["file_id"]))
    chunks = split_in_three(rows)
    folder = f"{stream_root}/csv_files.parquet"
    work = new_work_dir(spark, "stream-test")
    write_chunks(folder, table, chunks[:2])
    S.stream_ingest_drops(spark, stream_root, work=work, max_files_per_trigger=1)
    write_chunks(folder, table, chunks[2:], start=2)
    out = S.stream_ingest_drops(spark, stream_root, work=work, max_files_per_trigger=1)
    got = sorted((r["row_id"], r["url"], r["source_file"]) for r in out.collect() if r["is_new"])
    assert got == brute_stream_ingest(root)
    assert out.where("NOT is_new").count() == pq.read_metadata(
        f"{root}/master_entries.parquet").num_rows


def test_page_cache_keeps_latest_fetch_whatever_the_arrival_order(spark, root, stream_root):
    table = pq.read_table(f"{root}/site_pages.parquet")
    rows = sorted(table.to_pylist(), key=lambda r: (r["fetched_at"], r["page_id"]), reverse=True)
    folder = f"{stream_root}/site_pages.parquet"
    work = new_work_dir(spark, "stream-test")
    chunks = split_in_three(rows)
    write_chunks(folder, table, chunks[:1])
    S.stream_page_cache(spark, stream_root, work=work, max_files_per_trigger=1)
    write_chunks(folder, table, chunks[1:], start=1)
    got = S.stream_page_cache(spark, stream_root, work=work, max_files_per_trigger=1)
    want = C.current_fetches(read_table(spark, root, "site_pages"))
    cols = ["url", "page_id", "fetched_at", "http_status", "ok"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_backlog_counts_ignore_replays(spark, root, stream_root):
    table = pq.read_table(f"{root}/result_log.parquet")
    rows = table.to_pylist()
    folder = f"{stream_root}/result_log.parquet"
    work = new_work_dir(spark, "stream-test")
    chunks = split_in_three(rows)
    write_chunks(folder, table, chunks[:2])
    S.stream_backlog_counts(spark, stream_root, work=work, max_files_per_trigger=1)
    write_chunks(folder, table, chunks[2:] + chunks[:1], start=2)
    got = S.stream_backlog_counts(spark, stream_root, work=work, max_files_per_trigger=1)
    cur = RS.current_results(read_table(spark, root, "result_log"))
    want = cur.groupBy("status").count()
    assert rows_of(got) == rows_of(want)
