"""Token counts of documents in flat token files that have no index.

The files hold nothing but ids, with an end-of-document id after each document. Tasks scan
blocks of any file independently for that id. A document that crosses blocks is stitched by a
prefix scan: the last separator before a block says where its first document began, and the
number of separators before it which document of the file that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit.llm.encode import encoder
from sitefit.llm.stored_files import locate, write_new
from sitefit.sources.tables import materialize, new_work_dir

#: Ids are stored in 16 bits, enough for vocabularies of up to 65,536.
ID_TYPE = "<u2"
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 24


def write_flat(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write (doc_id, text) rows as flat token files; one row per document: its file and place there."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], ID_TYPE).tobytes()
        names: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = write_new(folder, ".ids", parts)
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * len(names)), pa.array([size // 2] * len(names), pa.int64()),
                 pa.array(np.arange(len(names))), pa.array(names, pa.int64())], names=["path", "n_ids", "nth", "doc_id"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or ""), "<u4")
                names.append(doc)
                parts += [ids.astype(ID_TYPE).tobytes(), end]
                size += 2 * len(ids) + 2
                if size >= 2 * FILE_IDS:
                    yield close()
                    names, parts, size = [], [], 0
        if names:
            yield close()

    return docs.mapInArrow(write, "path string, n_ids long, nth long, doc_id long")


def scan_blocks(files: DataFrame, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Positions of ``end_id`` in each block of the files (``path``, ``n_ids``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = locate(path)
                with system.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(2 * block_ids, 2 * first), ID_TYPE)
                ends = np.flatnonzero(ids == end_id) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["path", "first", "ends"])

    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_ids))).alias("first"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "path", "first").mapInArrow(scan, "path string, first long, ends array<long>")


def count_tokens(files: DataFrame, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``path``, ``nth``, ``start`` and ``n_tokens`` (without its end id) of each document.

    ``files`` has one row per file with its ``path`` and ``n_ids``, more than 0. Ids after a
    file's last separator belong to no finished document and are not counted.
    """
    spark = files.sparkSession
    scanned = materialize(scan_blocks(files, end_id, block_ids), new_work_dir(spark, "separators"))
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = carried.select(
        "path", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"))
    ends = scanned.join(carried, ["path", "first"]).select(
        "path", "before", F.posexplode(F.arrays_zip(
            "ends", F.concat(F.array("carried"), "ends").alias("starts"))).alias("i", "span"))
    return ends.where("span.ends IS NOT NULL").select(
        "path", (F.col("before") + F.col("i")).alias("nth"), (F.col("span.starts") + 1).alias("start"),
        (F.col("span.ends") - F.col("span.starts") - 1).alias("n_tokens"))


def document_token_counts(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as flat token files and count each one's tokens by scanning them.

    One row per input row: ``doc_id`` and ``n_tokens``. Null and empty texts have none; null
    ids and repeated rows are counted like others; an empty table writes no file. A vocabulary
    with ids that don't fit the files' 16 bits is refused.
    """
    spark = docs.sparkSession
    if max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) > np.iinfo(ID_TYPE).max:
        raise ValueError(f"{tokenizer} has ids of more than 16 bits")
    folder = new_work_dir(spark, "flat-tokens")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = materialize(write_flat(docs, tokenizer, end_id, f"{folder}/files"), f"{folder}/listing")
    counts = count_tokens(written.select("path", "n_ids").distinct(), end_id, block_ids)
    return written.join(counts, ["path", "nth"]).select("doc_id", "n_tokens")
