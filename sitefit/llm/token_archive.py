"""Token archives: directly addressable codes with random access to any token.

An id is split into bytes from the lowest up. Level 0 holds the first byte of every token; a
bitmap marks the tokens that continue, whose next bytes make up level 1, and so on. Frequent,
small ids so take one byte. A rank directory counts the marked tokens before every 512th, which
gives the place of a token on the next level from one directory entry and at most 64 bitmap
bytes. Reading one token therefore touches a few bytes per level and decodes no block.

One file holds whole documents in ascending id order, with their ids and first tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit.llm.encode import encoder
from sitefit.llm.stored_files import locate, write_new
from sitefit.sources.tables import materialize, new_work_dir

MAGIC = 0x44414331
HEADER = 16
BLOCK_BITS = 512
#: A file is closed after the document that brings it to this many tokens.
FILE_TOKENS = 1 << 22


def split_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, continuation bitmap and rank directory of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        directory = np.concatenate([[0], np.cumsum(blocks)]).astype(np.uint32)
        levels.append(((rest & 255).astype(np.uint8), bitmap, directory))
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def archive_parts(doc_ids: list[int | None], bounds: list[int], ids: np.ndarray) -> list[np.ndarray]:
    """The sections of a file: header, document ids (null: -1 with a mark), bounds, levels."""
    levels = split_levels(ids)
    header = np.zeros(HEADER, np.int64)
    header[:4] = MAGIC, len(doc_ids), len(ids), len(levels)
    header[4: 4 + len(levels)] = [len(x[0]) for x in levels]
    known = np.array([d is not None for d in doc_ids], np.uint8)
    names = np.array([-1 if d is None else d for d in doc_ids], np.int64)
    return [header, known, names, np.array(bounds, np.int64), *(part for level in levels for part in level)]


class TokenArchive:
    """Reads one archive file; ``close`` it after use."""

    def __init__(self, path: str):
        system, inner = locate(path)
        self.file = system.open_input_file(inner)
        header = self._read(0, HEADER, np.int64)
        if header[0] != MAGIC:
            raise ValueError(f"{path} is not a token archive")
        self.n_docs, self.n_tokens, n_levels = map(int, header[1:4])
        at = HEADER * 8 + self.n_docs + 8 * self.n_docs + 8 * (self.n_docs + 1)
        self.levels = []
        for n in map(int, header[4: 4 + n_levels]):
            bitmap, directory = at + n, at + n + -(-n // 8)
            self.levels.append((n, at, bitmap, directory))
            at = directory + 4 * (-(-n // BLOCK_BITS) + 1)

    def _read(self, at: int, n: int, kind: type) -> np.ndarray:
        return np.frombuffer(self.file.read_at(n * np.dtype(kind).itemsize, at), kind)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The document ids, and the first token of each with the token count at the end."""
        at = HEADER * 8
        known = self._read(at, self.n_docs, np.uint8)
        names = self._read(at + self.n_docs, self.n_docs, np.int64)
        bounds = self._read(at + 9 * self.n_docs, self.n_docs + 1, np.int64)
        return [int(d) if k else None for d, k in zip(names, known)], bounds

    def token(self, i: int) -> int:
        """The id at position ``i``, from a few bytes of each level."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for k, (_, data, bitmap, directory) in enumerate(self.levels):
            value |= int(self._read(data + i, 1, np.uint8)[0]) << (8 * k)
            block = i // BLOCK_BITS
            first = block * BLOCK_BITS // 8
            bits = np.unpackbits(self._read(bitmap + first, i // 8 - first + 1, np.uint8), bitorder="little")
            inside = i - block * BLOCK_BITS
            if not bits[inside]:
                break
            i = int(self._read(directory + 4 * block, 1, np.uint32)[0]) + int(bits[:inside].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids of the file, in order."""
        out = np.zeros(self.n_tokens, np.uint32)
        places = np.arange(self.n_tokens)
        for k, (n, data, bitmap, _) in enumerate(self.levels):
            out[places] |= self._read(data, n, np.uint8).astype(np.uint32) << np.uint32(8 * k)
            more = np.unpackbits(self._read(bitmap, -(-n // 8), np.uint8), count=n, bitorder="little")
            places = places[more.astype(bool)]
        return out

    def close(self) -> None:
        self.file.close()


def write_archives(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write token archives to ``folder``; one row per file: its order, path and token count."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, special_as_text=False).encode
        end = int(end_id).to_bytes(4, "little")
        part, nth = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        bounds, texts = [0], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            path = write_new(folder, ".tokens", archive_parts(names, bounds, ids))
            return pa.RecordBatch.from_pylist([{"part": part, "nth": nth, "path": path, "n_tokens": bounds[-1]}], schema)

        schema = pa.schema({"part": pa.int32(), "nth": pa.int32(), "path": pa.string(), "n_tokens": pa.int64()})
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(doc)
                texts.append(encode(text.as_py() or "") + end)
                bounds.append(bounds[-1] + len(texts[-1]) // 4)
                if bounds[-1] >= FILE_TOKENS:
                    yield close()
                    nth, names, bounds, texts = nth + 1, [], [0], []
        if names:
            yield close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "part int, nth int, path string, n_tokens long")


def with_starts(files: DataFrame) -> DataFrame:
    """Add ``start``, the tokens in all files before: sums within a part, then over the parts."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return files.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(starts, "part").select(
        "path", (F.col("part_start") + F.col("inside")).alias("start"))


def read_archives(files: DataFrame) -> DataFrame:
    """One row per document of the files: id, place in the whole, length and checksum of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                archive = TokenArchive(path)
                names, bounds = archive.documents()
                ids = memoryview(archive.ids().astype("<u4").tobytes())
                archive.close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                     pa.array([zlib.crc32(ids[4 * a: 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def archive_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in id order as token archives and describe them from the files.

    Each document ends with ``end_id``; a null or empty text is that id alone. Null ids come
    first and repeated rows follow each other. An empty table writes no file. Strings of special
    tokens become those tokens.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-archive")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    files = materialize(write_archives(docs, tokenizer, end_id, f"{folder}/files"), f"{folder}/listing")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_archives(with_starts(files).repartition(tasks, "path"))
