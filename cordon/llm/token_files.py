"""A corpus as one long sequence of token ids, stored in compressed byte planes.

Documents are sorted by their ids, tokenized, and their token ids written one after the other. Each
block of ``BLOCK`` ids is turned on its side: first the lowest bytes of all ids, then the second ones and
so on. Bytes of one plane resemble each other, and the upper planes of a small vocabulary are all
zeros; each plane is compressed on its own with zstandard. Layout of a folder::

    chunks/part-*.parquet   a row for each block: part, first, ids, planes, and the documents in it
    index/part-*.parquet    part, first, start, ids: where in the whole sequence each block starts

Parts are the tasks that wrote the blocks, in the order of the documents. Spark commits the files of
finished tasks only, so a lost executor leaves nothing behind.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.packing import encode

BLOCK = 1 << 16
LEVEL = 3
END_ID = 0
WIDTH = 4  # bytes of an id


def to_planes(ids: np.ndarray, level: int = LEVEL) -> list[bytes]:
    """The compressed byte planes of a block of ids, lowest bytes first; a plane of zeros is empty."""
    planes = np.ascontiguousarray(ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, WIDTH).T)
    press = zstandard.ZstdCompressor(level)
    return [press.compress(plane.tobytes()) if plane.any() else b"" for plane in planes]


def from_planes(planes: list[bytes], size: int) -> np.ndarray:
    """The ids of a block."""
    rows = np.zeros((size, WIDTH), np.uint8)
    for k, plane in enumerate(planes):
        if plane:
            rows[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane, size), np.uint8)
    return rows.reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, path: str, folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 block: int = BLOCK, end_id: int = END_ID) -> None:
    """Write all documents, in ascending order of their ids, to the new folder ``path``.

    ``folder`` holds the tokenizer files and defaults to ``TOKENIZER_DIR``. Each document is followed by
    ``end_id``; NULL and empty texts are that id alone. Texts are tokenized whole, however long. Repeated
    rows are documents of their own; a NULL id comes first; other columns are not read.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # The hash gives documents with the same id a fixed order and spreads them over parts.
    order = [F.col("doc_id"), F.xxhash64("text")]
    docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    document = T.StructType([docs.schema["doc_id"], T.StructField("first", T.LongType())])
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("ids", T.IntegerType()),
        T.StructField("planes", T.ArrayType(T.BinaryType())), T.StructField("docs", T.ArrayType(document)),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        held, inside = array("I"), []  # ids not written yet, and the documents that they belong to
        kinds = None

        def row(size: int) -> pa.RecordBatch:
            values = part, first, size, to_planes(np.frombuffer(held[:size], np.uint32)), inside
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], schema.names)

        for batch in batches:
            documents = pa.struct([("doc_id", batch.schema.field("doc_id").type), ("first", pa.int64())])
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(documents)]
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                inside.append({"doc_id": key, "first": first + len(held)})
                held.extend(encode(value.as_py() or "", folder))
                held.append(end_id)
                while len(held) >= block:
                    yield row(block)
                    held, first = held[block:], first + block
                    inside = inside[-1:] if held else []
        if held:
            yield row(len(held))

    # The planes are compressed already.
    docs.mapInArrow(blocks, schema).write.option("compression", "none").parquet(os.path.join(path, "chunks"))
    chunks = docs.sparkSession.read.parquet(os.path.join(path, "chunks")).select("part", "first", "ids")
    # One row for each task that wrote.
    sizes = chunks.groupBy("part").agg(F.sum("ids").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    index = chunks.join(before, "part").select("part", "first", (F.col("before") + F.col("first")).alias("start"), "ids")
    index.write.parquet(os.path.join(path, "index"))


def read_ids(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """``start`` and ``ids`` of the blocks that hold the ids from position ``first`` up to ``last`` (exclusive)."""
    index = spark.read.parquet(os.path.join(path, "index")).filter(F.col("start") + F.col("ids") > first)
    if last is not None:
        index = index.filter(F.col("start") < last)
    chunks = spark.read.parquet(os.path.join(path, "chunks")).select("part", "first", "planes")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = from_planes(r["planes"], r["ids"]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([r["start"]]), pa.array([ids], pa.list_(pa.int64()))], ["start", "ids"])

    return index.join(chunks, ["part", "first"]).select("start", "ids", "planes").mapInArrow(unpack, "start long, ids array<long>")


def _whole_crc(parts: list[dict]) -> int:
    """The CRC-32 of a document from the lengths and CRC-32 of its parts."""
    crc = parts[0]["crc"]
    for part in parts[1:]:
        zeros = bytes(WIDTH * part["n"])
        crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ part["crc"]
    return crc


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document as it stands in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The CRC-32 is that of the document's ids as
    little-endian unsigned 32-bit integers, its end id included.
    """
    chunks = spark.read.parquet(os.path.join(path, "chunks"))
    doc_id = chunks.schema["docs"].dataType.elementType["doc_id"]
    numbers = [T.StructField(name, T.LongType()) for name in ("first", "at", "n", "crc")]
    in_block = T.StructType([T.StructField("part", T.IntegerType()), doc_id, *numbers])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of each document that lies in each block."""
        for batch in batches:
            for r in batch.to_pylist():
                ids, firsts = memoryview(from_planes(r["planes"], r["ids"]).tobytes()), [d["first"] for d in r["docs"]]
                bounds = [*(max(0, first - r["first"]) for first in firsts), r["ids"]]
                crcs = [zlib.crc32(ids[WIDTH * a : WIDTH * b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                keys = pa.array([d["doc_id"] for d in r["docs"]], batch.schema.field("docs").type.value_type.field("doc_id").type)
                same = np.full(len(firsts), r["part"], np.int32), np.full(len(firsts), r["first"])
                yield pa.RecordBatch.from_arrays([pa.array(same[0]), keys, *map(pa.array, (firsts, same[1], np.diff(bounds), crcs))], in_block.names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = pa.array([_whole_crc(parts) for parts in batch.column("parts").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], crcs], schema.names)

    parts = F.array_sort(F.collect_list(F.struct("at", "n", "crc"))).alias("parts")  # few: a document spans few blocks
    docs = chunks.mapInArrow(unpack, in_block).groupBy("part", "first").agg(F.first("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), parts)
    before = spark.read.parquet(os.path.join(path, "index")).filter("first = 0").select("part", F.col("start").alias("before"))
    docs = docs.join(before, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "parts")
    schema = T.StructType([doc_id, *(T.StructField(name, T.LongType()) for name in ("start", "n_tokens", "ids_crc32"))])
    return docs.mapInArrow(join, schema)
