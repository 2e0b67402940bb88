"""Sum-of-squares packing of tokenized documents into sequences of equal length.

Each document becomes one piece, or full sequences and a shorter first piece if it is longer
than a sequence. Short pieces are dealt at random into blocks of about ``BLOCK`` pieces, and
each block is packed on its own, longest pieces first: a piece goes where the squared numbers
of open sequences at each residual gap sum to the least afterwards, which keeps gaps of every
size on offer for the pieces to come. Only lengths and digests leave the tokenizing tasks.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.sources.storage import cut_lineage

LENGTH = 2048
BLOCK = 8192
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary splits a text before it merges bytes.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer folder with its added tokens, such as the end of a text."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


def encode(text: str, folder: str) -> list[int]:
    """The ids of a text; where it holds the string of an added token, that token's id."""
    return encoding(folder).encode(text, allowed_special="all")


def tokenize(docs: DataFrame, folder: str, doc_id: str, text: str, length: int, end_id: int) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["piece", "start", "length", "ids_crc32"]
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), *(T.StructField(n, T.LongType()) for n in names[1:])]
    )

    def cut(batches):
        for batch in batches:
            rows, out = [], ([], [], [], [])
            for row, value in enumerate(batch.column("text").to_pylist()):
                ids = memoryview(array("I", [*encode(value or "", folder), end_id]))
                bounds = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    for column, v in zip(out, (piece, start, end - start, zlib.crc32(ids[start:end])), strict=True):
                        column.append(v)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out, kinds)], schema.names)

    return docs.mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    open_at: dict[int, list[int]] = {}
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        before, after = count[size:], count[: capacity - size + 1]
        cost = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        cost[0] -= before[0] > 0  # a sequence that is filled up leaves the sum
        best = int(cost.argmin())
        if cost[best] <= 2 * count[capacity - size] + 1:
            gap = best + size
            number = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_at.setdefault(gap - size, []).append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(
    docs: DataFrame,
    folder: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """One row for each piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``folder`` holds the tokenizer files and defaults to ``TOKENIZER_DIR``. NULL and empty
    texts are the end token alone; repeated rows are packed each on their own; other columns
    are not read. Sequence numbers are unique but not consecutive.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = tokenize(docs, folder, doc_id, text, length, end_id)
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    short = pieces.filter(F.col("length") < length)
    blocks = -(-short.count() // BLOCK) or 1
    schema = T.StructType([*pieces.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "row"], ascending=[False, True])
        sequence, offset = sum_of_squares(block["length"].to_numpy(), length)
        number = (block["block"].to_numpy() << 32) + sequence
        return block.assign(sequence_id=2 * number, offset=offset)[schema.names]

    packed = short.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).groupBy("block").applyInPandas(fill, schema)
    full = pieces.filter(F.col("length") == length).select(
        *pieces.columns[:-1], (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(packed)
