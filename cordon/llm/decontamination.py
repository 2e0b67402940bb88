"""Benchmark decontamination: find passages of benchmark items inside documents.

Windows as long as an item slide over each document word by word. A window's SimHash is compared
with those of the items through a multi-index: the 64 bits are cut into ``BLOCKS`` blocks, and two
fingerprints within the radius agree in some block but for a few bits, so looking up the values
near a window's blocks finds every item within the radius. The exact weighted similarity of the
five-word shingles, in any case of letters, then decides. Windows that share no shingle with an
item of their length can't reach any similarity and get no fingerprint.

Nothing is shuffled: documents are scanned once for each block of items, and a block holds at most
about ``ITEM_BYTES`` of text and ``ITEMS`` items, so what is sent to the executors is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.words import mix, ranges, shingle_hashes, text_slices, word_hashes

SHINGLE = 5
BITS, BLOCKS = 64, 6
MISSED = 1e-5
ITEM_BYTES, ITEMS = 32 << 20, 2048
# Words whose running sums are held at once, and pairs of window and item that are looked up at once.
WORDS, PAIRS = 1 << 16, 1 << 22
_LOW = (1 << 22) - 1


def radius(similarity: float, missed: float = MISSED) -> int:
    """The bits by which the fingerprints of two passages of this similarity differ at most, but for a share ``missed``.

    Passages that share s of their shingles share at least 2s / (1 + s) of their words, and each bit
    differs with the angle between the word counts over pi.
    """
    p = math.acos(min(1.0, 2 * similarity / (1 + similarity))) / math.pi
    within, bits = (1 - p) ** BITS, 0
    while 1 - within > missed and bits < BITS:
        bits += 1
        within += math.comb(BITS, bits) * p**bits * (1 - p) ** (BITS - bits)
    return bits


def _votes(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' hash bits, one column for each bit."""
    bits = np.unpackbits(mix(words).view(np.uint8).reshape(-1, 8), axis=1)
    out = np.zeros((len(words) + 1, BITS), np.int32)
    np.cumsum(bits, axis=0, out=out[1:])
    return out


def _fingerprints(votes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words at each start."""
    return np.packbits((votes[starts + length] - votes[starts]) * 2 > length, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger counts of each shingle."""
    keys, of = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(of[: len(a)], minlength=len(keys)), np.bincount(of[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


class MultiIndex:
    """Fingerprints that can be looked up by any other within ``radius`` bits."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
        self.cuts = [(np.uint64(low), np.uint64((1 << high - low) - 1)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
        self.tables = []
        for low, mask in self.cuts:
            width = int(mask).bit_length()
            flips = [sum(1 << i for i in some) for n in range(min(radius // BLOCKS, width) + 1) for some in combinations(range(width), n)]
            near = (((prints >> low) & mask)[:, None] ^ np.array(flips, np.uint64)).astype(np.uint16).ravel()
            order = np.argsort(near, kind="stable")
            self.tables.append((near[order], (order // len(flips)).astype(np.int32)))

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``prints``, number of the fingerprint) at most ``radius`` bits apart."""
        found, step = [np.zeros(0, np.int64)], max(1, PAIRS // len(self.prints))
        for first in range(0, len(prints), step):
            some = prints[first : first + step]
            for (keys, numbers), (low, mask) in zip(self.tables, self.cuts, strict=True):
                block = ((some >> low) & mask).astype(np.uint16)
                start = np.searchsorted(keys, block, "left")
                window, at = ranges(start, np.searchsorted(keys, block, "right") - start)
                number = numbers[at]
                near = np.bitwise_count(some[window] ^ self.prints[number]) <= self.radius
                found.append((window[near] + first) * len(self.prints) + number[near])
        both = np.unique(np.concatenate(found))
        return both // len(self.prints), both % len(self.prints)


class ItemIndex:
    """Fingerprints and shingles of a bounded block of benchmark items."""

    def __init__(self, items: pd.DataFrame, similarity: float):
        self.similarity, self.ids, self.shingles, lengths, prints = similarity, [], [], [], []
        for item_id, text in zip(items["item_id"], items["text"], strict=True):
            words = word_hashes(next(text_slices(pa.array([text], pa.string()), any_case=True))[1])[0]
            if len(words) >= SHINGLE:
                self.ids.append(None if pd.isna(item_id) else item_id)
                self.shingles.append(shingle_hashes(words, SHINGLE))
                lengths.append(len(words))
                prints.append(_fingerprints(_votes(words), np.zeros(1, np.int64), len(words))[0])
        prints, length_of = np.array(prints, np.uint64), np.array(lengths, np.int64)
        self.of_length = {}
        for length in np.unique(length_of).tolist():
            own = np.flatnonzero(length_of == length)
            self.of_length[length] = own, MultiIndex(prints[own], radius(similarity))
        pairs = pd.DataFrame(
            {
                "shingle": np.concatenate([np.zeros(0, np.uint64), *self.shingles]),
                "length": np.repeat(length_of, [len(s) for s in self.shingles]),
            }
        )
        pairs = pairs.drop_duplicates().sort_values(["shingle", "length"])
        self.keys, self.key_lengths = pairs["shingle"].to_numpy(), pairs["length"].to_numpy()
        self.seen = np.zeros(_LOW + 1, bool)
        self.seen[self.keys & np.uint64(_LOW)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, item, first word, words, similarity) of each item's best window in each row."""
        words, rows, _, _ = word_hashes(texts)
        shingles = shingle_hashes(words, SHINGLE)
        hits = np.flatnonzero(self.seen[shingles & np.uint64(_LOW)])
        first = np.searchsorted(self.keys, shingles[hits], "left")
        of, at = ranges(first, np.searchsorted(self.keys, shingles[hits], "right") - first)
        hits, lengths = hits[of], self.key_lengths[at]
        row = np.searchsorted(rows, hits, "right") - 1
        inside = hits + SHINGLE <= rows[row + 1]
        hits, lengths, row = hits[inside], lengths[inside], row[inside]
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        for begin, end in zip(begins, np.append(begins, len(row))[1:], strict=True):
            r = int(row[begin])
            yield from self._search_row(r, words[rows[r] : rows[r + 1]], hits[begin:end] - rows[r], lengths[begin:end])

    def _search_row(self, row: int, words: np.ndarray, hits: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        shingles, windows = shingle_hashes(words, SHINGLE), []
        for length in np.unique(lengths).tolist():  # where a window of this length holds a shingle of such an item
            at, size = hits[lengths == length], min(length, len(words))
            low, high = np.maximum(0, at + SHINGLE - size), np.minimum(at, len(words) - size)
            marks = np.bincount(low, minlength=len(words) + 2) - np.bincount(high + 1, minlength=len(words) + 2)
            windows.append((length, size, np.flatnonzero(np.cumsum(marks) > 0)))
        longest, best = max(size for _, size, _ in windows), {}
        for base in range(0, len(words), WORDS):
            votes = None
            for length, size, starts in windows:
                here = starts[np.searchsorted(starts, base) : np.searchsorted(starts, base + WORDS)]
                if not len(here):
                    continue
                if votes is None:
                    votes = _votes(words[base : base + WORDS + longest])
                own, index = self.of_length[length]
                window, number = index.search(_fingerprints(votes, here - base, size))
                for start, item in zip(here[window].tolist(), own[number].tolist(), strict=True):
                    if best.get(item, (0,))[0] == 1:
                        continue
                    score = weighted_similarity(shingles[start : start + size - SHINGLE + 1], self.shingles[item])
                    if score >= self.similarity and score > best.get(item, (0,))[0]:
                        best[item] = (score, start, size)
        for item, (score, start, size) in sorted(best.items()):
            yield row, item, start, size, score


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[pd.DataFrame]:
    """The items in blocks of at most about ITEM_BYTES and ITEMS; one block for most benchmarks."""
    items = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("items")).first()
    blocks = max(1, math.ceil((size["bytes"] or 0) / ITEM_BYTES), math.ceil(size["items"] / ITEMS))
    for i in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toPandas()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """One row for each document and item whose passage the document holds: doc_id, item_id,
    first_word, n_words, similarity of the best window.

    NULL and empty texts hold nothing; items of fewer than five words are no evidence and are
    skipped. Repeated documents or items give repeated rows. Of equally similar windows the
    first counts. Very long texts are searched whole, a stretch of words at a time. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("item_id", kind),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items, item_id, item_text):
        index = spark.sparkContext.broadcast(ItemIndex(block, similarity))

        def search(batches, index=index):
            for batch in batches:
                for first, texts in text_slices(batch.column("text"), any_case=True):
                    hits = list(index.value.search(texts))
                    if hits:
                        row, item, start, size, score = zip(*hits, strict=True)
                        ids = batch.column("doc_id").take(pa.array([first + r for r in row]))
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array([index.value.ids[i] for i in item]), pa.array(start), pa.array(size), pa.array(score)],
                            ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                        )

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found


def drop_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The documents that hold no item's passage, with all their columns."""
    items = items.withColumn("item_id", F.lit(0))
    for block in _item_blocks(items, "item_id", item_text):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, similarity))

        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, texts in text_slices(batch.column(text), any_case=True):
                    for row, *_ in index.value.search(texts):
                        clean[first + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
