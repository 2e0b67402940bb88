"""Language-model scores of whole texts by deleted interpolation.

A word's probability mixes the relative frequency of the word after the one before it, that of
the word alone and a uniform share. The weights depend on how frequent the word before is;
expectation-maximisation learns them on all training texts, each occurrence scored with itself
deleted from the counts.

Single words and pairs of words are counted in full, however rare they are. Texts are
tokenized into chunks of bounded size. Each chunk asks for the counts of its distinct words
and pairs, in blocks by hash value, and gets them back in the same order. A frequent pair is
asked for once by a chunk, so no block is hot, and nothing but the weights passes the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.words import shingle_hashes, text_slices, word_hashes
from cordon.sources.storage import output_path

CHUNK = 1 << 20
BLOCK = 1 << 21
END = np.uint64(1)
SMALL = 0.1


def _stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back: compact, and safe when executors are lost."""
    path = output_path(df.sparkSession, "language-model", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their size, so that small ones take little room."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one, as each holds a whole chunk."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice with END after each text, and where each text starts (one more than rows)."""
    words, rows, _, _ = word_hashes(texts)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


class Chunk:
    """The tokens of some texts with their distinct words and pairs, both in the order of their hashes."""

    def __init__(self, row: dict):
        self.words = _unpacked_keys(row["words"])
        self.at = _unpacked(row["tokens"]).astype(np.int64)
        self.lengths = _unpacked(row["lengths"]).astype(np.int64)
        self.in_training = np.repeat(np.array(row["training"], bool), self.lengths)
        hashes = shingle_hashes(np.concatenate([[END], self.words[self.at]]), 2)
        self.pairs, first, self.pair_at = np.unique(hashes, return_index=True, return_inverse=True)
        before = np.concatenate([[np.searchsorted(self.words, END)], self.at[:-1]])
        self.before, self.word = before[first], self.at[first]

    def counts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes and training occurrences of the words and of the pairs."""
        return [
            (keys, np.bincount(at[self.in_training], minlength=len(keys)))
            for keys, at in ((self.words, self.at), (self.pairs, self.pair_at))
        ]


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """Documents (doc_id, training, text) tokenized into rows of about ``size`` tokens."""
    kinds = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in docs.schema.fields[:2]]
    packed = ["words", "tokens", "lengths"]
    schema = T.StructType([*kinds, T.StructField("n", T.LongType()), *(T.StructField(n, T.BinaryType()) for n in packed)])

    def chunk(held):
        ids, training, words, lengths = zip(*held, strict=True)
        distinct, at = np.unique(np.concatenate(words), return_inverse=True)
        lists = [pa.ListArray.from_arrays(pa.array([0, sum(map(len, c))], pa.int32()), pa.concat_arrays(c)) for c in (ids, training)]
        blobs = [_packed_keys(distinct), _packed(at), _packed(np.concatenate(lengths))]
        return pa.RecordBatch.from_arrays([*lists, pa.array([len(at)]), *(pa.array([b], pa.binary()) for b in blobs)], schema.names)

    def cut(batches):
        held, n = [], 0
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                words, rows = tokens(texts)
                held.append((*(c.slice(first, len(texts)) for c in batch.columns[:2]), words, np.diff(rows)))
                n += len(words)
                if n >= size:
                    yield chunk(held)
                    held, n = [], 0
        if held:
            yield chunk(held)

    return docs.mapInArrow(cut, schema).withColumn("chunk", F.monotonically_increasing_id())


def _count(chunks: DataFrame, blocks: int) -> DataFrame:
    """Training counts of each chunk's words (kind 0) and pairs (kind 1), in blocks by hash value.

    ``n`` and ``distinct`` add up to all training occurrences and the different words or pairs among them.
    """

    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                out = []
                for kind, (keys, n) in enumerate(Chunk(row).counts()):
                    block = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
                    bounds = [*np.flatnonzero(np.diff(block, prepend=-1)), len(keys)]
                    for a, b in zip(bounds, bounds[1:], strict=False):
                        out.append((row["chunk"], kind, int(block[a]), _packed_keys(keys[a:b]), _packed(n[a:b])))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["chunk", "kind", "block", "keys", "counts"]), preserve_index=False)

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(k) for k in asked.column("keys").to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.concatenate([_unpacked(c) for c in asked.column("counts").to_pylist()])
        total = np.bincount(at, n, len(distinct)).astype(np.int64)
        answers = [_packed(part) for part in np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])]
        once = np.arange(len(keys)) == 0
        sums = [pa.array(once * int(total.sum())), pa.array(once * int((total > 0).sum()))]
        return pa.table([*asked.columns[:3], pa.array(answers, pa.binary()), *sums], names=["chunk", "kind", "block", "counts", "n", "distinct"])

    asked = chunks.select("chunk", "training", "words", "tokens", "lengths").mapInArrow(ask, "chunk long, kind long, block long, keys binary, counts binary")
    return asked.groupBy("kind", "block").applyInArrow(answer, "chunk long, kind long, block long, counts binary, n long, distinct long")


def _answered(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk, the counts of its words, and for each of its pairs those of the pair and the word before."""
    chunk = Chunk(row)
    words, pairs = (np.concatenate([_unpacked(a["counts"]) for a in row["answers"] if a["kind"] == kind]).astype(np.float64) for kind in (0, 1))
    return chunk, words, pairs, words[chunk.before]


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.log2(1 + before).astype(np.int64)


def interpolate(cells: pd.DataFrame, uniform: float, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and uniform share for each bucket of the frequency of the word before.

    ``cells`` holds occurrences that are alike: bucket, n, and the sums of their pair and word frequencies.
    """
    weights = np.full((64, 3), 1 / 3)
    bucket, n = cells["bucket"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)
    parts = np.column_stack([cells["pair"] / n, cells["word"] / n, np.full(len(n), uniform)])
    for _ in range(rounds):
        shares = weights[bucket] * parts
        gains = shares * (n / shares.sum(axis=1))[:, None]
        sums = np.zeros_like(weights)
        np.add.at(sums, bucket, gains)
        sums += 1e-3 * (gains.sum(axis=0) + 1) / (gains.sum() + 3)  # a bucket without occurrences takes the overall mix
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # nothing is known to follow a word that isn't in the training texts
    weights[0] /= weights[0].sum()
    return weights


def _learn_weights(answered: DataFrame, total: int, uniform: float) -> np.ndarray:
    keys, sums = ["bucket", "pair_level", "word_level"], ["n", "pair", "word"]

    def level(share: np.ndarray) -> np.ndarray:
        return np.round(4 * np.log2(np.maximum(share, 2.0**-60))).astype(np.int64)

    def describe(batches):
        for batch in batches:
            for row in _rows(batch):
                chunk, words, pairs, before = _answered(row)
                n = chunk.counts()[1][1]
                seen = n > 0
                n, pairs, before, word = n[seen], pairs[seen], before[seen], words[chunk.word][seen]
                pair, word = (pairs - 1) / np.maximum(1, before - 1), (word - 1) / max(1, total - 1)
                cells = pd.DataFrame(dict(zip([*keys, *sums], [_bucket(before), level(pair), level(word), n.astype(float), n * pair, n * word], strict=True)))
                yield pa.RecordBatch.from_pandas(cells.groupby(keys, as_index=False).sum(), preserve_index=False)

    cells = answered.drop("doc_id").mapInArrow(describe, ", ".join([*(f"{k} long" for k in keys), *(f"{s} double" for s in sums)]))
    return interpolate(cells.groupBy(keys).agg(*(F.sum(s).alias(s) for s in sums)).toPandas(), uniform)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, training, n_tokens, n_known, train_tokens, base_score, score.

    ``training`` says which rows to learn from. A document's tokens are its words and an end.
    ``base_score`` is the log10 probability with single-word counts, each raised by 0.1, and
    ``score`` that of the interpolated model. NULL texts read as empty, so they are an end
    alone; repeated rows are kept and counted; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    chunks = _stored(_chunks(docs, CHUNK))
    blocks = -(-(chunks.agg(F.sum("n")).first()[0] or 0) // BLOCK) or 1
    counts = _stored(_count(chunks, blocks))
    sums = counts.filter("kind = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "distinct"))).first()
    total, uniform = sums["n"], 1 / (sums["distinct"] + 1)
    answers = counts.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("kind", "block", "counts"))).alias("answers"))
    answered = chunks.drop("n").join(answers, "chunk")
    weights = _learn_weights(answered, total, uniform)
    each = np.log10(total + SMALL * (sums["distinct"] + 1))
    longs, doubles = ["n_tokens", "n_known", "train_tokens"], ["base_score", "score"]
    schema = T.StructType([*docs.schema.fields[:2], *(T.StructField(n, T.LongType()) for n in longs), *(T.StructField(n, T.DoubleType()) for n in doubles)])

    def score(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for i, row in enumerate(_rows(batch.drop_columns(["doc_id"]))):
                chunk, words, pairs, before = _answered(row)
                mix = weights[_bucket(before)]
                logs = np.log10(mix[:, 0] * pairs / np.maximum(1, before) + mix[:, 1] * words[chunk.word] / max(1, total) + mix[:, 2] * uniform)
                starts = np.cumsum(chunk.lengths) - chunk.lengths
                known, base = (words > 0).astype(np.int64), np.log10(words + SMALL) - each
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[i].values,
                        pa.array(row["training"], pa.bool_()),
                        pa.array(chunk.lengths),
                        pa.array(np.add.reduceat(known[chunk.at], starts)),
                        pa.array(np.full(len(starts), total)),
                        pa.array(np.add.reduceat(base[chunk.at], starts)),
                        pa.array(np.add.reduceat(logs[chunk.pair_at], starts)),
                    ],
                    schema.names,
                )

    return answered.mapInArrow(score, schema)
