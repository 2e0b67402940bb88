"""N-gram Jaccard join: which documents share at least 0.8 of their five-word shingles.

Words compare alike in any case of letters. Every distinct text is sketched once. Its MinHash
signature is cut into ``TREES`` bands of ``DEPTH`` values. Of each band the first values have to
match, as many as still let a pair at the threshold meet in some band with the target recall.
Texts that meet, and whose whole signatures agree well enough, form clusters;
inside a cluster the exact similarity of every two texts decides on links and classes.

Copies of a text stand for one text throughout. Pairs are compared inside tasks and never
written out: a task returns each text's number of links and one edge towards the rest of its
class. Groups over ``BLOCK`` texts are cut into blocks, and each two blocks are compared in a
task of their own, so that a group of any size is compared whole with bounded memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.words import shingle_hashes, text_slices, word_hashes
from cordon.sources.storage import cut_lineage, output_path

SHINGLE = 5
TREES, DEPTH = 10, 6
RECALL = 0.999
BLOCK = 1024
_RANDOM = np.random.default_rng(77)
_FLIPS = _RANDOM.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which two texts of this similarity meet in some tree with the given recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit shingle hashes of each text of a slice, and where each text's start (one more than rows).

    A text of one to four words is a single shingle; one without words has none.
    """
    words, rows, _, _ = word_hashes(texts)
    shingles = shingle_hashes(words, SHINGLE)
    row = np.searchsorted(rows, np.arange(len(shingles)), "right") - 1
    inside = np.arange(len(shingles)) + SHINGLE <= rows[row + 1]
    size = np.diff(rows)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    padded = np.zeros((len(short), SHINGLE), np.uint64)
    for i in range(SHINGLE - 1):
        has = size[short] > i
        padded[has, i] = words[rows[short[has]] + i]
    whole = np.array([shingle_hashes(p, SHINGLE)[0] for p in padded], np.uint64)
    keys = np.concatenate([row[inside], short]).astype(np.uint64) << np.uint64(32)
    keys = np.unique(keys | (np.concatenate([shingles[inside], whole]) >> np.uint64(32)))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return keys.astype(np.uint32), starts


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of each set, a row for each; sets must not be empty."""
    out = np.empty((len(starts), TREES * DEPTH), np.uint32)
    for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS, strict=True)):
        out[:, k] = np.minimum.reduceat((shingles ^ flip) * factor, starts)
    return out


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _sketch(docs: DataFrame, prefix: int) -> DataFrame:
    """doc_id, text_id, shingles, signature, and prefixes: one hash for each tree, none without shingles."""

    def sketch(batches):
        mixers = np.random.default_rng(5).integers(0, 2**63, (TREES, prefix), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), any_case=True):
                sets, starts = shingle_sets(texts)
                filled = np.flatnonzero(np.diff(starts))
                signature = np.zeros((len(texts), TREES * DEPTH), np.uint32)
                if len(filled):
                    signature[filled] = signatures(sets, starts[filled])
                heads = signature.reshape(-1, TREES, DEPTH)[filled, :, :prefix].astype(np.uint64)
                prefixes = ((heads + np.uint64(1)) * mixers).sum(axis=2, dtype=np.uint64) ^ mixers[:, 0]
                many = np.zeros(len(texts), np.int32)
                many[filled] = TREES
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(first, len(texts)) for c in batch.select(["doc_id", "text_id"]).columns),
                        _binary(sets, starts),
                        _binary(signature, np.arange(len(texts) + 1) * TREES * DEPTH),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(many)]).astype(np.int32)), pa.array(prefixes.ravel().view(np.int64))
                        ),
                    ],
                    ["doc_id", "text_id", "shingles", "signature", "prefixes"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, text_id binary, shingles binary, signature binary, prefixes array<long>")


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each group of two or more to tasks, each two blocks of a large group together.

    Adds ``part`` (one for each task's rows), ``side`` (the block a row is from) and ``across``
    (whether only rows of different sides are to be compared).
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, other = F.col("side"), F.col("other")
    return (
        members.join(sizes, key)
        .withColumn("side", F.pmod(F.hash("text_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("part", F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
        .withColumn("across", own != other)
        .drop("size", "other", key)
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, out of batches sorted by part."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        part = table.column("part").to_numpy()
        bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for start, end in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(bounds[-2])
    if rest is not None and len(rest):
        yield rest


def _linked(groups: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the texts of each part: text_id, root (the least text it is connected with there),
    texts and docs (how many it is linked with). Texts without a link are left out."""

    def link(batches):
        found = []
        for run in _runs(batches):
            if len(run) < 2:
                continue
            near = alike(run)
            np.fill_diagonal(near, False)
            if run.column("across")[0].as_py():
                side = run.column("side").to_numpy()
                near &= side[:, None] != side[None, :]
            some = np.flatnonzero(near.any(axis=1))
            if len(some):
                near = near[np.ix_(some, some)]
                ids = np.array(run.column("text_id").take(pa.array(some)).to_pylist(), object)
                order = np.argsort(ids)
                root = np.argsort(order)
                while True:  # the least rank among neighbours, until nothing changes
                    least = np.minimum(root, np.where(near, root[None, :], len(root)).min(axis=1))
                    if (least == root).all():
                        break
                    root = least
                copies = run.column("copies").to_numpy()[some]
                found.append((ids, ids[order][root], near.sum(axis=1), near @ copies))
            if sum(len(f[0]) for f in found) > 10_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found):
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(np.concatenate(c), k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["text_id", "root", "texts", "docs"])

    return groups.repartition("part").sortWithinPartitions("part").mapInArrow(link, "text_id binary, root binary, texts long, docs long")


def _same_signature(similarity: float) -> Callable[[pa.Table], np.ndarray]:
    """Whether the signatures agree as well as those of texts at the threshold do but for one pair in 10,000."""
    values = TREES * DEPTH
    least = int(values * (similarity - 3.8 * np.sqrt(similarity * (1 - similarity) / values)))

    def alike(run: pa.Table) -> np.ndarray:
        own = np.frombuffer(b"".join(run.column("signature").to_pylist()), np.uint32).reshape(-1, values)
        if len(own) <= 64:
            return (own[:, None] == own[None, :]).sum(axis=2) >= least
        agree = np.zeros((len(own), len(own)), np.uint8)
        for column in own.T:
            agree += column[:, None] == column[None, :]
        return agree >= least

    return alike


def _same_shingles(similarity: float) -> Callable[[pa.Table], np.ndarray]:
    """Whether the exact Jaccard similarity of the shingle sets reaches the threshold."""

    def alike(run: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint32) for s in run.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), size), seen[column] > 1
        row, column = row[shared], column[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
        both, width = np.zeros((len(sets), len(sets)), np.float32), max(1, (1 << 24) // len(sets))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [low, low + width])
            holds = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
            holds[row[a:b], column[a:b] - low] = 1
            both += holds @ holds.T
        return both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6

    return alike


def components(edges: DataFrame) -> DataFrame:
    """node, root: the least node each is connected with, over edges (node, root).

    Alternates between linking every larger neighbour and every smaller neighbour of a node to
    its least one, until all edges point to a root; a hub's edges are never gathered in one row.
    """
    edges = cut_lineage(edges.filter("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        after = cut_lineage(smaller.filter("node <> root").distinct())
        if after.join(edges, ["node", "root"], "left_anti").isEmpty() and edges.join(after, ["node", "root"], "left_anti").isEmpty():
            return after
        edges = after


def join_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row for each document: doc_id, class_id, n_links, n_linked_texts, text_id, class_text.

    ``text_id`` is the text's digest and ``class_text`` one text's digest for the whole class.
    ``class_id`` is the least doc_id among all documents connected by links, ``n_links`` the
    number of other documents linked with this one, its copies included, and
    ``n_linked_texts`` that of different texts. Letter case and the kind of white space don't
    count in shingles. NULL reads as an empty text; texts without words are linked only with
    their copies, and texts of one to four words with those of the same words. Repeated rows
    are copies; a NULL doc_id names a class only if no other does. Other columns are not read.
    """
    spark = docs.sparkSession
    text_value = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(text_value)).alias("text_id"), text_value.alias("text"))
    path = output_path(spark, "near-duplicates", uuid.uuid4().hex)
    _sketch(docs, prefix_length(similarity)).write.parquet(path)
    sketches = spark.read.parquet(path)
    texts = cut_lineage(sketches.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    # Which texts meet in a tree: small rows first, signatures only for those that do.
    met = _in_blocks(sketches.select("text_id", F.explode("prefixes").alias("prefix")).distinct().withColumn("copies", F.lit(1).cast("long")), "prefix")
    signed = sketches.select("text_id", "signature").dropDuplicates(["text_id"])
    clusters = components(_linked(met.join(signed, "text_id"), _same_signature(similarity)).select(F.col("text_id").alias("node"), "root"))

    roots = clusters.select(F.col("root").alias("node"), "root").distinct()
    members = clusters.unionByName(roots).select(F.col("node").alias("text_id"), "root").join(texts.select("text_id", "copies"), "text_id")
    sets = sketches.select("text_id", "shingles").join(members.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
    linked = cut_lineage(_linked(_in_blocks(members, "root").join(sets, "text_id"), _same_shingles(similarity)))

    classes = components(linked.select(F.col("text_id").alias("node"), "root")).select(F.col("node").alias("text_id"), "root")
    links = linked.groupBy("text_id").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    texts = texts.join(links, "text_id", "left").join(classes, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    named = texts.groupBy("root").agg(F.min("first").alias("class_id"))
    none = F.lit(0).cast("long")
    texts = texts.join(named, "root").select(
        "text_id",
        F.col("root").alias("class_text"),
        "class_id",
        (F.coalesce("docs", none) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", none).alias("n_linked_texts"),
    )
    result = ["doc_id", "class_id", "n_links", "n_linked_texts", "text_id", "class_text"]
    return sketches.select("doc_id", "text_id").join(texts, "text_id").select(*result)


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One document of each class of near duplicates, with all its columns: the one with the least doc_id."""
    joined = join_near_duplicates(docs, doc_id, text, similarity)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("least")
    key = "_document_key"
    kept = joined.groupBy("class_text").agg(least).select(F.concat_ws(" ", F.hex("least.text_id"), "least.doc_id").alias(key))
    text_id = F.upper(F.md5(F.coalesce(F.col(text), F.lit(""))))
    return docs.withColumn(key, F.concat_ws(" ", text_id, F.col(doc_id))).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
