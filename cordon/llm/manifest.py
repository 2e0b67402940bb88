"""A hash tree over a table of documents, and for each document the proof that it belongs to it.

Documents of one group, such as a language, are the leaves of a tree in which every ``FAN`` neighbours are
hashed into one node; the groups' roots are the leaves of a last tree, whose root stands for the table. Trees are
built from blocks of ``BLOCK`` neighbours, each in one task, and again from the blocks' roots.

A proof lists the siblings on the way from a leaf to the root. Most of them are shared, so proofs aren't
fetched one by one: each block of leaves works out which nodes it can't derive from its own leaves, the
least set that serves all of them, fetches these once, hashes the nodes in between, and writes out every
leaf's proof from what it then holds.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.sources.storage import cut_lineage, output_path

FAN_BITS = 3
FAN = 1 << FAN_BITS
PASS_LEVELS = 5
BLOCK_BITS = FAN_BITS * PASS_LEVELS  # 32,768 leaves
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = -1  # the tree over the groups' roots
NODES = "tree int, level int, node long, size long, hash string"


def combine(hashes: Sequence[str]) -> str:
    """The hash of a run of nodes: SHA-256 of their hexadecimal digests, one after the other."""
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is NULL."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _run(node: int, size: int) -> range:
    """A node and its siblings."""
    first = node >> FAN_BITS << FAN_BITS
    return range(first, min(first + FAN, size))


def missing_nodes(nodes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with these leaves, give the root of a tree of ``size`` leaves."""
    out, level, known = [], 0, np.unique(nodes)
    while size > 1:
        parents = np.unique(known >> FAN_BITS)
        children = ((parents[:, None] << FAN_BITS) + np.arange(FAN)).ravel()
        out += [(level, node) for node in np.setdiff1d(children[children < size], known, assume_unique=True).tolist()]
        known, size, level = parents, -(-size // FAN), level + 1
    return out


def derive(own: dict[int, str], size: int, fetched: Mapping[tuple[int, int], str]) -> tuple[list[tuple[int, dict[int, str]]], str]:
    """The known nodes of each level with the level's size, and the root."""
    levels: list[tuple[int, dict[int, str]]] = []
    while size > 1:
        known = own | {node: value for (level, node), value in fetched.items() if level == len(levels)}
        levels.append((size, known))
        own = {parent: combine([known[node] for node in _run(parent << FAN_BITS, size)]) for parent in {node >> FAN_BITS for node in own}}
        size = -(-size // FAN)
    return levels, own[0]


def _climb(level: int):
    """All nodes above a block of neighbours at ``level``, up to the block's root."""
    def above(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        tree, size = block.column("tree")[0].as_py(), block.column("size")[0].as_py()
        hashes, first = block.column("hash").to_pylist(), block.column("node")[0].as_py()
        rows = []
        for up in range(1, PASS_LEVELS + 1):
            if size == 1:
                break
            hashes = [combine(hashes[i : i + FAN]) for i in range(0, len(hashes), FAN)]
            first, size = first >> FAN_BITS, -(-size // FAN)
            rows += [(tree, level + up, first + i, size, value) for i, value in enumerate(hashes)]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string()
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["tree", "level", "node", "size", "hash"])

    return above


def _grow(leaves: DataFrame, largest: int, path: str) -> DataFrame:
    """All nodes of the trees over these leaves, the leaves included; each pass is written below ``path``."""
    spark, rows, level = leaves.sparkSession, leaves, 0
    while largest > 1:
        folder = os.path.join(path, str(level))
        block = F.shiftright("node", BLOCK_BITS).alias("block")
        rows.filter("size > 1").groupBy("tree", block).applyInArrow(_climb(level), NODES).write.parquet(folder)
        made = spark.read.parquet(folder)
        leaves = leaves.unionByName(made)
        level, largest = level + PASS_LEVELS, -(-largest // (1 << BLOCK_BITS))
        rows = made.filter(F.col("level") == level)
    return leaves


def _placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Leaves with ``tree``, ``node`` and ``size``: their group's number, place in it and size; the number of groups, the largest size."""
    order = ["group", "doc_id", "leaf"]
    # Row numbers count on from partition to partition, so no task needs a whole group to place its leaves.
    rows = cut_lineage(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))  # a row a partition and group
    runs = runs.withColumn("before", F.sum("rows").over(Window.partitionBy("group").orderBy("part")) - F.col("rows"))
    groups = runs.groupBy("group").agg(F.sum("rows").alias("size"))  # a row a group
    groups = cut_lineage(groups.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))) - 1))
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    runs, groups = runs.withColumnsRenamed({"group": "g", "part": "p"}), groups.withColumnRenamed("group", "g")
    same = F.col("group").eqNullSafe(F.col("g"))
    rows = rows.join(runs, same & (F.col("part") == F.col("p"))).drop("g").join(groups, same)
    return rows.withColumn("node", F.col("row") - F.col("first") + F.col("before")).drop("g", "p", "part", "row", "first", "before", "rows"), count, largest


def prove_documents(docs: DataFrame, now: Mapping[str, Column] | None = None, columns: Sequence[str] = COLUMNS, doc_id: str = "doc_id",
                    group: str = "lang", path: str | None = None) -> DataFrame:
    """Each document's leaf and proof, and whether the document as it is now still leads to the root.

    ``now`` gives the present values of columns that may have changed since; by default nothing has. Returns
    doc_id, leaf, subroot (its group's root), root, proof_sha256 (of all siblings on its way up), folded_root
    (from the present values and the siblings) and verified. The leaves and nodes are kept in the new folder ``path``.

    Leaves are ordered by id, then by hash, so repeated rows have leaves and proofs of their own. A NULL id or group comes
    first; NULL and empty values differ; texts are hashed whole; columns that aren't listed don't count.
    """
    spark, now = docs.sparkSession, now or {}
    path = path or output_path(spark, "manifest", uuid.uuid4().hex)
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(group).alias("group"), leaf_hash([F.col(c) for c in columns]).alias("leaf"),
                         leaf_hash([now.get(c, F.col(c)) for c in columns]).alias("present"))
    placed, groups, largest = _placed(leaves)
    placed.write.parquet(os.path.join(path, "leaves"))
    leaves = spark.read.parquet(os.path.join(path, "leaves"))
    level = F.lit(0).alias("level")
    nodes = _grow(leaves.select("tree", level, "node", "size", F.col("leaf").alias("hash")), largest, os.path.join(path, "nodes"))
    roots = nodes.filter("size = 1").select(F.lit(TOP).alias("tree"), level, F.col("tree").cast("long").alias("node"),
                                            F.lit(groups).cast("long").alias("size"), "hash")
    nodes = nodes.unionByName(_grow(roots, groups, os.path.join(path, "top")))

    blocks = leaves.withColumn("block", F.shiftright("node", BLOCK_BITS))

    def wanted(block: pa.Table) -> pa.Table:
        tree, size, number = (block.column(name)[0].as_py() for name in ("tree", "size", "block"))
        own = [(tree, *at) for at in missing_nodes(block.column("node").to_numpy(), size)]
        top = [(TOP, *at) for at in missing_nodes(np.array([tree]), groups)]
        columns = [list(c) for c in zip(*own, *top, strict=True)] if own or top else [[], [], []]
        count = len(columns[0])
        return pa.table([pa.array(c, k) for c, k in zip(
            ([tree] * count, [number] * count, *columns), (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
            ["of_tree", "block", "tree", "level", "node"])

    asked = blocks.select("tree", "block", "node", "size").groupBy("tree", "block").applyInArrow(
        wanted, "of_tree int, block long, tree int, level int, node long")
    fetched = asked.join(nodes.drop("size"), ["tree", "level", "node"])
    schema = T.StructType([leaves.schema["doc_id"], *(T.StructField(n, T.StringType()) for n in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")), T.StructField("verified", T.BooleanType())])

    def expand(block: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, size = block.column("tree")[0].as_py(), block.column("size")[0].as_py()
        found = {TOP: {}, tree: {}}
        for r in nodes.to_pylist():
            found[r["tree"]][r["level"], r["node"]] = r["hash"]
        places, hashes = block.column("node").to_pylist(), block.column("leaf").to_pylist()
        levels, subroot = derive(dict(zip(places, hashes, strict=True)), size, found[tree])
        top, root = derive({tree: subroot}, groups, found[TOP])
        proofs, folded = [], []
        for node, present in zip(places, block.column("present").to_pylist(), strict=True):
            siblings = []
            for way, at in ((levels, node), (top, tree)):
                for count, known in way:
                    run = [known[k] for k in _run(at, count)]
                    here = at & (FAN - 1)
                    siblings += run[:here] + run[here + 1 :]
                    run[here] = present
                    present, at = combine(run), at >> FAN_BITS
            proofs.append(combine(siblings))
            folded.append(present)
        count = len(places)
        return pa.table([block.column("doc_id"), pa.array(hashes), pa.array([subroot] * count), pa.array([root] * count), pa.array(proofs),
                         pa.array(folded), pa.array([f == root for f in folded])], schema.names)

    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("of_tree", "block")).applyInArrow(expand, schema)
