"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each node of a tree starts from two random points of a sample, moves them to the middles of the
vectors nearer to each, and splits half-way between them. Every vector is indexed: it lies in one leaf of each tree. A query walks all
trees at once through one priority queue, nearest side of a split first, until it has visited
enough leaves; all vectors of those leaves are then ranked by their exact inner product.

Vectors get one more coordinate that makes all of them equally long, so that the largest
inner product is also the nearest direction. Equal vectors are indexed once with their
smallest ids, as only those can be among a query's nearest. A leaf with many vectors or queries
is dealt out in blocks of both, so that no task grows with the data.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.sources.storage import cut_lineage

TREES = 8
# Trees are 5 to 11 splits deep, as deep as leaves of about BLOCK vectors need.
DEPTHS = (5, 11)
BLOCK = 4096
QUERIES = 4096
# Half the vectors are looked at for a recall over 0.9 where directions are all but random;
# a few hundredths are enough for vectors of fewer intrinsic dimensions.
SHARE = 0.15
SAMPLE = 20_000


class Forest:
    """Complete random-projection trees of equal depth over a sample of vectors of equal length."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 11):
        random = np.random.default_rng(seed)
        self.depth, self.trees, nodes = depth, trees, 2**depth - 1
        self.normals = np.zeros((trees, nodes, sample.shape[1]))
        self.splits = np.zeros((trees, nodes))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(nodes):
                own = members.pop(node)
                normal, split = self._split(sample[own[:: len(own) // 500 + 1]], random)
                side = sample[own] @ normal
                self.normals[tree, node], self.splits[tree, node] = normal, split
                members[2 * node + 1], members[2 * node + 2] = own[side <= split], own[side > split]

    @staticmethod
    def _split(points: np.ndarray, random: np.random.Generator, steps: int = 5) -> tuple[np.ndarray, float]:
        """Unit normal and offset of the plane half-way between two middles; a random plane if all points are equal."""
        if len(points) > 1:
            middles = points[random.choice(len(points), 2, replace=False)]
            for _ in range(steps):
                normal = middles[0] - middles[1]
                first = points @ normal > middles.sum(axis=0) @ normal / 2
                if first.all() or not first.any():
                    break
                middles = np.stack([points[first].mean(axis=0), points[~first].mean(axis=0)])
            normal = middles[0] - middles[1]
            if normal.any():
                normal /= np.linalg.norm(normal)
                return normal, float(middles.sum(axis=0) @ normal / 2)
        normal = random.normal(size=points.shape[1])
        normal /= np.linalg.norm(normal)
        return normal, float(np.median(points @ normal)) if len(points) else 0.0

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        out = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + 1 + (side > self.splits[tree, node])
            out[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return out

    def search(self, query: np.ndarray, visits: int, held: np.ndarray, enough: int) -> list[int]:
        """The leaves that the query reaches first through the shared queue.

        There are at least ``visits`` of them, and those of one tree hold ``enough`` ids or all;
        ``held`` is the number of ids in each leaf.
        """
        first_leaf = 2**self.depth - 1
        side = np.einsum("tnd,d->tn", self.normals, query) - self.splits
        queue = [(-math.inf, tree, 0) for tree in range(self.trees)]
        found: list[int] = []
        reached = [0] * self.trees
        while queue and (len(found) < visits or max(reached) < enough):
            far, tree, node = heapq.heappop(queue)
            if node >= first_leaf:
                found.append(node - first_leaf + tree * 2**self.depth)
                reached[tree] += int(held[found[-1]])
                continue
            right = float(side[tree, node])
            heapq.heappush(queue, (max(far, right), tree, 2 * node + 1))
            heapq.heappush(queue, (max(far, -right), tree, 2 * node + 2))
        return found


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """vec_id and embedding (array of double) of vectors with finite components that aren't all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .filter(finite & F.exists("embedding", lambda x: x != 0))
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    trees: int = TREES,
    share: float = SHARE,
) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    Nearest is the largest inner product in double precision, of equal ones the smallest
    vec_id; a query's own id is no candidate. ``share`` is the part of each tree's leaves that
    a query visits, and more where those hold fewer than k candidates. NULL and zero vectors, and
    those with a NULL, infinite or NaN component or another length than most, take no part.
    Repeated rows count once. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable, asked = _usable(vectors, vec_id, embedding), _usable(queries, vec_id, embedding).dropDuplicates(["vec_id"])
    length = F.size("embedding")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    sizes = usable.groupBy(length.alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "length").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = sizes["longest"]
    # The smallest k + 1 ids of each distinct vector; Spark limits each task's rows before the shuffle.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = cut_lineage(
        usable.filter(length == sizes["length"])
        .distinct()
        .withColumn("n", F.row_number().over(order))
        .filter(F.col("n") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    count = distinct.count()
    sample = distinct.sample(min(1.0, SAMPLE / count), seed=5).select("embedding").toPandas()["embedding"]
    depth = min(int(math.log2(count)), max(DEPTHS[0], min(round(math.log2(count / BLOCK)), DEPTHS[1]))) if len(sample) > 1 else 0

    def lifted(x: np.ndarray, height: bool = True) -> np.ndarray:
        extra = np.sqrt(np.maximum(0, longest**2 - (x * x).sum(axis=1))) if height else np.zeros(len(x))
        return np.column_stack([x, extra])

    points = lifted(_matrix(sample)) if len(sample) else np.zeros((0, sizes["length"] + 1))
    forest = spark.sparkContext.broadcast(Forest(points, depth, trees))
    visits = max(trees, math.ceil(share * trees * 2**depth)) if depth else 1

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(lifted(_matrix(batch.column("embedding").to_pandas())))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves))], ["embedding", "ids", "leaves"])

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                found = [forest.value.search(q, visits, held, k + 1) for q in lifted(_matrix(batch.column("embedding").to_pandas()), height=False)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["query_id", "embedding", "leaves"])

    indexed = distinct.mapInArrow(place, "embedding array<double>, ids array<long>, leaves array<long>")
    indexed = indexed.select("embedding", "ids", F.explode("leaves").alias("leaf"))
    # There are at most trees * 2**depth leaves, whatever the number of vectors and queries.
    sizes_of = {r["leaf"]: r for r in indexed.groupBy("leaf").agg(F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("ids")).collect()}
    held = np.zeros(trees * 2**depth, np.int64)
    for leaf, r in sizes_of.items():
        held[leaf] = r["ids"]
    routed = cut_lineage(
        asked.filter(length == sizes["length"])
        .select(F.col("vec_id").alias("query_id"), "embedding")
        .mapInArrow(route, "query_id long, embedding array<double>, leaves array<long>")
    ).select("query_id", "embedding", F.explode("leaves").alias("leaf"))
    dealt = [
        (r["leaf"], math.ceil(sizes_of[r["leaf"]]["vectors"] / BLOCK), math.ceil(r["count"] / QUERIES))
        for r in routed.groupBy("leaf").count().collect()
        if r["leaf"] in sizes_of
    ]
    blocks = F.broadcast(spark.createDataFrame(dealt, "leaf long, parts int, asks int"))
    # Each block of a leaf's vectors meets each block of its queries in a group of its own.
    group = ["leaf", "part", "ask"]
    indexed = (
        indexed.join(blocks, "leaf")
        .withColumn("part", F.pmod(F.hash("embedding"), "parts"))
        .withColumn("ask", F.explode(F.sequence(F.lit(0), F.col("asks") - 1)))
        .select(*group, "embedding", "ids")
    )
    routed = (
        routed.join(blocks, "leaf")
        .withColumn("ask", F.pmod(F.hash("query_id"), "asks"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*group, "query_id", "embedding")
    )

    def rank(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = candidates["ids"].to_numpy()
        vectors, keep, out = _matrix(candidates["embedding"]).T, min(k + 1, len(ids)), []
        for first in range(0, len(queries), 512):
            some = queries.iloc[first : first + 512]
            for query, row in zip(some["query_id"], _matrix(some["embedding"]) @ vectors, strict=True):
                least = np.partition(row, -keep)[-keep]
                at = np.flatnonzero(row >= least)
                best = sorted((-row[i], v) for i in at for v in ids[i] if v != query)[:k]
                out += [(query, v, -s) for s, v in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    ranked = indexed.groupBy(*group).cogroup(routed.groupBy(*group)).applyInPandas(rank, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        ranked.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
