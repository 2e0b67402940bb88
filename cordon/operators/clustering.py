"""Clustering of points: robust standardisation, k-means with restarts, silhouettes.

k-means seeds every restart on a bounded sample and refines them all together: each pass
over the points adds up the new centres of all restarts of all k, and only the centres are on
the driver. Silhouettes compare blocks of points with one another, a pair of blocks in a task,
and add up the distances there. Both take any number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.sources.storage import cut_lineage

# Most points that the seeding looks at, and points of a block of distances.
SEEDS = 2_000
BLOCK = 1_000


def _with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (a broadcast join on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def clip_standardize(df: DataFrame, key: str, features: Sequence[str], lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    """Clip each feature to its ``lo_q``/``hi_q`` quantiles, then standardise it.

    Quantiles are exact, interpolated linearly at position ``(n - 1) q``; the
    deviation is the population one of the clipped values; a constant feature
    becomes 0.
    """
    qs = df.agg(*[F.percentile(F.col(f), [lo_q, hi_q]).alias(f"_q_{f}") for f in features])
    clipped = _with_stats(df.select(key, *features), qs).select(
        key,
        *[F.least(F.greatest(F.col(f), F.col(f"_q_{f}")[0]), F.col(f"_q_{f}")[1]).alias(f) for f in features],
    )
    moments = clipped.agg(
        *[F.avg(f).alias(f"_m_{f}") for f in features], *[F.stddev_pop(f).alias(f"_s_{f}") for f in features]
    )
    out = _with_stats(clipped, moments)
    return out.select(
        key,
        *[
            F.when(F.col(f"_s_{f}") > 0, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")).otherwise(F.lit(0.0)).alias(f)
            for f in features
        ],
    )


def _lloyd(x: np.ndarray, k: int, seed: int, max_iter: int = 500) -> tuple[np.ndarray, float]:
    """One k-means run: k-means++ seeding, then Lloyd's steps until no label changes.

    An emptied cluster takes the point farthest from its centre. Returns the labels
    and the within-cluster sum of squared distances.
    """
    rng = np.random.default_rng(seed)
    n = len(x)
    centres = [x[rng.integers(n)]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(-1).min(axis=1)
        total = d2.sum()
        centres.append(x[rng.choice(n, p=d2 / total)] if total > 0 else x[rng.integers(n)])
    c = np.array(centres, dtype=float)
    labels = np.full(n, -1)
    for _ in range(max_iter):
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        new = d2.argmin(axis=1)
        if np.array_equal(new, labels):
            break
        labels = new
        for j in range(k):
            members = labels == j
            if members.any():
                c[j] = x[members].mean(axis=0)
            else:
                far = d2[np.arange(n), labels].argmax()
                c[j] = x[far]
                labels[far] = j
    cost = float(((x - c[labels]) ** 2).sum())
    return labels, cost


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and its squared distance."""
    distances = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
    labels = distances.argmin(axis=1)
    return labels, distances[np.arange(len(x)), labels]


def _refine(points: DataFrame, runs: list[np.ndarray], max_steps: int = 500) -> list[float]:
    """Move the centres of all runs to the means of their points until none moves; returns each run's cost."""
    d = runs[0].shape[1]

    def moments(batches):
        for batch in batches:
            x = np.stack(batch["_x"].to_numpy())
            for run, centres in enumerate(runs):
                labels, cost = _nearest(x, centres)
                sums = np.zeros((len(centres), d + 2))
                np.add.at(sums, labels, np.column_stack([x, np.ones(len(x)), cost]))
                row, column = np.indices(sums.shape)
                yield pd.DataFrame({"run": run, "cluster": row.ravel(), "part": column.ravel(), "value": sums.ravel()})

    costs = [0.0] * len(runs)
    for _ in range(max_steps):
        # As many rows as there are coordinates of centres.
        table = points.select("_x").mapInPandas(moments, "run int, cluster int, part int, value double")
        sums = [np.zeros((len(c), d + 2)) for c in runs]
        for r in table.groupBy("run", "cluster", "part").agg(F.sum("value").alias("value")).collect():
            sums[r["run"]][r["cluster"], r["part"]] = r["value"]
        moved = False
        for run, total in enumerate(sums):
            filled = total[:, d] > 0
            centres = np.where(filled[:, None], total[:, :d] / np.maximum(total[:, d:-1], 1), runs[run])
            moved |= not np.allclose(centres, runs[run], rtol=0, atol=1e-12)
            runs[run], costs[run] = centres, float(total[:, -1].sum())
        if not moved:
            break
    return costs


def kmeans(points: DataFrame, key: str, features: Sequence[str], ks: Sequence[int], restarts: int = 20, seed: int = 42) -> DataFrame:
    """The best of ``restarts`` partitions for each k: ``k, key, cluster`` with a row for each point.

    With no more points than k every distinct point is a cluster of its own; without
    points there are no rows.
    """
    rows = points.select(F.col(key).cast("long").alias("key"), F.array(*[F.col(f).cast("double") for f in features]).alias("_x"))
    # Every step passes over all partitions, so more of them than cores only add the start of tasks.
    rows = rows.repartition(points.sparkSession.sparkContext.defaultParallelism).cache()
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SEEDS).toPandas().sort_values("key")
    schema = "k int, key long, cluster int"
    if sample.empty:
        return points.sparkSession.createDataFrame([], schema)
    x = np.stack(sample["_x"].to_numpy())
    specs = [(k, run) for k in ks for run in range(restarts)]
    runs = []
    for k, run in specs:
        labels, _ = _lloyd(x, min(k, len(np.unique(x, axis=0))), seed * 1000 + k * 100 + run)
        runs.append(np.array([x[labels == j].mean(axis=0) for j in np.unique(labels)]))
    costs = _refine(rows, runs)
    best = {k: min((cost, run, i) for i, ((of, run), cost) in enumerate(zip(specs, costs, strict=True)) if of == k)[2] for k in ks}

    def label(batches):
        for batch in batches:
            x = np.stack(batch["_x"].to_numpy())
            for k, i in best.items():
                yield pd.DataFrame({"k": k, "key": batch["key"], "cluster": _nearest(x, runs[i])[0]})

    return rows.mapInPandas(label, schema)


def renumber_by(labelled: DataFrame, label: str, weight: str, key: str) -> DataFrame:
    """Renumber labels 0.. by descending total ``weight`` of the cluster, ties by smallest ``key``."""
    per = labelled.groupBy(label).agg(F.sum(weight).alias("_w"), F.min(key).alias("_k"))
    order = per.select(label, (F.row_number().over(Window.orderBy(F.col("_w").desc(), F.col("_k"))) - 1).cast("int").alias("_new"))
    return labelled.join(F.broadcast(order), label).drop(label).withColumnRenamed("_new", label)


def silhouette_scores(labelled: DataFrame, features: Sequence[str], label: str = "cluster", run: str | None = None) -> DataFrame:
    """The silhouette of each point within its labelling (one per ``run`` value): ``run, label, score``.

    Distances are Euclidean and a singleton cluster scores 0.
    """
    run_of = F.col(run).cast("string") if run else F.lit("")
    x = F.array(*[F.col(f).cast("double") for f in features])
    data = cut_lineage(labelled.select(run_of.alias("run"), F.col(label).cast("int").alias("label"), x.alias("x")).withColumn("id", F.monotonically_increasing_id()))
    blocks = -(-data.count() // BLOCK) or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    data = data.withColumn("own", F.pmod(F.hash("id"), F.lit(blocks)))
    schema = "run string, id long, label int, cluster int, total double, n long"

    def distances(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        x, y = np.stack(a["x"].to_numpy()), np.stack(b["x"].to_numpy())
        far = np.sqrt(sum((x[:, i, None] - y[None, :, i]) ** 2 for i in range(x.shape[1])))
        parts = []
        for cluster, own in b.groupby("label").indices.items():
            parts.append(a[["run", "id", "label"]].assign(cluster=cluster, total=far[:, own].sum(axis=1), n=len(own)))
        return pd.concat(parts)

    left = data.withColumn("other", every).groupBy("run", "own", "other")
    right = data.withColumnRenamed("own", "other").withColumn("own", every).groupBy("run", "own", "other")
    sums = left.cogroup(right).applyInPandas(distances, schema).groupBy("run", "id", "label", "cluster").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    same = F.col("cluster") == F.col("label")
    within, nearest = F.col("within") / (F.col("n") - 1), F.col("nearest")
    scored = sums.groupBy("run", "id", "label").agg(
        F.max(F.when(same, F.col("total"))).alias("within"),
        F.max(F.when(same, F.col("n"))).alias("n"),
        F.min(F.when(~same, F.col("total") / F.col("n"))).alias("nearest"),
    )
    score = F.when((F.col("n") > 1) & nearest.isNotNull() & (F.greatest(within, nearest) > 0), (nearest - within) / F.greatest(within, nearest))
    return scored.select("run", "label", F.coalesce(score, F.lit(0.0)).alias("score"))


def silhouettes(labelled: DataFrame, features: Sequence[str], label: str = "cluster", run: str | None = None) -> DataFrame:
    """Mean silhouette of each labelling (one per ``run`` value): ``run, k, zones, silhouette``.

    Without a ``run`` column there is always one row, with a NULL silhouette if there are no points.
    """
    scored = silhouette_scores(labelled, features, label, run)
    means = [F.countDistinct("label").cast("int").alias("k"), F.count("*").alias("zones"), F.avg("score").alias("silhouette")]
    if run:
        return scored.groupBy("run").agg(*means)
    return scored.agg(*means).select(F.lit("").alias("run"), "k", "zones", "silhouette")
