"""Path-dependent tree attributions (tree SHAP) of a boosted-tree model.

The model is one of this library or a saved one of Spark ML, which has no attribution
method. Its trees are bounded by the model's size, not by the data. The rows to explain are
spread over Spark partitions, and each gets the values of Lundberg, Erion and Lee (2018,
"Consistent individualized feature attribution for tree ensembles"). What a leaf adds depends
only on which features of its path a row passes, so it is worked out once for each such
case, and the rows look it up.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cordon.operators.boosting import Tree


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """The trees of a saved Spark ML boosted-tree model, in order, with their weights."""
    nodes = spark.read.parquet(os.path.join(model_path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    meta = spark.read.parquet(os.path.join(model_path, "treesMetadata")).toPandas()
    weights = dict(zip(meta.iloc[:, 0].astype(int), meta.iloc[:, 2].astype(float)))
    trees = []
    for tid, part in nodes.groupby("treeID", sort=True):
        part = part.sort_values("id")
        n = int(part["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feat = np.full(n, -1)
        thr = np.zeros(n)
        val = np.zeros(n)
        cov = np.zeros(n)
        ids = part["id"].to_numpy()
        left[ids] = part["leftChild"].to_numpy()
        right[ids] = part["rightChild"].to_numpy()
        inner = left[ids] >= 0
        feat[ids] = np.where(inner, part["featureIndex"].to_numpy(), -1)
        thr[ids] = [t[0] if len(t) else 0.0 for t in part["leftCategoriesOrThreshold"]]
        val[ids] = part["prediction"].to_numpy()
        cov[ids] = [s[0] for s in part["impurityStats"]]
        trees.append(Tree(left, right, feat, thr, val, cov, weights[int(tid)]))
    return trees


def _leaf_paths(tree: Tree) -> tuple[np.ndarray, ...]:
    """Per leaf (rows) the features on its way from the root, and the leaf's output.

    For each feature: its index, the bounds within which a value stays on the way, and the share of
    training rows that does. Shorter ways are filled up with a feature that every value passes.
    """
    found, todo = [], [(0, {})]
    while todo:
        node, path = todo.pop()
        if tree.left[node] < 0:
            found.append((path, tree.weight * tree.value[node]))
            continue
        feature, cut = int(tree.feature[node]), tree.threshold[node]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree.left[node], (low, min(high, cut))), (tree.right[node], (max(low, cut), high))):
            todo.append((child, path | {feature: (*bounds, share * tree.cover[child] / tree.cover[node])}))
    width = max(len(path) for path, _ in found)
    filled = [[(f, *p) for f, p in path.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(path)) for path, _ in found]
    feature, low, high, share = np.array(filled, dtype=float).reshape(len(found), width, 4).transpose(2, 0, 1)
    return feature.astype(int), low, high, share, np.array([output for _, output in found])


def tree_shap(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Attributions, shape (rows, features): per row they sum to the output minus the base value."""
    n, m = x.shape
    # A missing value goes to the right at every split, as an infinite one does.
    x = np.nan_to_num(x, nan=np.inf, posinf=np.inf, neginf=np.finfo(float).min)
    phi = np.zeros((n, m))
    for tree in trees:
        feature, low, high, share, output = _leaf_paths(tree)
        leaves, width = feature.shape
        if not width:
            continue
        passed = np.arange(2 ** width)[:, None] >> np.arange(width) & 1
        # The Shapley weights are integrals over [0, 1] of polynomials, for which so few points are exact.
        at, weight = np.polynomial.legendre.leggauss((width + 1) // 2)
        at, weight = (at + 1) / 2, weight / 2
        factor = share[:, None, :, None] * (1 - at) + passed[:, :, None] * at
        others = np.ones_like(factor)
        others[:, :, 1:] = factor[:, :, :-1].cumprod(axis=2)
        others[:, :, :-1] *= factor[:, :, :0:-1].cumprod(axis=2)[:, :, ::-1]
        parts = (passed - share[:, None]) * (others @ weight) * output[:, None, None]
        own = x[:, feature]
        case = ((own > low) & (own <= high)) @ (1 << np.arange(width))
        phi += parts[np.arange(leaves), case].reshape(n, -1) @ (feature.reshape(-1, 1) == np.arange(m)).astype(float)
    return phi


ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()), T.StructField("trip_date", T.DateType()),
        T.StructField("hour", T.IntegerType()), T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("shap", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()), T.StructField("toll_zone", T.IntegerType()),
    ]
)


def attributions(trees: Sequence[Tree], rows: DataFrame, features: Sequence[str], keys: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Long attributions (keys, feature, value, shap, base_value, toll_zone) of every row.

    The trees travel to the tasks inside the function closure: they are bounded by
    the model's size (trees x nodes), and each task explains its own rows.
    """
    base = float(sum(t.expected() for t in trees))
    feats = list(features)
    keys = list(keys)

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            phi = tree_shap(trees, x)
            n = len(pdf)
            out = pd.DataFrame({k: np.repeat(pdf[k].to_numpy(), len(feats)) for k in keys})
            out["feature"] = np.tile(feats, n)
            out["value"] = x.reshape(-1)
            out["shap"] = phi.reshape(-1)
            out["base_value"] = base
            out["toll_zone"] = np.repeat(pdf["toll_zone"].to_numpy(), len(feats))
            yield out

    n_parts = partitions or rows.sparkSession.sparkContext.defaultParallelism
    src = rows.select(*keys, *[c for c in feats if c not in keys], *([] if "toll_zone" in feats else ["toll_zone"]))
    return src.repartition(n_parts).mapInPandas(explain, ATTRIBUTION_SCHEMA)

