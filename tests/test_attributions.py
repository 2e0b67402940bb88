"""Tree SHAP of a Spark boosted-tree model against brute-force Shapley values."""

from __future__ import annotations

import itertools
import math
import os
import sys

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from cordon.operators.attributions import read_trees, tree_shap


def _cond_expectation(tree, x, subset):
    """E[tree(x) | x_S] with cover-weighted averaging over splits on features outside S."""
    def go(j):
        if tree.left[j] < 0:
            return tree.value[j]
        d = tree.feature[j]
        if d in subset:
            return go(tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j])
        lc, rc = tree.left[j], tree.right[j]
        return (tree.cover[lc] * go(lc) + tree.cover[rc] * go(rc)) / tree.cover[j]
    return tree.weight * go(0)


def _brute_shap(trees, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [f for f in range(m) if f != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                coef = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                with_i = sum(_cond_expectation(t, x, set(s) | {i}) for t in trees)
                without = sum(_cond_expectation(t, x, set(s)) for t in trees)
                phi[i] += coef * (with_i - without)
    return phi


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    n = 300
    x = np.column_stack([rng.integers(0, 24, n), rng.integers(0, 7, n), rng.normal(size=n), rng.integers(0, 2, n)]).astype(float)
    y = 0.1 * x[:, 0] - 0.3 * (x[:, 1] >= 5) + 0.5 * x[:, 2] * x[:, 3] + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, y double")
    vec = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)
    model = GBTRegressor(maxIter=6, maxDepth=3, stepSize=0.3, subsamplingRate=0.8, seed=1, labelCol="y").fit(vec)
    path = os.path.join(str(tmp_path_factory.mktemp("model")), "gbt")
    model.save(path)
    preds = np.array([r.prediction for r in model.transform(vec).select("prediction").collect()])
    return read_trees(spark, path), x, preds


def test_matches_brute_force(fitted):
    trees, x, _ = fitted
    phi = tree_shap(trees, x[:25])
    for r in range(25):
        assert phi[r] == pytest.approx(_brute_shap(trees, x[r], 4), abs=1e-10)


def test_local_accuracy(fitted):
    trees, x, preds = fitted
    phi = tree_shap(trees, x)
    base = sum(t.expected() for t in trees)
    assert phi.sum(axis=1) + base == pytest.approx(preds, abs=1e-9)
    assert sum(t.predict(x) for t in trees) == pytest.approx(preds, abs=1e-9)
