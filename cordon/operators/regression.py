"""Least squares with absorbed fixed effects and cluster-robust standard errors.

The model is ``y = X b + fixed effect per absorb key + e``. Spark does the work
that grows with rows; only p x p matrices reach the driver:

1. demean ``y`` and every regressor within its absorb key (a window per key);
2. per partition, partial ``X'X``, ``X'y`` and counts, summed by a ``groupBy``;
3. solve the small system on the driver, dropping regressors that are not
   identified (their terms come back NULL);
4. per partition of whole clusters, score sums ``s_g = sum x e`` and the partial
   meat ``sum s_g s_g'``, summed by a ``groupBy``.

``V = c inv(X'X) M inv(X'X)`` with ``c = G/(G-1) (N-1)/(N-K)``, where K counts the
identified regressors plus one effect per absorb key. Several models (for
example one per outcome) are fitted in the same passes when a ``model`` column
is given.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MOMENTS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("v", T.DoubleType()),
    ]
)
# Special (i, j) cells of the moment table.
_ROWS, _ABSORBED, _CLUSTERS = (-1, 0), (-1, 1), (-1, 2)


@dataclass
class Fit:
    """A fitted model: coefficients and clustered standard errors by term."""

    names: list[str]
    coef: np.ndarray
    se: np.ndarray
    n: int
    k: int
    g: int

    def term(self, name: str) -> tuple[float | None, float | None]:
        i = self.names.index(name)
        b, s = self.coef[i], self.se[i]
        return (None if not np.isfinite(b) else float(b), None if not np.isfinite(s) else float(s))


def _gram_partition(p: int):
    def run(batches):
        acc: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        keys: dict[str, set] = {}
        for pdf in batches:
            for model, part in pdf.groupby("model", sort=False):
                x = np.stack(part["_x"].to_numpy())
                z = np.column_stack([x, part["_y"].to_numpy()])
                m = acc.setdefault(model, np.zeros((p + 1, p + 1)))
                m += z.T @ z
                rows[model] = rows.get(model, 0) + len(part)
                keys.setdefault(model, set()).update(part["_a"].tolist())
        for model, m in acc.items():
            ii, jj = np.triu_indices(p + 1)
            out = pd.DataFrame({"model": model, "i": ii, "j": jj, "v": m[ii, jj]})
            extra = pd.DataFrame(
                {"model": [model, model], "i": [_ROWS[0], _ABSORBED[0]], "j": [_ROWS[1], _ABSORBED[1]],
                 "v": [float(rows[model]), float(len(keys[model]))]}
            )
            yield pd.concat([out, extra], ignore_index=True).astype({"i": "int32", "j": "int32"})

    return run


def _meat_partition(p: int):
    """Partial meat of whole clusters: each cluster's scores are summed over every
    batch of the partition before their outer products are taken."""

    def run(batches):
        parts = []
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy())
            b = np.stack(pdf["_b"].to_numpy())
            e = pdf["_y"].to_numpy() - np.einsum("ij,ij->i", x, b)
            scores = pd.DataFrame(x * e[:, None], columns=[f"s{k}" for k in range(p)])
            scores["model"] = pdf["model"].to_numpy()
            scores["_c"] = pdf["_c"].to_numpy()
            parts.append(scores.groupby(["model", "_c"], sort=False).sum())
        if not parts:
            return
        sums = pd.concat(parts).groupby(level=[0, 1], sort=False).sum()
        for model, block in sums.groupby(level=0, sort=False):
            s = block.to_numpy()
            m = s.T @ s
            ii, jj = np.triu_indices(p)
            out = pd.DataFrame({"model": model, "i": ii, "j": jj, "v": m[ii, jj]})
            extra = pd.DataFrame({"model": [model], "i": [_CLUSTERS[0]], "j": [_CLUSTERS[1]], "v": [float(s.shape[0])]})
            yield pd.concat([out, extra], ignore_index=True).astype({"i": "int32", "j": "int32"})

    return run


def _assemble(rows, p: int) -> tuple[dict[str, np.ndarray], dict[str, dict[tuple[int, int], float]]]:
    mats: dict[str, np.ndarray] = {}
    special: dict[str, dict[tuple[int, int], float]] = {}
    for r in rows:
        if r["i"] < 0:
            special.setdefault(r["model"], {})[(r["i"], r["j"])] = r["v"]
            continue
        m = mats.setdefault(r["model"], np.zeros((p, p)))
        m[r["i"], r["j"]] = m[r["j"], r["i"]] = r["v"]
    return mats, special


def solve_moments(xtx: np.ndarray, tol: float = 1e-9) -> tuple[np.ndarray, list[int], int]:
    """Pseudo-inverse of X'X, the terms it identifies, and its rank.

    A term is identified if no direction that leaves the fit unchanged moves its
    coefficient, so of several collinear terms none is.
    """
    scale = np.sqrt(np.diag(xtx))
    used = np.flatnonzero(scale > 0)
    inverse = np.zeros_like(xtx)
    if not len(used):
        return inverse, [], 0
    outer = np.outer(scale[used], scale[used])
    values, vectors = np.linalg.eigh(xtx[np.ix_(used, used)] / outer)
    full = values > tol * max(values[-1], 1.0)
    moved = (vectors[:, ~full] ** 2).sum(axis=1)
    inverse[np.ix_(used, used)] = (vectors[:, full] / values[full]) @ vectors[:, full].T / outer
    return inverse, used[moved < 1e-8].tolist(), int(full.sum())


def fe_ols(
    panel: DataFrame,
    y: str,
    xs: Sequence[str],
    absorb: str,
    cluster: str,
    model: str | None = None,
    partitions: int | None = None,
) -> dict[str, Fit]:
    """Fit ``y ~ xs + C(absorb)`` with errors clustered by ``cluster``, per ``model``.

    Rows with a NULL ``y`` are left out before demeaning. Returns one ``Fit`` per
    model value (key ``""`` without a model column, also if there are no rows).
    """
    spark: SparkSession = panel.sparkSession
    p = len(xs)
    mcol = F.col(model).cast("string") if model else F.lit("")
    rows = panel.filter(F.col(y).isNotNull()).select(
        mcol.alias("model"), F.col(absorb).alias("_a"), F.col(cluster).alias("_c"),
        F.col(y).cast("double").alias("y"), *[F.col(x).cast("double").alias(f"x{i}") for i, x in enumerate(xs)],
    )
    w = Window.partitionBy("model", "_a")
    demeaned = rows.select(
        "model", "_a", "_c",
        (F.col("y") - F.avg("y").over(w)).alias("_y"),
        F.array(*[(F.col(f"x{i}") - F.avg(f"x{i}").over(w)) for i in range(p)]).alias("_x"),
    ).persist()
    try:
        gram = (
            demeaned.mapInPandas(_gram_partition(p), _MOMENTS)
            .groupBy("model", "i", "j").agg(F.sum("v").alias("v")).collect()
        )
        mats, special = _assemble([r.asDict() for r in gram if r["i"] < p and r["j"] < p], p)
        xty = {}
        for r in gram:
            if r["i"] >= 0 and r["j"] == p and r["i"] < p:
                xty.setdefault(r["model"], np.zeros(p))[r["i"]] = r["v"]
        solved = {m: solve_moments(xtx) for m, xtx in mats.items()}
        betas = {m: inverse @ xty.get(m, np.zeros(p)) for m, (inverse, _, _) in solved.items()}
        beta_rows = [(m, [float(v) for v in b]) for m, b in betas.items()]
        beta_df = spark.createDataFrame(beta_rows, "model string, _b array<double>")
        n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One row per model: a bounded broadcast.
        scored = demeaned.join(F.broadcast(beta_df), "model").repartition(n_parts, "model", "_c")
        meat_rows = (
            scored.select("model", "_c", "_y", "_x", "_b").mapInPandas(_meat_partition(p), _MOMENTS)
            .groupBy("model", "i", "j").agg(F.sum("v").alias("v")).collect()
        )
        meats, meat_special = _assemble([r.asDict() for r in meat_rows], p)
    finally:
        demeaned.unpersist()

    fits: dict[str, Fit] = {}
    for m, (inverse, kept, rank) in solved.items():
        n = int(special[m][_ROWS])
        n_abs = int(special[m][_ABSORBED])
        g = int(meat_special.get(m, {}).get(_CLUSTERS, 0))
        k = rank + n_abs
        coef = np.full(p, np.nan)
        se = np.full(p, np.nan)
        if kept and g > 1 and n > k:
            c = g / (g - 1) * (n - 1) / (n - k)
            v = c * inverse @ meats[m] @ inverse
            coef[kept] = betas[m][kept]
            se[kept] = np.sqrt(np.clip(np.diag(v)[kept], 0, None))
        elif kept:
            coef[kept] = betas[m][kept]
        fits[m] = Fit(list(xs), coef, se, n, k, g)
    if model is None and not fits:  # an empty panel identifies nothing
        fits[""] = Fit(list(xs), np.full(p, np.nan), np.full(p, np.nan), 0, 0, 0)
    return fits


def normal_p_value(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def effect_row(b: float | None, se: float | None, z: float = 1.96) -> dict[str, float | None]:
    """Coefficient on the log scale as a percent effect with its interval and p-value."""
    if b is None:
        return {"coef": None, "se": None, "p_value": None, "effect_pct": None, "ci_low_pct": None, "ci_high_pct": None}
    out = {"coef": b, "se": se, "effect_pct": 100.0 * math.expm1(b)}
    if se is None or se == 0:
        out.update({"p_value": None, "ci_low_pct": None, "ci_high_pct": None})
    else:
        out.update({
            "p_value": normal_p_value(b / se),
            "ci_low_pct": 100.0 * math.expm1(b - z * se),
            "ci_high_pct": 100.0 * math.expm1(b + z * se),
        })
    return out
