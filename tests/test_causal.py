"""Fixed-effects regression against a dense dummy regression, and the DiD jobs on real tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from cordon.operators.causal import did_fits
from cordon.operators.regression import effect_row, fe_ols
from cordon.plans import causal

GROUPS = ["inside", "entering", "exiting", "control"]


def _panel(rng, days=120, drop=0.0, effect=None, noise=0.1):
    start = dt.date(2024, 11, 1)
    rows = []
    for d in range(days):
        date = start + dt.timedelta(days=d)
        day_shock = rng.normal()
        for g in GROUPS:
            if rng.random() < drop:
                continue
            y = 5 + day_shock + 0.3 * GROUPS.index(g) + 0.05 * date.weekday() * (g != "control") + rng.normal(0, noise)
            if effect and g in effect and date >= dt.date(2025, 1, 5):
                y += math.log(effect[g])
            rows.append((date, g, float(y)))
    return rows


def _dense(rows, trends=False):
    """Dense least squares with one dummy per date and week-clustered errors."""
    dates = sorted({r[0] for r in rows})
    names, cols = [], []
    for g in GROUPS[:3]:
        for d in range(7):
            names.append(f"dow_{g}_{d}")
            cols.append([float(r[1] == g and r[0].weekday() == d) for r in rows])
    if trends:
        for g in GROUPS[:3]:
            names.append(f"{g}_trend")
            cols.append([((r[0] - dt.date(2024, 1, 1)).days / 365.0) if r[1] == g else 0.0 for r in rows])
    for g in GROUPS[:3]:
        names.append(f"{g}_post")
        cols.append([float(r[1] == g and r[0] >= dt.date(2025, 1, 5)) for r in rows])
    fe = [[float(r[0] == d) for r in rows] for d in dates]
    x = np.column_stack(cols + fe)
    y = np.array([r[2] for r in rows])
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ b
    n, k = x.shape
    weeks = [r[0] - dt.timedelta(days=r[0].weekday()) for r in rows]
    uw = sorted(set(weeks))
    inv = np.linalg.pinv(x.T @ x)
    meat = np.zeros((k, k))
    for w in uw:
        idx = [i for i, v in enumerate(weeks) if v == w]
        s = x[idx].T @ e[idx]
        meat += np.outer(s, s)
    g = len(uw)
    c = g / (g - 1) * (n - 1) / (n - k)
    v = c * inv @ meat @ inv
    return {nm: (b[i], math.sqrt(v[i, i])) for i, nm in enumerate(names)}


@pytest.mark.parametrize("drop,trends", [(0.0, False), (0.1, False), (0.1, True)])
def test_matches_dense_regression(spark, drop, trends):
    rng = np.random.default_rng(7)
    rows = _panel(rng, drop=drop)
    df = spark.createDataFrame(rows, "trip_date date, grp string, y double")
    fits, _ = did_fits(df, "y", trends=trends)
    dense = _dense(rows, trends)
    for g in GROUPS[:3]:
        b, se = fits[""].term(f"{g}_post")
        db, dse = dense[f"{g}_post"]
        assert b == pytest.approx(db, abs=1e-9)
        assert se == pytest.approx(dse, rel=1e-7)


def test_planted_effect_is_recovered(spark):
    rng = np.random.default_rng(3)
    rows = _panel(rng, days=200, effect={"entering": 0.9}, noise=0.01)
    df = spark.createDataFrame(rows, "trip_date date, grp string, y double")
    fits, _ = did_fits(df, "y")
    eff = {g: effect_row(*fits[""].term(f"{g}_post"))["effect_pct"] for g in GROUPS[:3]}
    assert eff["entering"] == pytest.approx(-10.0, abs=1.0)
    assert abs(eff["inside"]) < 1.0 and abs(eff["exiting"]) < 1.0


def test_unidentified_term_is_null(spark):
    # the inside group only appears after the policy date, so its post term is not identified
    rows = [r for r in _panel(np.random.default_rng(1)) if not (r[1] == "inside" and r[0] < dt.date(2025, 1, 5))]
    df = spark.createDataFrame(rows, "trip_date date, grp string, y double")
    fits, _ = did_fits(df, "y")
    assert fits[""].term("inside_post") == (None, None)
    assert fits[""].term("entering_post")[0] is not None


def test_several_models_in_one_pass(spark):
    rng = np.random.default_rng(11)
    a, b = _panel(rng), _panel(rng, drop=0.2)
    df = spark.createDataFrame([("a", *r) for r in a] + [("b", *r) for r in b], "m string, trip_date date, grp string, y double")
    both, _ = did_fits(df, "y", model="m")
    one, _ = did_fits(spark.createDataFrame(b, "trip_date date, grp string, y double"), "y")
    assert both["b"].term("exiting_post")[0] == pytest.approx(one[""].term("exiting_post")[0], abs=1e-12)
    assert both["b"].term("exiting_post")[1] == pytest.approx(one[""].term("exiting_post")[1], rel=1e-10)


def test_fe_ols_counts(spark):
    # 80 days from 2024-11-01 run past the policy date, so all three post terms are identified
    rows = _panel(np.random.default_rng(5), days=80)
    df = spark.createDataFrame(rows, "trip_date date, grp string, y double")
    from cordon.operators.causal import design, post_terms

    d = design(df, post_terms())
    fit = fe_ols(d, "y", list(post_terms()), "trip_date", "week")[""]
    weeks = {r[0] - dt.timedelta(days=r[0].weekday()) for r in rows}
    assert fit.n == len(rows) and fit.k == 3 + 80 and fit.g == len(weeks)


def test_did_jobs_run_on_tables(spark, sf001):
    trips = causal.did_trips(spark, sf001).collect()
    assert [r.trip_group for r in trips] == ["inside", "entering", "exiting"]
    assert all(r.coef is not None and r.se > 0 and 0 <= r.p_value <= 1 for r in trips)
    for r in trips:
        assert r.ci_low_pct < r.effect_pct < r.ci_high_pct
    kp = causal.did_kpis_uptown(spark, sf001)
    assert kp.count() == 24
    rob = causal.did_robustness(spark, sf001).collect()
    plain = {r.trip_group: r.effect_pct for r in rob if r.spec == "plain DiD"}
    assert plain == pytest.approx({r.trip_group: r.effect_pct for r in trips})
    ev = causal.event_study(spark, sf001).collect()
    assert len(ev) == 35 and dt.date(2024, 11, 1) not in {r.month for r in ev}
    assert causal.did_base_fare(spark, sf001).count() == 6
