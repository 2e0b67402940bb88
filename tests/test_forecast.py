"""Forecast features, the ratio baseline against SQL, and how the boosted-tree forecast's outputs agree."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cordon.functions.holidays import holiday_calendar
from cordon.plans import forecast
from tests.oracle import assert_same, run_sql


def test_holiday_calendar(spark):
    days = {r.holiday for r in holiday_calendar(spark, 2023, 2026).collect()}
    assert len(days) == 44
    assert {dt.date(2023, 1, 2), dt.date(2023, 11, 10), dt.date(2026, 7, 3)} <= days
    assert dt.date(2023, 1, 1) not in days and dt.date(2026, 7, 4) not in days


def test_features(spark, sf001):
    f = forecast.forecast_features(spark, sf001)
    row = f.filter(F.col("trip_date") == dt.date(2023, 1, 1)).first()
    assert row.is_holiday == 0 and row.near_holiday == 1 and row.holiday_season == 1 and row.t == 0
    assert row.dow == 6 and row.week == 52
    assert f.filter(F.col("trip_date") == dt.date(2023, 12, 19)).select("holiday_season").first()[0] == 0
    assert f.groupBy("trip_date", "grp").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("name,sql,key", [
    ("placebo_metrics_ratio_forecast", forecast.PLACEBO_METRICS_RATIO_FORECAST_SQL, ["grp"]),
    ("counterfactual_effect_ratio_forecast", forecast.COUNTERFACTUAL_EFFECT_RATIO_FORECAST_SQL, ["year", "grp"]),
])
def test_ratio_baseline_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(forecast, name)(spark, sf001), run_sql(sf001, sql), key=key, rtol=1e-9, atol=1e-9)


def test_forecast_outputs_agree(spark, sf001):
    scored = forecast.counterfactual_forecast(spark, sf001).cache()
    assert scored.filter(F.col("pred") <= 0).count() == 0
    effects = {(r.year, r.grp): r for r in forecast.counterfactual_effect(spark, sf001).collect()}
    after = scored.filter(F.col("trip_date") >= dt.date(2025, 1, 5)).groupBy(F.year("trip_date").alias("y"), "grp").agg(
        F.sum("trips").alias("t"), F.sum("pred").alias("p")).collect()
    for r in after:
        e = effects[(r.y, r.grp)]
        assert e.actual_M == pytest.approx(r.t / 1e6) and e.no_toll_M == pytest.approx(r.p / 1e6, rel=1e-9)
    placebo = {r.grp: r for r in forecast.placebo_metrics(spark, sf001).collect()}
    adjusted = forecast.placebo_adjusted_effect(spark, sf001).collect()
    for r in adjusted:
        assert r.adjusted_pct == r.effect_pct - r.placebo_effect_pct
        assert r.placebo_effect_pct == pytest.approx(placebo[r.grp].placebo_effect_pct, rel=1e-9)
        assert r.effect_pct == pytest.approx(effects[(2025, r.grp)].effect_pct, rel=1e-9, abs=1e-9)
    panel = forecast.effects_panel_entering(spark, sf001).collect()
    assert len(panel) == 9 and panel[-1].significant == "Point estimate"
    weekly = forecast.weekly_actual_vs_forecast(spark, sf001).toPandas()
    fc = weekly[weekly.series == "Forecast without toll"]
    assert fc.week_ending.min() >= dt.date(2025, 1, 5)


def test_features_match_sql(spark, sf001):
    assert_same(forecast.forecast_features(spark, sf001), run_sql(sf001, forecast.FORECAST_FEATURES_SQL),
                key=["trip_date", "grp"], rtol=1e-12, atol=1e-12)


def test_calendar_matches_rule_sql(spark, sf001):
    got = {r.holiday for r in holiday_calendar(spark, 2023, 2026).collect()}
    want = set(run_sql(sf001, forecast.HOLIDAYS_SQL).holiday.dt.date)
    assert got == want
