"""The study's models with their real settings, on generated days and hours where the truth is known."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.config import FORECAST_TRAIN_END, PLACEBO_TEST_END, PLACEBO_TRAIN_END, TREATED_GROUPS
from cordon.functions.holidays import holiday_calendar
from cordon.operators.forecast import forecast_features_of, placebo_scores
from cordon.plans import demand, forecast


def _days(spark):
    """Daily trips of 100 and more that follow the weekday, the season and the control, with 3% noise."""
    random, rows = np.random.default_rng(5), []
    for i in range(731 + 59):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        control = 400 * (1 + 0.2 * np.sin(i / 58)) * (1.3 if day.weekday() >= 5 else 1)
        for k, grp in enumerate(TREATED_GROUPS):
            trips = (0.5 + 0.3 * k) * control * (0.8 if day.weekday() == 0 else 1) * random.normal(1, 0.03)
            rows.append((day, grp, int(trips), int(control)))
    daily = spark.createDataFrame(rows, "trip_date date, grp string, trips long, control_trips long")
    return forecast_features_of(daily, holiday_calendar(spark, 2023, 2026)).cache()


def _zone_hours(spark):
    """Hourly demand with a peak that each zone has at its own time."""
    random, rows = np.random.default_rng(6), []
    for zone in range(1, 21):
        for i in range(0, 330, 3):
            day = dt.date(2025, 2, 1) + dt.timedelta(days=i)
            for hour in range(0, 24, 8):
                y = np.cos((hour - zone % 3 * 8) / 24 * 2 * np.pi) + 0.3 * (day.weekday() >= 5) + random.normal(0, 0.2)
                rows.append((zone, day, hour, float(y), hour, day.weekday(), int(day.weekday() >= 5), day.month, 0, zone % 2, 0,
                             zone % 8, zone % 3, 2.0 + zone / 10, "test" if random.random() < 0.2 else "train"))
    whole = ", ".join(f"{f} int" for f in demand.FEATURES[:-1])
    return spark.createDataFrame(rows, f"LocationID int, trip_date date, hour int, y double, {whole}, avg_trip_miles double, split string")


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    days, hours = _days(spark), _zone_hours(spark)
    models = str(tmp_path_factory.mktemp("models"))
    with ThreadPoolExecutor(2) as pool:  # side by side, as most of a fit is waiting
        timing = pool.submit(demand.demand_model_of, hours, models)
        return forecast.both_scored(SimpleNamespace(spark=spark), days), timing.result()[0]


def test_forecast_fits_the_days_before_the_toll(fitted):
    train = fitted[0][0].filter(F.col("trip_date") < F.lit(FORECAST_TRAIN_END))
    error = train.agg(F.avg(F.abs(F.col("trips") - F.col("pred")) / F.col("trips"))).first()[0]
    assert error < 0.15


def test_placebo_finds_no_effect_where_there_is_none(fitted):
    scores = placebo_scores(fitted[0][1], PLACEBO_TRAIN_END, PLACEBO_TEST_END).collect()
    assert len(scores) == 3
    for row in scores:
        assert abs(row.placebo_effect_pct) < 10 and row.MAPE_daily_pct < 20


def test_demand_model_beats_the_mean(fitted):
    scores = demand.r2_of(fitted[1]).first()
    assert scores.test_rows >= 1000 and scores.r2 > 0.5
