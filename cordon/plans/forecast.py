"""The forecast study: what treated-group Uber trips would have been without the toll.

A boosted-tree model learns daily trips of each treated group from calendar,
holiday and control-zone features on days before the toll; its forecast after the
toll is the no-toll counterfactual. A placebo model trained on an earlier cut-off
and scored on months without a toll checks the method. A transparent ratio
baseline (control trips times a per-group, per-weekday ratio) checks the scoring
arithmetic exactly.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.config import FORECAST_TRAIN_END, PLACEBO_TEST_END, PLACEBO_TRAIN_END, POLICY_DATE, TREATED_GROUPS
from cordon.functions.holidays import holiday_calendar
from cordon.operators.forecast import (
    FORECAST_PARAMS,
    effect_by_year,
    fit_or_load,
    forecast_features_of,
    placebo_scores,
    predict_trips,
    ratio_forecast,
    weekly_actual_vs_forecast_of,
)
from cordon.operators.reshape import recode
from cordon.operators.zones import flag_zones
from cordon.plans.causal import did_kpis_of, uptown_panel
from cordon.plans.context import Study
from cordon.plans.explore import uptown_control_zones_of
from cordon.plans.sql import UPTOWN_CONTROL_ZONES_SQL, with_summary
from cordon.sources.sinks import write_csv
from cordon.sources.storage import output_path


def daily_groups_and_control(summary: DataFrame, lookup: DataFrame, zones, company: str = "Uber") -> DataFrame:
    """Daily trips per treated group with the same day's uptown-control trips (NULL when none)."""
    rows = summary.filter(F.col("company") == company)
    rows = flag_zones(rows, "pu_zone", uptown_control_zones_of(lookup, zones), "is_uptown")
    g = F.col("trip_group")
    daily = rows.groupBy("trip_date").agg(
        *[F.sum(F.when(g == grp, F.col("trips"))).alias(grp) for grp in TREATED_GROUPS],
        F.sum(F.when((g == "outside") & F.col("is_uptown"), F.col("trips"))).alias("control_trips"),
    )
    long = daily.select(
        "trip_date", "control_trips",
        F.explode(F.array(*[F.struct(F.lit(grp).alias("grp"), F.col(grp).alias("trips")) for grp in TREATED_GROUPS])).alias("s"),
    ).select("trip_date", "s.grp", "s.trips", "control_trips")
    return long.filter(F.col("trips").isNotNull())


def features(s: Study) -> DataFrame:
    daily = daily_groups_and_control(s.summary(), s.zone_lookup(), s.zones)
    return forecast_features_of(daily, holiday_calendar(s.spark, 2023, 2026))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date and treated group with calendar, holiday and control features."""
    return features(Study(spark, data_dir))


def fit_both(s: Study, feats: DataFrame):
    """The forecast model and the placebo model, one per cut-off date.

    Whichever is asked for first, both are fitted in one step: a fit is one task, so two fits side
    by side take hardly longer than one. Studies over the same training days share the saved models.
    """
    path = output_path(s.spark, "models", "daily_trips")
    def model(train_end: dt.date):
        return fit_or_load(feats.filter(F.col("trip_date") < F.lit(train_end)), path, FORECAST_PARAMS)

    with ThreadPoolExecutor(max_workers=2) as pool:
        return list(pool.map(model, (FORECAST_TRAIN_END, PLACEBO_TRAIN_END)))


def both_scored(s: Study, feats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Predictions of the forecast model and of the placebo model."""
    feats = features(s).cache() if feats is None else feats
    main, placebo = fit_both(s, feats)
    return predict_trips(main, feats), predict_trips(placebo, feats)


def counterfactual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and the no-toll forecast per date and treated group (model trained before 2025)."""
    return both_scored(Study(spark, data_dir))[0].select("trip_date", "grp", "trips", "pred")


def placebo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model trained before July 2024, scored on July-December 2024 (no toll yet)."""
    s = Study(spark, data_dir)
    out = placebo_scores(both_scored(s)[1], PLACEBO_TRAIN_END, PLACEBO_TEST_END)
    write_csv(out, s.output("placebo_metrics.csv"), order_by=["grp"])
    return out


def placebo_metrics_ratio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placebo metrics of the ratio baseline."""
    feats = features(Study(spark, data_dir))
    return placebo_scores(ratio_forecast(feats, PLACEBO_TRAIN_END), PLACEBO_TRAIN_END, PLACEBO_TEST_END)


def counterfactual_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against forecast no-toll trips per year and treated group from the policy date."""
    s = Study(spark, data_dir)
    out = effect_by_year(both_scored(s)[0], POLICY_DATE)
    write_csv(out, s.output("counterfactual_effect.csv"), order_by=["year", "grp"])
    return out


def counterfactual_effect_ratio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect table of the ratio baseline trained before 2025."""
    feats = features(Study(spark, data_dir))
    return effect_by_year(ratio_forecast(feats, FORECAST_TRAIN_END), POLICY_DATE)


def placebo_adjusted_of(effects: DataFrame, placebo: DataFrame, year: int = 2025) -> DataFrame:
    """The year's forecast effect minus the placebo effect, per group, in percentage points."""
    e = effects.filter(F.col("year") == year).select("grp", "effect_pct")
    p = placebo.select("grp", "placebo_effect_pct")
    return e.join(p, "grp").withColumn("adjusted_pct", F.col("effect_pct") - F.col("placebo_effect_pct"))


def placebo_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    main, placebo = both_scored(s)
    return placebo_adjusted_of(effect_by_year(main, POLICY_DATE),
                               placebo_scores(placebo, PLACEBO_TRAIN_END, PLACEBO_TEST_END))


def weekly_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard extract: weekly actual treated trips and the no-toll forecast after the toll."""
    s = Study(spark, data_dir)
    out = weekly_actual_vs_forecast_of(both_scored(s)[0], POLICY_DATE)
    write_csv(out, s.output("weekly_actual_vs_forecast.csv"), order_by=["week_ending", "series"])
    return out


OUTCOME_LABELS = {"trips": "Trips", "avg_cost": "Rider cost per trip", "mph": "Traffic speed", "pay_hr": "Driver pay per hour"}
METHOD_LABELS = {"plain": "Difference-in-differences", "with trends": "DiD + pre-existing trend"}
PANEL_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("effect_pct", T.DoubleType()), T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("significant", T.StringType()),
])


def effects_panel_of(did_kpis: DataFrame, adjusted: DataFrame, group: str = "entering") -> DataFrame:
    """DiD rows of one group with significance labels, plus the placebo-adjusted forecast row."""
    did = did_kpis.filter(F.col("group") == group).select(
        recode("outcome", OUTCOME_LABELS).alias("outcome"), recode("spec", METHOD_LABELS).alias("method"),
        "effect_pct", "ci_low", "ci_high", "p_value",
        F.when(F.col("p_value") < 0.05, F.lit("Significant (p < 0.05)")).otherwise(F.lit("Not significant")).alias("significant"),
    )
    ml = adjusted.filter(F.col("grp") == group).select(
        F.lit("Trips").alias("outcome"), F.lit("ML forecast (placebo-adjusted)").alias("method"),
        F.col("adjusted_pct").alias("effect_pct"), F.lit(None).cast("double").alias("ci_low"),
        F.lit(None).cast("double").alias("ci_high"), F.lit(None).cast("double").alias("p_value"),
        F.lit("Point estimate").alias("significant"),
    )
    return did.unionByName(ml)


def effects_panel_entering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence panel for trips entering the zone."""
    s = Study(spark, data_dir)
    did = did_kpis_of(uptown_panel(s.summary(), s.zone_lookup(), s.zones))
    main, placebo = both_scored(s)
    adjusted = placebo_adjusted_of(effect_by_year(main, POLICY_DATE), placebo_scores(placebo, PLACEBO_TRAIN_END, PLACEBO_TEST_END))
    out = effects_panel_of(did, adjusted)
    write_csv(out, s.output("effects_entering_trips.csv"))
    return out


def forecast_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features once, both models once; writes placebo metrics and the effect table, returns the effects."""
    s = Study(spark, data_dir)
    main, placebo = both_scored(s)
    write_csv(placebo_scores(placebo, PLACEBO_TRAIN_END, PLACEBO_TEST_END), s.output("placebo_metrics.csv"), order_by=["grp"])
    effects = effect_by_year(main, POLICY_DATE)
    write_csv(effects, s.output("counterfactual_effect.csv"), order_by=["year", "grp"])
    return effects


_DAILY_SQL = with_summary(f"""
, up AS ({UPTOWN_CONTROL_ZONES_SQL}),
d AS (
  SELECT trip_date,
         SUM(trips) FILTER (WHERE trip_group = 'inside') AS inside,
         SUM(trips) FILTER (WHERE trip_group = 'entering') AS entering,
         SUM(trips) FILTER (WHERE trip_group = 'exiting') AS exiting,
         SUM(trips) FILTER (WHERE trip_group = 'outside' AND pu_zone IN (SELECT LocationID FROM up)) AS control_trips
  FROM summary WHERE company = 'Uber' GROUP BY 1
), daily AS (
  SELECT trip_date, 'inside' AS grp, inside AS trips, control_trips FROM d WHERE inside IS NOT NULL
  UNION ALL SELECT trip_date, 'entering', entering, control_trips FROM d WHERE entering IS NOT NULL
  UNION ALL SELECT trip_date, 'exiting', exiting, control_trips FROM d WHERE exiting IS NOT NULL
)""")


def _ratio_sql(train_end: dt.date) -> str:
    return f"""{_DAILY_SQL},
f AS (SELECT *, isodow(trip_date) - 1 AS dow FROM daily),
r AS (SELECT grp, dow, SUM(trips) / SUM(control_trips) AS r FROM f WHERE trip_date < DATE '{train_end}' GROUP BY 1, 2),
scored AS (SELECT f.*, f.control_trips * r.r AS pred FROM f LEFT JOIN r USING (grp, dow))"""


PLACEBO_METRICS_RATIO_FORECAST_SQL = _ratio_sql(PLACEBO_TRAIN_END) + f"""
SELECT grp, CAST(SUM(trips) AS DOUBLE) AS actual, SUM(pred) AS predicted,
       100 * (SUM(trips) / SUM(pred) - 1) AS placebo_effect_pct,
       100 * AVG(abs(trips - pred) / trips) AS MAPE_daily_pct
FROM scored WHERE trip_date BETWEEN DATE '{PLACEBO_TRAIN_END}' AND DATE '{PLACEBO_TEST_END}'
GROUP BY 1
"""

COUNTERFACTUAL_EFFECT_RATIO_FORECAST_SQL = _ratio_sql(FORECAST_TRAIN_END) + f"""
SELECT CAST(year(trip_date) AS INTEGER) AS year, grp, SUM(trips) / 1e6 AS actual_M, SUM(pred) / 1e6 AS no_toll_M,
       100 * (SUM(trips) / SUM(pred) - 1) AS effect_pct,
       (SUM(pred) - SUM(trips)) / COUNT(DISTINCT date_trunc('month', trip_date)) / 1e3 AS trips_lost_K_per_month
FROM scored WHERE trip_date >= DATE '{POLICY_DATE}'
GROUP BY 1, 2
"""


HOLIDAYS_SQL = """
SELECT CASE isodow(d) WHEN 6 THEN d - 1 WHEN 7 THEN d + 1 ELSE d END AS holiday
FROM (SELECT make_date(y, m, dd) AS d FROM range(2023, 2027) t(y),
      (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) f(m, dd))
UNION ALL
SELECT CAST(first + INTERVAL (((7 + wd - isodow(first)) % 7) + 7 * (n - 1)) DAY AS DATE)
FROM (SELECT make_date(y, m, 1) AS first, wd, n FROM range(2023, 2027) t(y),
      (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) f(m, wd, n))
UNION ALL
SELECT CAST(last_day(make_date(y, 5, 1)) - INTERVAL ((isodow(last_day(make_date(y, 5, 1))) - 1) % 7) DAY AS DATE)
FROM range(2023, 2027) t(y)
"""

FORECAST_FEATURES_SQL = f"""{_DAILY_SQL},
h AS ({HOLIDAYS_SQL})
SELECT trip_date, grp, CAST(trips AS BIGINT) AS trips, CAST(control_trips AS BIGINT) AS control_trips,
       CASE grp WHEN 'inside' THEN 0 WHEN 'entering' THEN 1 ELSE 2 END AS grp_code,
       CAST(isodow(trip_date) - 1 AS INTEGER) AS dow, CAST(month(trip_date) AS INTEGER) AS month,
       CAST(dayofyear(trip_date) AS INTEGER) AS doy, CAST(weekofyear(trip_date) AS INTEGER) AS week,
       CASE WHEN trip_date IN (SELECT holiday FROM h) THEN 1 ELSE 0 END AS is_holiday,
       CASE WHEN EXISTS (SELECT 1 FROM h WHERE abs(date_diff('day', h.holiday, trip_date)) <= 2) THEN 1 ELSE 0 END AS near_holiday,
       CASE WHEN (month(trip_date) = 12 AND day(trip_date) >= 20) OR (month(trip_date) = 1 AND day(trip_date) <= 3)
            THEN 1 ELSE 0 END AS holiday_season,
       CAST(date_diff('day', DATE '2023-01-01', trip_date) AS INTEGER) AS t,
       ln(control_trips) AS log_control, ln(trips) AS y
FROM daily
"""
