"""Causal estimates of the toll's effect on Uber trips and trip economics.

Difference-in-differences against all outside trips and against the uptown
Manhattan control, with and without group trends, and a monthly event study.
Each estimate is a fixed-effects regression on a daily panel built from the
stored summary (a few thousand rows at any data size).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.config import POLICY_DATE, TREATED_GROUPS, ZoneSets
from cordon.operators.causal import design, did_fits, effect_table, month_terms, weekday_terms
from cordon.operators.kpis import kpi_columns, measure_sums, summary_between
from cordon.operators.regression import effect_row, fe_ols
from cordon.operators.zones import flag_zones
from cordon.plans.context import Study
from cordon.plans.explore import uptown_control_zones_of
from cordon.plans.sql import UPTOWN_CONTROL_ZONES_SQL, with_summary
from cordon.sources.sinks import write_csv

DID_START, DID_END = dt.date(2024, 1, 1), dt.date(2025, 12, 31)
EVENT_START, EVENT_END = dt.date(2023, 1, 1), dt.date(2025, 12, 31)
EVENT_REFERENCE = dt.date(2024, 11, 1)
CONTROL = "control"


def broad_panel(summary: DataFrame, start: dt.date = DID_START, end: dt.date = DID_END, company: str = "Uber") -> DataFrame:
    """Daily trips of the three treated groups and of all outside trips (the control), with ``y = ln(trips)``."""
    rows = summary_between(summary, start, end).filter(
        (F.col("company") == company) & F.col("trip_group").isin([*TREATED_GROUPS, "outside"])
    )
    grp = F.when(F.col("trip_group") == "outside", F.lit(CONTROL)).otherwise(F.col("trip_group"))
    daily = rows.groupBy("trip_date", grp.alias("grp")).agg(F.sum("trips").alias("trips"))
    return daily.withColumn("y", F.log(F.col("trips")))


def uptown_panel(summary: DataFrame, lookup: DataFrame, zones: ZoneSets, start: dt.date = DID_START,
                 end: dt.date = DID_END, company: str = "Uber") -> DataFrame:
    """Daily treated groups and the uptown control (outside trips picked up uptown) with KPIs."""
    rows = summary_between(summary, start, end).filter(F.col("company") == company)
    rows = flag_zones(rows, "pu_zone", uptown_control_zones_of(lookup, zones), "is_uptown")
    g = F.col("trip_group")
    grp = F.when(g.isin(list(TREATED_GROUPS)), g).when((g == "outside") & F.col("is_uptown"), F.lit(CONTROL))
    agg = rows.withColumn("grp", grp).filter(F.col("grp").isNotNull()).groupBy("trip_date", "grp").agg(*measure_sums())
    return agg.select("trip_date", "grp", "trips", *kpi_columns(["avg_cost", "mph", "pay_hr", "base_fare"]))


def did_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Uber panel of the uptown-control DiD: trips and ratio-of-sums KPIs."""
    s = Study(spark, data_dir)
    return uptown_panel(s.summary(), s.zone_lookup(), s.zones)


DID_DAILY_PANEL_SQL = with_summary(f"""
, up AS ({UPTOWN_CONTROL_ZONES_SQL})
SELECT trip_date, grp, CAST(SUM(trips) AS BIGINT) AS trips,
       SUM(sum_rider_cost) / NULLIF(SUM(trips), 0) AS avg_cost,
       SUM(sum_miles) / NULLIF(SUM(sum_trip_seconds) / 3600.0::DOUBLE, 0) AS mph,
       SUM(sum_driver_pay) / NULLIF(SUM(sum_trip_seconds) / 3600.0::DOUBLE, 0) AS pay_hr,
       SUM(sum_base_fare) / NULLIF(SUM(trips), 0) AS base_fare
FROM (SELECT *, CASE WHEN trip_group IN ('inside', 'entering', 'exiting') THEN trip_group
                     WHEN trip_group = 'outside' AND pu_zone IN (SELECT LocationID FROM up) THEN 'control' END AS grp
      FROM summary WHERE company = 'Uber' AND trip_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
WHERE grp IS NOT NULL
GROUP BY 1, 2
""")


def did_trips_of(summary: DataFrame, policy_date: dt.date = POLICY_DATE) -> DataFrame:
    """DiD effect on daily trips of each treated group against all outside trips."""
    panel = broad_panel(summary)
    fits, _ = did_fits(panel, "y", trends=False, policy_date=policy_date)
    return effect_table(summary.sparkSession, fits[""])


def did_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = did_trips_of(s.summary())
    write_csv(out, s.output("did_trips.csv"))
    return out


ROBUSTNESS_SCHEMA = T.StructType([
    T.StructField("spec", T.StringType()),
    T.StructField("trip_group", T.StringType()),
    T.StructField("effect_pct", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def _spec_rows(fit, spec: str, prefix: tuple = ()) -> list[tuple]:
    rows = []
    for g in TREATED_GROUPS:
        e = effect_row(*fit.term(f"{g}_post"))
        rows.append((*prefix, spec, g, e["effect_pct"], e["ci_low_pct"], e["ci_high_pct"], e["p_value"]))
    return rows


def did_robustness_of(summary: DataFrame, policy_date: dt.date = POLICY_DATE) -> DataFrame:
    """Plain DiD and DiD with a linear trend per treated group, side by side."""
    panel = broad_panel(summary)
    plain, _ = did_fits(panel, "y", False, policy_date)
    trend, _ = did_fits(panel, "y", True, policy_date)
    rows = _spec_rows(plain[""], "plain DiD") + _spec_rows(trend[""], "with group trends")
    return summary.sparkSession.createDataFrame(rows, ROBUSTNESS_SCHEMA)


def did_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = did_robustness_of(s.summary())
    write_csv(out, s.output("did_robustness.csv"))
    return out


KPI_OUTCOMES = ("trips", "avg_cost", "mph", "pay_hr")
KPI_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("spec", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("effect_pct", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def _long_outcomes(panel: DataFrame, outcomes) -> DataFrame:
    """One row per (date, group, outcome) with ``y = ln(outcome)``; non-positive outcomes left out."""
    long = panel.select(
        "trip_date", "grp",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in outcomes])).alias("o"),
    ).select("trip_date", "grp", "o.outcome", "o.value")
    return long.filter(F.col("value") > 0).withColumn("y", F.log("value"))


def did_kpis_of(panel: DataFrame, outcomes=KPI_OUTCOMES, policy_date: dt.date = POLICY_DATE) -> DataFrame:
    """DiD on each outcome, plain and with group trends; all outcomes fitted in the same passes."""
    long = _long_outcomes(panel, outcomes)
    plain, _ = did_fits(long, "y", False, policy_date, model="outcome")
    trend, _ = did_fits(long, "y", True, policy_date, model="outcome")
    rows = []
    for o in outcomes:
        for spec, fits in (("plain", plain), ("with trends", trend)):
            if o in fits:
                rows += _spec_rows(fits[o], spec, (o,))
            else:
                rows += [(o, spec, g, None, None, None, None) for g in TREATED_GROUPS]
    return panel.sparkSession.createDataFrame(rows, KPI_SCHEMA)


def did_kpis_uptown(spark: SparkSession, data_dir: str) -> DataFrame:
    """DiD effects on trips, cost per trip, speed and pay per hour against the uptown control."""
    s = Study(spark, data_dir)
    out = did_kpis_of(uptown_panel(s.summary(), s.zone_lookup(), s.zones))
    write_csv(out, s.output("did_kpis_uptown.csv"))
    return out


def did_base_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """DiD effect on base fare per trip against the uptown control, plain and with group trends."""
    s = Study(spark, data_dir)
    kp = did_kpis_of(uptown_panel(s.summary(), s.zone_lookup(), s.zones), outcomes=("base_fare",))
    return kp.select("spec", F.col("group").alias("trip_group"), "effect_pct", "ci_low", "ci_high", "p_value")


EVENT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("effect_pct", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
])


def event_study_of(summary: DataFrame, start: dt.date = EVENT_START, end: dt.date = EVENT_END,
                   reference: dt.date = EVENT_REFERENCE) -> DataFrame:
    """Monthly effect of each month in the panel, pooled over the treated groups, relative to the reference month."""
    panel = broad_panel(summary, start, end)
    # At most one row for each month of the study period.
    found = panel.select(F.trunc("trip_date", "month").alias("month")).distinct().collect()
    months = sorted(r["month"] for r in found if r["month"] != reference)
    nuisance = weekday_terms()
    effects = month_terms(months, reference, CONTROL)
    fit = fe_ols(design(panel, {**nuisance, **effects}), "y", [*nuisance, *effects], "trip_date", "week")[""]
    rows = []
    for m in months:
        e = effect_row(*fit.term(f"m_{m:%Y_%m}"))
        rows.append((m, e["effect_pct"], e["ci_low_pct"], e["ci_high_pct"]))
    return summary.sparkSession.createDataFrame(rows, EVENT_SCHEMA)


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = event_study_of(s.summary())
    write_csv(out, s.output("event_study.csv"))
    return out
