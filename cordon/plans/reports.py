"""Summary reports and dashboard extracts.

Daily KPIs, year-over-year changes, monthly toll revenue, weekly trips by group and
the hourly demand profile. All of them re-aggregate the stored summary, reading
only the months they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon import config
from cordon.config import YOY_WINDOWS, BeforeAfter, ZoneSets
from cordon.operators.kpis import kpis, label_periods, pair_periods, pct_change, summary_between
from cordon.operators.reshape import recode
from cordon.operators.series import share_of_group
from cordon.plans.context import Study
from cordon.plans.sql import TREATED, with_summary
from cordon.sources.sinks import write_csv

KPI_NAMES = ("avg_cost", "mph", "pay_hr", "wait_min")


def daily_group_kpis_of(summary: DataFrame) -> DataFrame:
    """Daily trips and ratio-of-sums KPIs per company and trip group."""
    return kpis(summary, ["trip_date", "company", "trip_group"], KPI_NAMES)


def daily_group_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_group_kpis_of(Study(spark, data_dir).summary())


_KPI_SQL = """CAST(SUM(trips) AS BIGINT) AS trips,
       SUM(sum_rider_cost) / NULLIF(SUM(trips), 0) AS avg_cost,
       SUM(sum_miles) / NULLIF(SUM(sum_trip_seconds) / 3600.0::DOUBLE, 0) AS mph,
       SUM(sum_driver_pay) / NULLIF(SUM(sum_trip_seconds) / 3600.0::DOUBLE, 0) AS pay_hr,
       SUM(sum_wait_seconds) / NULLIF(SUM(wait_trips), 0) / 60.0::DOUBLE AS wait_min"""

DAILY_GROUP_KPIS_SQL = with_summary(f"""
SELECT trip_date, company, trip_group, {_KPI_SQL}
FROM summary GROUP BY 1, 2, 3
""")


def year_over_year_of(summary: DataFrame, windows: BeforeAfter = YOY_WINDOWS,
                      companies=("Uber", "Lyft", "Yellow")) -> DataFrame:
    """Percent change of trips, cost, speed and pay, and the wait change, after against before."""
    b, a = windows.before, windows.after
    rows = summary_between(summary, b.start, a.end).filter(F.col("company").isin(list(companies)))
    periods = label_periods(rows, [b, a])
    per = kpis(periods, ["company", "trip_group", "period"], KPI_NAMES)
    wide = pair_periods(per, ["company", "trip_group"], ["trips", *KPI_NAMES], before=b.name, after=a.name)

    def chg(v):
        return pct_change(F.col(f"{v}_{a.name}"), F.col(f"{v}_{b.name}"))

    return wide.select(
        "company", "trip_group",
        chg("trips").alias("trips_pct"),
        chg("avg_cost").alias("cost_pct"),
        chg("mph").alias("speed_pct"),
        chg("pay_hr").alias("pay_hr_pct"),
        (F.col(f"wait_min_{a.name}") - F.col(f"wait_min_{b.name}")).alias("wait_change_min"),
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year_of(Study(spark, data_dir).summary())


YEAR_OVER_YEAR_SQL = with_summary(f"""
, per AS (
  SELECT company, trip_group,
         CASE WHEN trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-07-31' THEN 'before' ELSE 'after' END AS period,
         {_KPI_SQL}
  FROM summary
  WHERE company IN ('Uber', 'Lyft', 'Yellow')
    AND (trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-07-31' OR trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-07-31')
  GROUP BY 1, 2, 3
)
SELECT a.company, a.trip_group,
       100 * (a.trips / NULLIF(b.trips, 0) - 1) AS trips_pct,
       100 * (a.avg_cost / NULLIF(b.avg_cost, 0) - 1) AS cost_pct,
       100 * (a.mph / NULLIF(b.mph, 0) - 1) AS speed_pct,
       100 * (a.pay_hr / NULLIF(b.pay_hr, 0) - 1) AS pay_hr_pct,
       a.wait_min - b.wait_min AS wait_change_min
FROM per a JOIN per b ON a.company = b.company AND a.trip_group = b.trip_group
WHERE a.period = 'after' AND b.period = 'before'
""")


def monthly_toll_revenue_of(summary: DataFrame, companies=("Uber", "Lyft", "Yellow")) -> DataFrame:
    """Trips, toll revenue and tolled trips per calendar month and company."""
    return (
        summary.filter(F.col("company").isin(list(companies)))
        .groupBy(F.trunc("trip_date", "MM").alias("month"), "company")
        .agg(F.sum("trips").alias("trips"), F.sum("sum_cbd_fee").alias("toll_revenue"), F.sum("tolled_trips").alias("tolled_trips"))
        .orderBy("month", "company")
    )


def monthly_toll_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = monthly_toll_revenue_of(s.summary())
    write_csv(out, s.output("monthly_toll_revenue.csv"))
    return out


MONTHLY_TOLL_REVENUE_SQL = with_summary("""
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, company,
       CAST(SUM(trips) AS BIGINT) AS trips, SUM(sum_cbd_fee) AS toll_revenue, CAST(SUM(tolled_trips) AS BIGINT) AS tolled_trips
FROM summary WHERE company IN ('Uber', 'Lyft', 'Yellow') GROUP BY 1, 2
""")

WEEKLY_START, WEEKLY_END = dt.date(2023, 1, 2), dt.date(2026, 7, 27)


def weekly_trips_by_group_of(summary: DataFrame, company: str = "Uber",
                             start: dt.date = WEEKLY_START, end: dt.date = WEEKLY_END) -> DataFrame:
    """Weekly trips of every trip group under its display name, weeks starting Monday."""
    rows = summary_between(summary, start, end - dt.timedelta(days=1)).filter(F.col("company") == company)
    return rows.groupBy(F.trunc("trip_date", "week").alias("week"), "trip_group").agg(F.sum("trips").alias("trips")).select(
        "week", recode("trip_group", config.GROUP_DISPLAY).alias("trip_group"), "trips"
    )


def weekly_trips_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = weekly_trips_by_group_of(s.summary())
    write_csv(out, s.output("weekly_trips_by_group.csv"), order_by=["week", "trip_group"])
    return out


WEEKLY_TRIPS_BY_GROUP_SQL = with_summary("""
SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week,
       CASE trip_group WHEN 'inside' THEN 'Inside the zone' WHEN 'entering' THEN 'Entering the zone'
            WHEN 'exiting' THEN 'Exiting the zone' WHEN 'outside' THEN 'Outside the zone'
            WHEN 'boundary' THEN 'Boundary (60th St)' END AS trip_group,
       CAST(SUM(trips) AS BIGINT) AS trips
FROM summary
WHERE company = 'Uber' AND trip_date >= DATE '2023-01-02' AND trip_date < DATE '2026-07-27'
GROUP BY 1, 2
""")

PROFILE_START, PROFILE_END = dt.date(2025, 2, 1), dt.date(2025, 12, 31)


def hourly_demand_profile_of(summary: DataFrame, zones: ZoneSets = config.DEFAULT_ZONES, company: str = "Uber",
                             start: dt.date = PROFILE_START, end: dt.date = PROFILE_END) -> DataFrame:
    """Each hour's share of the day's trips, toll zone against the rest, weekday against weekend."""
    rows = summary_between(summary, start, end).filter(F.col("company") == company)
    area = F.when(F.col("pu_zone").isin(list(zones.treated)), F.lit("Toll zone")).otherwise(F.lit("Rest of city"))
    day_type = F.when(F.weekday("trip_date") >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))
    hourly = rows.groupBy("hour", area.alias("area"), day_type.alias("day_type")).agg(F.sum("trips").alias("trips"))
    return share_of_group(hourly, ["area", "day_type"], "trips", "share_of_day_pct")


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = hourly_demand_profile_of(s.summary(), s.zones)
    write_csv(out, s.output("hourly_demand_profile.csv"), order_by=["area", "day_type", "hour"])
    return out


HOURLY_DEMAND_PROFILE_SQL = with_summary(f"""
, h AS (
  SELECT hour, CASE WHEN pu_zone IN ({TREATED}) THEN 'Toll zone' ELSE 'Rest of city' END AS area,
         CASE WHEN isodow(trip_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CAST(SUM(trips) AS BIGINT) AS trips
  FROM summary WHERE company = 'Uber' AND trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3
)
SELECT hour, area, day_type, trips, 100.0 * trips / SUM(trips) OVER (PARTITION BY area, day_type) AS share_of_day_pct FROM h
""")


def tolled_share_by_group_of(summary: DataFrame, start: dt.date = config.POLICY_DATE) -> DataFrame:
    """Per month, company and trip group from the toll's start: trips, tolled trips, their share and toll per trip.

    A check that the toll lands where it should: near all inside and entering trips,
    few outside ones.
    """
    rows = summary.filter(F.col("trip_date") >= F.lit(start))
    agg = rows.groupBy(F.trunc("trip_date", "MM").alias("month"), "company", "trip_group").agg(
        F.sum("trips").alias("trips"), F.sum("tolled_trips").alias("tolled_trips"), F.sum("sum_cbd_fee").alias("toll_revenue"),
    )
    return agg.select(
        "month", "company", "trip_group", "trips", "tolled_trips",
        (F.lit(100.0) * F.try_divide(F.col("tolled_trips"), F.col("trips"))).alias("tolled_pct"),
        F.try_divide(F.col("toll_revenue"), F.col("trips")).alias("toll_per_trip"),
    )


def tolled_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    out = tolled_share_by_group_of(s.summary())
    write_csv(out, s.output("tolled_share_by_group.csv"), order_by=["month", "company", "trip_group"])
    return out


TOLLED_SHARE_BY_GROUP_SQL = with_summary("""
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, company, trip_group,
       CAST(SUM(trips) AS BIGINT) AS trips, CAST(SUM(tolled_trips) AS BIGINT) AS tolled_trips,
       100.0 * SUM(tolled_trips) / SUM(trips) AS tolled_pct, SUM(sum_cbd_fee) / SUM(trips) AS toll_per_trip
FROM summary WHERE trip_date >= DATE '2025-01-05'
GROUP BY 1, 2, 3
""")
