"""Reports, extracts, zone exploration and trend indices against SQL of the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cordon.operators.series import rolling_mean
from cordon.plans import evidence, explore, ingest, reports, riders, trends
from tests.oracle import assert_same, run_sql

CASES = [
    ("daily_group_kpis", reports.daily_group_kpis, reports.DAILY_GROUP_KPIS_SQL, ["trip_date", "company", "trip_group"]),
    ("year_over_year", reports.year_over_year, reports.YEAR_OVER_YEAR_SQL, ["company", "trip_group"]),
    ("monthly_toll_revenue", reports.monthly_toll_revenue, reports.MONTHLY_TOLL_REVENUE_SQL, ["month", "company"]),
    ("weekly_trips_by_group", reports.weekly_trips_by_group, reports.WEEKLY_TRIPS_BY_GROUP_SQL, ["week", "trip_group"]),
    ("hourly_demand_profile", reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL, ["hour", "area", "day_type"]),
    ("tolled_share_by_group", reports.tolled_share_by_group, reports.TOLLED_SHARE_BY_GROUP_SQL,
     ["month", "company", "trip_group"]),
    ("uptown_control_zones", explore.uptown_control_zones, explore.UPTOWN_CONTROL_ZONES_SQL, ["LocationID"]),
    ("zone_toll_share", explore.zone_toll_share, explore.ZONE_TOLL_SHARE_SQL, ["zone_id"]),
    ("most_tolled_zones", explore.most_tolled_zones, explore.MOST_TOLLED_ZONES_SQL, ["rank"]),
    ("quarantine_invalid_trips", ingest.quarantine_invalid_trips, ingest.QUARANTINE_INVALID_TRIPS_SQL, None),
    ("zone_pair_flows", riders.zone_pair_flows, riders.ZONE_PAIR_FLOWS_SQL, ["trip_date", "company", "pu_zone", "do_zone"]),
    ("wait_time_spread", riders.wait_time_spread, riders.WAIT_TIME_SPREAD_SQL, ["month", "company", "trip_group"]),
    ("company_share_shift", riders.company_share_shift, riders.COMPANY_SHARE_SHIFT_SQL, ["month", "company", "trip_group"]),
    ("toll_burden_per_trip", riders.toll_burden_per_trip, riders.TOLL_BURDEN_PER_TRIP_SQL, ["company", "trip_group"]),
    ("spillover_by_distance", riders.spillover_by_distance, riders.SPILLOVER_BY_DISTANCE_SQL, ["LocationID"]),
    ("driver_arrival_wait", riders.driver_arrival_wait, riders.DRIVER_ARRIVAL_WAIT_SQL, ["month", "company", "trip_group"]),
    ("same_route_changes", evidence.same_route_changes, evidence.SAME_ROUTE_CHANGES_SQL, ["trip_group"]),
    ("toll_start_placebos", evidence.toll_start_placebos, evidence.TOLL_START_PLACEBOS_SQL, ["start", "trip_group"]),
    ("infer_zone_roles", explore.infer_zone_roles, explore.INFER_ZONE_ROLES_SQL, ["zone_id"]),
    ("parallel_trends", trends.parallel_trends, trends.PARALLEL_TRENDS_SQL, ["week", "trip_group"]),
    ("control_comparison", trends.control_comparison, trends.CONTROL_COMPARISON_SQL, ["week", "control"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), run_sql(sf001, sql), key=key, rtol=1e-9, atol=1e-9)


def test_zone_roles_with_low_minimum(spark, sf001):
    roles = explore.infer_zone_roles(spark, sf001, min_trips=0).collect()
    assert roles, "the toll month should show charged zones"
    assert {r.role for r in roles} <= {"inside", "borderline"}
    assert all(r.pct_tolled > 0.05 for r in roles)


def test_rolling_mean_needs_four_points(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 4, 8, 16, 32])], "t int, v double")
    got = [r.smoothed for r in rolling_mean(df.withColumn("g", F.lit(1)), ["g"], "t", "v").orderBy("t").collect()]
    assert got == [None, None, 3.75, 7.5, 15.0, None]


def test_hourly_shares_sum_to_100(spark, sf001):
    out = reports.hourly_demand_profile(spark, sf001).groupBy("area", "day_type").agg(F.sum("share_of_day_pct").alias("s"))
    assert all(abs(r.s - 100.0) < 1e-9 for r in out.collect())
