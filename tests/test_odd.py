"""The SQL-checked jobs on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cordon.plans import causal, clusters, evidence, explore, ingest, reports, riders, trends
from tests.oracle import assert_same, run_sql

CASES = [
    ("build_hourly_summary", ingest.build_hourly_summary, ingest.BUILD_HOURLY_SUMMARY_SQL),
    ("trip_validity_report", ingest.trip_validity_report, ingest.TRIP_VALIDITY_REPORT_SQL),
    ("raw_file_totals", ingest.raw_file_totals, ingest.RAW_FILE_TOTALS_SQL),
    ("classify_trip_groups", ingest.classify_trip_groups, ingest.CLASSIFY_TRIP_GROUPS_SQL),
    ("year_over_year", reports.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    ("hourly_demand_profile", reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    ("tolled_share_by_group", reports.tolled_share_by_group, reports.TOLLED_SHARE_BY_GROUP_SQL),
    ("uptown_control_zones", explore.uptown_control_zones, explore.UPTOWN_CONTROL_ZONES_SQL),
    ("zone_toll_share", explore.zone_toll_share, explore.ZONE_TOLL_SHARE_SQL),
    ("control_comparison", trends.control_comparison, trends.CONTROL_COMPARISON_SQL),
    ("quarantine_invalid_trips", ingest.quarantine_invalid_trips, ingest.QUARANTINE_INVALID_TRIPS_SQL),
    ("zone_pair_flows", riders.zone_pair_flows, riders.ZONE_PAIR_FLOWS_SQL),
    ("wait_time_spread", riders.wait_time_spread, riders.WAIT_TIME_SPREAD_SQL),
    ("company_share_shift", riders.company_share_shift, riders.COMPANY_SHARE_SHIFT_SQL),
    ("toll_burden_per_trip", riders.toll_burden_per_trip, riders.TOLL_BURDEN_PER_TRIP_SQL),
    ("spillover_by_distance", riders.spillover_by_distance, riders.SPILLOVER_BY_DISTANCE_SQL),
    ("driver_arrival_wait", riders.driver_arrival_wait, riders.DRIVER_ARRIVAL_WAIT_SQL),
    ("same_route_changes", evidence.same_route_changes, evidence.SAME_ROUTE_CHANGES_SQL),
    ("toll_start_placebos", evidence.toll_start_placebos, evidence.TOLL_START_PLACEBOS_SQL),
    ("did_daily_panel", causal.did_daily_panel, causal.DID_DAILY_PANEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), run_sql(odd_dir, sql), rtol=1e-9, atol=1e-6)


def test_zone_changes_on_odd_rows(spark, odd_dir):
    got = clusters.zone_kpi_changes(spark, odd_dir, min_base_trips=5)
    assert_same(got, run_sql(odd_dir, clusters.zone_kpi_changes_sql(5)), rtol=1e-9, atol=1e-9)
