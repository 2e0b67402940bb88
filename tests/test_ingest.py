"""Ingest jobs against SQL statements of the same result, plus hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cordon.operators import trips as T
from cordon.operators.summary import hourly_summary, summarize
from cordon.plans import ingest
from cordon.sources import schemas
from cordon.sources.tables import conform_schema
from tests.oracle import assert_same, run_sql

CASES = [
    ("clean_for_hire_trips", ingest.clean_for_hire_trips, ingest.CLEAN_FOR_HIRE_TRIPS_SQL, None),
    ("clean_taxi_trips", ingest.clean_taxi_trips, ingest.CLEAN_TAXI_TRIPS_SQL, None),
    ("classify_trip_groups", ingest.classify_trip_groups, ingest.CLASSIFY_TRIP_GROUPS_SQL, ["pu_zone", "do_zone"]),
    ("build_hourly_summary", ingest.build_hourly_summary, ingest.BUILD_HOURLY_SUMMARY_SQL, None),
    ("build_summary_month", ingest.build_summary_month, ingest.BUILD_SUMMARY_MONTH_SQL, None),
    ("trip_validity_report", ingest.trip_validity_report, ingest.TRIP_VALIDITY_REPORT_SQL, ["source", "file_month"]),
    ("raw_file_totals", ingest.raw_file_totals, ingest.RAW_FILE_TOTALS_SQL, ["source", "file_month"]),
    ("month_coverage", ingest.month_coverage, ingest.MONTH_COVERAGE_SQL, ["month"]),
    ("summary_check", ingest.summary_check, ingest.SUMMARY_CHECK_SQL, ["company", "trip_group"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), run_sql(sf001, sql), key=key, rtol=1e-9, atol=1e-6)


def _for_hire_row(**kw):
    base = dict(
        hvfhs_license_num="HV0003", dispatching_base_num="B1", originating_base_num=None,
        request_datetime=dt.datetime(2025, 3, 3, 8, 0, 0), on_scene_datetime=None,
        pickup_datetime=dt.datetime(2025, 3, 3, 8, 5, 0), dropoff_datetime=dt.datetime(2025, 3, 3, 8, 25, 0),
        PULocationID=161, DOLocationID=230, trip_miles=3.0, trip_time=1200, base_passenger_fare=20.0,
        tolls=0.0, bcf=0.5, sales_tax=1.0, congestion_surcharge=2.75, airport_fee=None, tips=1.0,
        driver_pay=15.0, shared_request_flag="N", shared_match_flag="N", access_a_ride_flag="N",
        wav_request_flag="N", wav_match_flag="N", cbd_congestion_fee=1.5, file_month="2025-03",
    )
    base.update(kw)
    return base


def _for_hire(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in schemas.FOR_HIRE_RAW.fieldNames()) for r in rows], schemas.FOR_HIRE_RAW)


def test_validity_edges(spark):
    rows = [
        _for_hire_row(),
        _for_hire_row(trip_miles=0.0),
        _for_hire_row(trip_miles=100.0),
        _for_hire_row(trip_time=0),
        _for_hire_row(trip_time=14400),
        _for_hire_row(trip_miles=20.0, trip_time=900),  # exactly 80 mph
        _for_hire_row(base_passenger_fare=0.0),
        _for_hire_row(PULocationID=264),
        _for_hire_row(DOLocationID=265),
        _for_hire_row(pickup_datetime=dt.datetime(2025, 4, 1, 0, 0, 0)),
        _for_hire_row(pickup_datetime=dt.datetime(2025, 2, 28, 23, 0, 0)),
        _for_hire_row(trip_miles=None),
    ]
    out = T.clean_for_hire(_for_hire(spark, rows)).collect()
    assert len(out) == 1


def test_waits_and_costs(spark):
    pu = dt.datetime(2025, 3, 3, 8, 5, 0)
    rows = [
        _for_hire_row(request_datetime=pu + dt.timedelta(seconds=1)),
        _for_hire_row(request_datetime=pu),
        _for_hire_row(request_datetime=pu - dt.timedelta(seconds=3599)),
        _for_hire_row(request_datetime=pu - dt.timedelta(seconds=3600)),
        _for_hire_row(tolls=None),
    ]
    trips = T.clean_for_hire(_for_hire(spark, rows))
    waits = sorted((r.wait_seconds for r in trips.collect()), key=lambda v: (v is None, v))
    assert waits[:3] == [0, 300, 3599] and waits[3:] == [None, None]
    costs = [r.rider_cost for r in trips.collect()]
    assert costs.count(None) == 1
    assert pytest.approx(20 + 0 + 0.5 + 1 + 2.75 + 0 + 1.5) in [c for c in costs if c is not None]
    summary = hourly_summary(T.classify_trips(T.tag_source(trips, "fhvhv"))).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s.trips == 5 and s.wait_trips == 3 and s.sum_wait_seconds == 3899 and s.tolled_trips == 5


def test_no_valid_wait_gives_null_sum(spark):
    pu = dt.datetime(2025, 3, 3, 8, 5, 0)
    trips = T.clean_for_hire(_for_hire(spark, [_for_hire_row(request_datetime=pu + dt.timedelta(seconds=5))]))
    s = hourly_summary(T.classify_trips(T.tag_source(trips, "fhvhv"))).collect()[0]
    assert s.sum_wait_seconds is None and s.wait_trips == 0


def test_taxi_has_null_pay_and_wait(spark, sf0001):
    from cordon.sources.tables import read_taxi

    s = summarize(None, read_taxi(spark, sf0001))
    agg = s.agg(F.count_if(F.col("sum_driver_pay").isNotNull()), F.count_if(F.col("wait_trips").isNotNull()),
                F.count_if(F.col("sum_wait_seconds").isNotNull())).collect()[0]
    assert tuple(agg) == (0, 0, 0)


def test_trip_groups_and_swap_law(spark):
    zones = [(161, 230), (161, 43), (43, 161), (140, 7), (7, 161), (161, 7), (7, 8)]
    df = spark.createDataFrame(zones, "pu_zone int, do_zone int")
    got = {(r.pu_zone, r.do_zone): r.trip_group for r in T.classify_trips(df).collect()}
    assert got == {(161, 230): "inside", (161, 43): "boundary", (43, 161): "boundary", (140, 7): "boundary",
                   (7, 161): "entering", (161, 7): "exiting", (7, 8): "outside"}
    swap = {"entering": "exiting", "exiting": "entering"}
    for (p, d), g in got.items():
        assert got[(d, p)] == swap.get(g, g) if (d, p) in got else True


def test_absent_or_upper_case_toll_column(spark):
    rows = [_for_hire_row(cbd_congestion_fee=None)]
    df = _for_hire(spark, rows)
    absent = df.drop("cbd_congestion_fee")
    upper = absent.withColumn("CBD_CONGESTION_FEE", F.lit(2.0))
    for frame, fee in ((df, 0.0), (absent, 0.0), (upper, 2.0)):
        out = conform_schema(frame, schemas.FOR_HIRE_RAW, schemas.OPTIONAL_DEFAULTS).collect()[0]
        assert out.cbd_congestion_fee == fee


def test_summary_rerun_is_a_noop(spark, sf0001):
    from cordon.plans.context import Study

    s = Study(spark, sf0001)
    s.build()
    before = s.store.read().count()
    assert s.build() == []
    assert s.store.read().count() == before


def test_summary_reaggregates_to_trips(spark, sf001):
    from cordon.plans.context import Study

    s = Study(spark, sf001)
    total = s.summary().agg(F.sum("trips")).collect()[0][0]
    valid = T.clean_for_hire(s.raw_for_hire()).count() + T.clean_taxi(s.raw_taxi()).count()
    assert total == valid
    report = ingest.trip_validity_report(spark, sf001).agg(F.sum("valid_rows")).collect()[0][0]
    assert report == valid


def test_resume_rebuilds_half_written_unit(spark, sf0001, scratch_dir):
    import os

    from cordon.plans.context import Study

    s = Study(spark, sf0001, store_path=os.path.join(scratch_dir, "store"))
    months = sorted(r.file_month for r in s.raw_for_hire().select("file_month").distinct().collect())
    s.build(months=months[:5])
    committed = {(r.source, r.month) for r in s.store.committed_units().collect()}
    # rows of an unfinished unit, written but never logged (counts made wrong on purpose)
    cut = months[5]
    part = summarize(s.raw_for_hire(cut), None).withColumn("trips", F.col("trips") * 3)
    s.store.write_rows(part, "cut off")
    assert ("fhvhv", cut) not in committed
    written = s.build()
    assert ("fhvhv", cut) in written and not committed & set(written)
    assert_same(s.store.read(), run_sql(sf0001, ingest.SUMMARY_SQL), atol=1e-6)
    assert s.build() == []
