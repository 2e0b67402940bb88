"""Ingest jobs: clean raw trips, build and check the hourly summary.

Each ``(spark, data_dir)`` function is one job of the study and returns its result
as a DataFrame; the ``*_SQL`` constants state the same result in SQL over the raw
tables and serve as its check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.functions.dates import in_month
from cordon.operators.kpis import kpi_columns, measure_sums
from cordon.operators.summary import FOR_HIRE_SOURCE, TAXI_SOURCE
from cordon.operators.trips import (
    broken_rules,
    clean_for_hire,
    clean_taxi,
    normalize_for_hire,
    normalize_taxi,
    validity,
    zone_pair_groups,
)
from cordon.plans.context import Study
from cordon.plans.sql import (
    SUMMARY_SQL,
    TRIP_GROUP_SQL,
    VALID_FOR_HIRE_TRIPS_SQL,
    VALID_TAXI_TRIPS_SQL,
    with_summary,
)
from cordon.sources.monthly_build import BUILT, FAILED, UnitOutcome, UnreadableMonths
from cordon.sources.storage import cut_lineage

DEFAULT_MONTH = "2025-01"


def clean_for_hire_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid for-hire trips in the common trip layout."""
    return clean_for_hire(Study(spark, data_dir).raw_for_hire())


CLEAN_FOR_HIRE_TRIPS_SQL = VALID_FOR_HIRE_TRIPS_SQL


def clean_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid taxi trips in the common trip layout."""
    return clean_taxi(Study(spark, data_dir).raw_taxi())


CLEAN_TAXI_TRIPS_SQL = VALID_TAXI_TRIPS_SQL


def classify_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips of both sources per (pickup, dropoff) zone pair, with the pair's trip group."""
    s = Study(spark, data_dir)
    trips = clean_for_hire(s.raw_for_hire()).select("pu_zone", "do_zone").unionByName(
        clean_taxi(s.raw_taxi()).select("pu_zone", "do_zone")
    )
    return zone_pair_groups(trips, s.zones)


CLASSIFY_TRIP_GROUPS_SQL = f"""
SELECT pu_zone, do_zone, {TRIP_GROUP_SQL} AS trip_group, CAST(COUNT(*) AS BIGINT) AS trips
FROM (SELECT pu_zone, do_zone FROM ({VALID_FOR_HIRE_TRIPS_SQL})
      UNION ALL SELECT pu_zone, do_zone FROM ({VALID_TAXI_TRIPS_SQL}))
GROUP BY pu_zone, do_zone
"""


def build_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every raw month not yet in the store; return the stored summary."""
    return Study(spark, data_dir).summary()


BUILD_HOURLY_SUMMARY_SQL = SUMMARY_SQL


def build_summary_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rebuild one month of the summary, replacing only that month's partitions.

    Only raw rows of that monthly file are read; rows in it dated in another month
    are dropped, never added to that other month.
    """
    s = Study(spark, data_dir)
    s.build(months=[month], force=True)
    return s.store.read().filter(F.col("month") == F.lit(month))


BUILD_SUMMARY_MONTH_SQL = f"SELECT * FROM ({SUMMARY_SQL}) WHERE month = '{DEFAULT_MONTH}'"


def resume_summary(s: Study) -> DataFrame:
    """Finish an interrupted build of a study's store: rebuild unfinished units whole, keep finished ones."""
    s.build()
    return s.store.read()


def resume_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish an interrupted build: rebuild unfinished units whole, keep finished ones."""
    return resume_summary(Study(spark, data_dir))


RESUME_HOURLY_SUMMARY_SQL = SUMMARY_SQL


def _normalized_both(s: Study) -> DataFrame:
    fh = normalize_for_hire(s.raw_for_hire()).withColumn("source", F.lit(FOR_HIRE_SOURCE))
    tx = normalize_taxi(s.raw_taxi()).withColumn("source", F.lit(TAXI_SOURCE))
    return fh.unionByName(tx)


def trip_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and monthly file: raw rows, valid trips, rows dated outside the file's month."""
    s = Study(spark, data_dir)
    trips = _normalized_both(s)
    outside = ~F.coalesce(in_month("pickup_datetime", "file_month"), F.lit(False))
    return trips.groupBy("source", "file_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(validity(s.limits), F.lit(False))).alias("valid_rows"),
        F.count_if(outside).alias("outside_month_rows"),
    )


TRIP_VALIDITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT 'fhvhv' AS source, file_month, pickup_datetime AS p FROM fhvhv_trips
  UNION ALL SELECT 'yellow', file_month, tpep_pickup_datetime FROM yellow_trips
), valid AS (
  SELECT 'fhvhv' AS source, file_month, COUNT(*) AS n FROM ({VALID_FOR_HIRE_TRIPS_SQL}) GROUP BY 2
  UNION ALL SELECT 'yellow', file_month, COUNT(*) FROM ({VALID_TAXI_TRIPS_SQL}) GROUP BY 2
), r AS (
  SELECT source, file_month, COUNT(*) AS raw_rows,
         COUNT(*) FILTER (WHERE NOT COALESCE(p >= TRY_CAST(file_month || '-01' AS DATE)
                            AND p < TRY_CAST(file_month || '-01' AS DATE) + INTERVAL 1 MONTH, FALSE)) AS outside_month_rows
  FROM raw GROUP BY 1, 2
)
SELECT r.source, r.file_month, CAST(raw_rows AS BIGINT) AS raw_rows,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS valid_rows, CAST(outside_month_rows AS BIGINT) AS outside_month_rows
FROM r LEFT JOIN valid v ON r.source = v.source AND r.file_month = v.file_month
"""


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip that the summary leaves out, with all rules it breaks, as a table of its own."""
    s = Study(spark, data_dir)
    broken = _normalized_both(s).withColumn("broken", broken_rules(s.limits)).filter(F.col("broken") != "")
    path = s.output("quarantine", uuid.uuid4().hex)
    broken.select(
        "source", "file_month", "pickup_datetime", "pu_zone", "do_zone", "miles", "trip_seconds", "base_fare", "broken"
    ).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_TRIPS_SQL = """
WITH t AS (
  SELECT 'fhvhv' AS source, file_month, pickup_datetime, PULocationID AS pu_zone, DOLocationID AS do_zone,
         trip_miles AS miles, CAST(trip_time AS BIGINT) AS trip_seconds, base_passenger_fare AS base_fare FROM fhvhv_trips
  UNION ALL
  SELECT 'yellow', file_month, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
         CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS BIGINT), fare_amount FROM yellow_trips
), b AS (
  SELECT *, concat_ws(',',
    CASE WHEN strftime(pickup_datetime, '%Y-%m') = file_month THEN NULL ELSE 'month' END,
    CASE WHEN miles > 0 AND miles < 100 THEN NULL ELSE 'miles' END,
    CASE WHEN trip_seconds > 0 AND trip_seconds < 14400 THEN NULL ELSE 'seconds' END,
    CASE WHEN base_fare > 0 THEN NULL ELSE 'fare' END,
    CASE WHEN trip_seconds > 0 AND miles / (trip_seconds / 3600.0::DOUBLE) >= 80 THEN 'speed' END,
    CASE WHEN pu_zone < 264 AND do_zone < 264 THEN NULL ELSE 'zone' END) AS broken
  FROM t
)
SELECT * FROM b WHERE broken <> ''
"""


def raw_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each raw monthly file before cleaning (repeated rows included)."""
    s = Study(spark, data_dir)
    fh = s.raw_for_hire().select(
        F.lit(FOR_HIRE_SOURCE).alias("source"), "file_month", "cbd_congestion_fee",
        F.col("pickup_datetime").alias("pickup"), "PULocationID",
    )
    tx = s.raw_taxi().select(
        F.lit(TAXI_SOURCE).alias("source"), "file_month", "cbd_congestion_fee",
        F.col("tpep_pickup_datetime").alias("pickup"), "PULocationID",
    )
    return fh.unionByName(tx).groupBy("source", "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("cbd_congestion_fee").alias("toll_revenue"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
        F.count_distinct("PULocationID").alias("pickup_zones"),
    )


RAW_FILE_TOTALS_SQL = """
SELECT source, file_month, CAST(COUNT(*) AS BIGINT) AS trips, SUM(fee) AS toll_revenue,
       MIN(p) AS first_pickup, MAX(p) AS last_pickup, CAST(COUNT(DISTINCT z) AS BIGINT) AS pickup_zones
FROM (SELECT 'fhvhv' AS source, file_month, cbd_congestion_fee AS fee, pickup_datetime AS p, PULocationID AS z FROM fhvhv_trips
      UNION ALL
      SELECT 'yellow', file_month, cbd_congestion_fee, tpep_pickup_datetime, PULocationID FROM yellow_trips)
GROUP BY 1, 2
"""


def month_coverage_of(summary: DataFrame) -> DataFrame:
    """Completeness per month: sources present, rideshare and taxi trips and toll, in millions."""
    return summary.groupBy(F.date_format("trip_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("source").alias("units"),
        (F.sum(F.when(F.col("company").isin("Uber", "Lyft"), F.col("trips"))) / F.lit(1e6)).alias("rideshare_m"),
        (F.sum(F.when(F.col("company") == "Yellow", F.col("trips"))) / F.lit(1e6)).alias("yellow_m"),
        (F.sum("sum_cbd_fee") / F.lit(1e6)).alias("toll_m"),
    )


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_coverage_of(Study(spark, data_dir).summary())


MONTH_COVERAGE_SQL = with_summary("""
SELECT strftime(trip_date, '%Y-%m') AS month, CAST(COUNT(DISTINCT source) AS BIGINT) AS units,
       SUM(trips) FILTER (WHERE company IN ('Uber', 'Lyft')) / 1e6 AS rideshare_m,
       SUM(trips) FILTER (WHERE company = 'Yellow') / 1e6 AS yellow_m,
       SUM(sum_cbd_fee) / 1e6 AS toll_m
FROM summary GROUP BY 1
""")


def summary_check_of(summary: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """One month's sanity table by company and trip group, ordered by company then trips."""
    agg = summary.filter(F.col("month") == F.lit(month)).groupBy("company", "trip_group").agg(*measure_sums())
    return agg.select(
        "company", "trip_group", "trips", F.col("sum_cbd_fee").alias("toll"), *kpi_columns(["avg_cost", "mph"])
    ).orderBy(F.col("company"), F.col("trips").desc())


def summary_check(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summary_check_of(Study(spark, data_dir).summary(), month)


SUMMARY_CHECK_SQL = with_summary(f"""
SELECT company, trip_group, CAST(SUM(trips) AS BIGINT) AS trips, SUM(sum_cbd_fee) AS toll,
       SUM(sum_rider_cost) / NULLIF(SUM(trips), 0) AS avg_cost,
       SUM(sum_miles) / NULLIF(SUM(sum_trip_seconds) / 3600.0::DOUBLE, 0) AS mph
FROM summary WHERE month = '{DEFAULT_MONTH}'
GROUP BY 1, 2
""")


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the streaming summary up to date with every raw file present, then return it.

    Progress lives in a checkpoint under the study's shared folder, so a rerun
    processes only files that arrived since, and a restart after a stop neither
    loses nor double-counts rows.
    """
    from cordon.streaming.summary_stream import SummaryStream

    s = Study(spark, data_dir)
    stream = SummaryStream(spark, data_dir, s.output("stream_summary"), s.zones, s.limits)
    stream.run(until_caught_up=True)
    stream.compact()
    return stream.current()


STREAM_HOURLY_SUMMARY_SQL = SUMMARY_SQL


def compare_builds(study: Study, first: list[UnitOutcome], second: list[UnitOutcome]) -> DataFrame:
    """What two builds in a row did with each unit, and the unit's trips now (0 without a valid trip)."""
    rows = {(u.source, u.month): (u.action, again.action) for u, again in zip(first, second, strict=True)}
    actions = study.spark.createDataFrame([(*unit, *did) for unit, did in rows.items()],
                                          "source string, month string, first_run string, second_run string")
    trips = study.store.read().groupBy("source", "month").agg(F.sum("trips").alias("trips"))
    return actions.join(trips, ["source", "month"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))


def _unit_totals(study: Study, when: str) -> DataFrame:
    """Trips and toll of each unit of the stored summary as it is now."""
    return study.store.read().groupBy("source", "month").agg(
        F.sum("trips").alias(f"trips_{when}"), F.sum("sum_cbd_fee").alias(f"toll_{when}"))


def restate_revised_months(study: Study) -> DataFrame:
    """Take in monthly files that were issued anew, and report how each of them changed its unit.

    A unit is restated whole if its file's rows differ from those it was built from; a file issued
    again with the same rows, in whatever order, leaves it untouched. That needs a summary
    whose builds tracked the content of their files.
    """
    files = {(source, month): f.state for source, months in (study.monthly_files() or {}).items() for month, f in months.items()}
    known = {(r["source"], r["month"]): r["state"] for r in study.store.units().collect()}
    # Written before the build: afterwards the store reads as the restated summary.
    before = cut_lineage(_unit_totals(study, "before"))
    done = study.build_months(track_content=True)
    if failed := [u for u in done if u.action == FAILED]:
        raise UnreadableMonths(failed)
    reissued = [(u.source, u.month, u.action == BUILT) for u in done
                if (u.source, u.month) in known and known[u.source, u.month] != files[u.source, u.month]]
    out = study.spark.createDataFrame(reissued, "source string, month string, changed boolean")
    out = out.join(before, ["source", "month"], "left").join(_unit_totals(study, "after"), ["source", "month"], "left")
    counts = ["trips_before", "trips_after"]
    sums = ["toll_before", "toll_after"]
    return out.fillna(0, counts).fillna(0.0, sums).select("source", "month", "changed", *counts, *sums)
