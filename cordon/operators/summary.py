"""The additive hourly summary: the fact table every study reads.

One row per (trip_date, hour, company, pu_zone, trip_group) with counts and sums
only, so any coarser grain is a plain re-aggregation and every KPI is a ratio of
sums. Source and month ride along as partition columns. The aggregation is a
partial (map-side) hash aggregate followed by one shuffle on the key; a hot zone
is spread over its dates and hours and pre-combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.operators.trips import classify_trips, clean_for_hire, clean_taxi, tag_source
from cordon.sources import schemas

FOR_HIRE_SOURCE = "fhvhv"
TAXI_SOURCE = "yellow"


def hourly_summary(trips: DataFrame) -> DataFrame:
    """Aggregate classified trips (with ``source``) to the summary grain.

    Sums skip NULLs (a sum over only NULLs is NULL); ``tolled_trips`` counts trips
    with a positive toll; ``wait_trips`` counts valid waits for the for-hire source
    (0 when none) and is NULL for taxis, which report no waits.
    """
    g = trips.groupBy("source", F.col("file_month").alias("month"), *schemas.SUMMARY_KEY)
    out = g.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("miles").alias("sum_miles"),
        F.sum("trip_seconds").alias("sum_trip_seconds"),
        F.sum("rider_cost").alias("sum_rider_cost"),
        F.sum("base_fare").alias("sum_base_fare"),
        F.sum("driver_pay").alias("sum_driver_pay"),
        F.sum("tips").alias("sum_tips"),
        F.sum("cbd_fee").alias("sum_cbd_fee"),
        F.count_if(F.col("cbd_fee") > 0).alias("tolled_trips"),
        F.sum("wait_seconds").alias("sum_wait_seconds"),
        F.when(F.col("source") == F.lit(FOR_HIRE_SOURCE), F.count("wait_seconds")).alias("wait_trips"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SUMMARY.fields])


def valid_trips(
    raw_for_hire: DataFrame | None,
    raw_taxi: DataFrame | None,
    zones: ZoneSets = DEFAULT_ZONES,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Valid, classified trips of both sources, tagged with their source."""
    parts = []
    if raw_for_hire is not None:
        parts.append(tag_source(clean_for_hire(raw_for_hire, limits), FOR_HIRE_SOURCE))
    if raw_taxi is not None:
        parts.append(tag_source(clean_taxi(raw_taxi, limits), TAXI_SOURCE))
    if not parts:
        raise ValueError("no raw trips given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return classify_trips(out, zones)


def summarize(
    raw_for_hire: DataFrame | None,
    raw_taxi: DataFrame | None,
    zones: ZoneSets = DEFAULT_ZONES,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Raw trips of either or both sources to the hourly summary, in one plan."""
    return hourly_summary(valid_trips(raw_for_hire, raw_taxi, zones, limits))
