"""Trip-level operators: normalise raw rows, keep valid trips, assign trip groups.

Both sources are mapped onto one trip layout (``schemas.TRIP``), so everything
downstream is source-agnostic. All of it is per-row column arithmetic that stays
inside whole-stage code generation; validity filters on raw columns reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon import config
from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.functions.dates import in_month, whole_seconds_between
from cordon.sources import schemas
from cordon.sources.tables import conform_schema

TRIP_COLUMNS = tuple(schemas.TRIP.fieldNames())


def company_of(license_col: Column, mapping: dict[str, str] | None = None) -> Column:
    """Company by exact licence code (case and blanks count); anything else is Other."""
    mapping = mapping or config.COMPANY_BY_LICENSE
    out = None
    for code, name in mapping.items():
        out = (F.when(license_col == F.lit(code), F.lit(name)) if out is None
               else out.when(license_col == F.lit(code), F.lit(name)))
    return out.otherwise(F.lit("Other"))


def normalize_for_hire(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Map raw for-hire rows onto the trip layout, and keep the raw columns named in ``also``.

    Rider cost is what the rider pays the company: base fare, tolls, booking fee,
    sales tax, congestion surcharge, airport fee (NULL as 0) and the toll (NULL as 0);
    a NULL among the first five leaves the cost NULL while the trip still counts.
    The wait is whole seconds from request to pickup, kept only when the pickup is
    not before the request and the wait is under an hour.
    """
    r = conform_schema(raw, schemas.FOR_HIRE_RAW, schemas.OPTIONAL_DEFAULTS)
    pickup = F.col("pickup_datetime")
    wait = whole_seconds_between("request_datetime", "pickup_datetime")
    fee = F.col("cbd_congestion_fee")
    cost = (
        F.col("base_passenger_fare") + F.col("tolls") + F.col("bcf") + F.col("sales_tax")
        + F.col("congestion_surcharge") + F.coalesce(F.col("airport_fee"), F.lit(0.0)) + fee
    )
    return r.select(
        F.col("file_month"),
        pickup.alias("pickup_datetime"),
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).alias("hour"),
        company_of(F.col("hvfhs_license_num")).alias("company"),
        F.col("PULocationID").alias("pu_zone"),
        F.col("DOLocationID").alias("do_zone"),
        F.col("trip_miles").alias("miles"),
        F.col("trip_time").alias("trip_seconds"),
        cost.alias("rider_cost"),
        F.col("base_passenger_fare").alias("base_fare"),
        F.col("driver_pay"),
        F.col("tips"),
        fee.alias("cbd_fee"),
        F.when((pickup >= F.col("request_datetime")) & (wait < 3600), wait).alias("wait_seconds"),
        *also,
    )


def normalize_taxi(raw: DataFrame) -> DataFrame:
    """Map raw taxi rows onto the trip layout.

    Duration is whole seconds from pickup to dropoff; rider cost is the total net
    of tips; taxis report no driver pay and no request time, so pay and wait are
    typed NULLs.
    """
    r = conform_schema(raw, schemas.TAXI_RAW, schemas.OPTIONAL_DEFAULTS)
    pickup = F.col("tpep_pickup_datetime")
    return r.select(
        F.col("file_month"),
        pickup.alias("pickup_datetime"),
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).alias("hour"),
        F.lit("Yellow").alias("company"),
        F.col("PULocationID").alias("pu_zone"),
        F.col("DOLocationID").alias("do_zone"),
        F.col("trip_distance").alias("miles"),
        whole_seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_seconds"),
        (F.col("total_amount") - F.col("tip_amount")).alias("rider_cost"),
        F.col("fare_amount").alias("base_fare"),
        F.lit(None).cast("double").alias("driver_pay"),
        F.col("tip_amount").alias("tips"),
        F.col("cbd_congestion_fee").alias("cbd_fee"),
        F.lit(None).cast("bigint").alias("wait_seconds"),
    )


def validity(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Predicate of a valid trip on the trip layout; NULL in a tested column fails it.

    Pickup within the file's month; distance, duration and base fare positive;
    distance under 100 miles, duration under four hours, speed under 80 mph; both
    zones proper (below the unknown codes).
    """
    miles, secs = F.col("miles"), F.col("trip_seconds")
    mph = F.try_divide(miles, F.try_divide(secs, F.lit(3600.0)))
    return (
        in_month("pickup_datetime", "file_month")
        & (miles > 0) & (miles < limits.max_miles)
        & (secs > 0) & (secs < limits.max_seconds)
        & (F.col("base_fare") > 0)
        & (mph < limits.max_mph)
        & (F.col("pu_zone") < limits.first_unknown_zone)
        & (F.col("do_zone") < limits.first_unknown_zone)
    )


def broken_rules(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Names of the rules of ``validity`` that a trip fails, joined with commas; empty for a valid trip.

    Speed is tested only where distance and a positive duration are known.
    """
    miles, secs = F.col("miles"), F.col("trip_seconds")
    rules = {
        "month": in_month("pickup_datetime", "file_month"),
        "miles": (miles > 0) & (miles < limits.max_miles),
        "seconds": (secs > 0) & (secs < limits.max_seconds),
        "fare": F.col("base_fare") > 0,
        "speed": ~F.coalesce((secs > 0) & (F.try_divide(miles, F.try_divide(secs, F.lit(3600.0))) >= limits.max_mph), F.lit(False)),
        "zone": (F.col("pu_zone") < limits.first_unknown_zone) & (F.col("do_zone") < limits.first_unknown_zone),
    }
    return F.concat_ws(",", *(F.when(~F.coalesce(kept, F.lit(False)), F.lit(name)) for name, kept in rules.items()))


def clean_trips(trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Keep valid trips (see ``validity``); repeated rows are kept."""
    return trips.filter(validity(limits))


def clean_for_hire(raw: DataFrame, limits: TripLimits = DEFAULT_LIMITS, also: Sequence[str] = ()) -> DataFrame:
    """Valid for-hire trips in the trip layout, with the raw columns named in ``also``."""
    return clean_trips(normalize_for_hire(raw, also), limits)


def clean_taxi(raw: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Valid taxi trips in the trip layout."""
    return clean_trips(normalize_taxi(raw), limits)


def trip_group(pu: Column, do: Column, zones: ZoneSets = DEFAULT_ZONES) -> Column:
    """Trip group of a zone pair relative to the toll zone, first match wins.

    Either end on the boundary is ``boundary``; both ends treated ``inside``; dropoff
    treated ``entering``; pickup treated ``exiting``; anything else ``outside``.
    """
    t, b = list(zones.treated), list(zones.boundary)
    return (
        F.when(pu.isin(b) | do.isin(b), F.lit("boundary"))
        .when(pu.isin(t) & do.isin(t), F.lit("inside"))
        .when(do.isin(t), F.lit("entering"))
        .when(pu.isin(t), F.lit("exiting"))
        .otherwise(F.lit("outside"))
    )


def classify_trips(trips: DataFrame, zones: ZoneSets = DEFAULT_ZONES) -> DataFrame:
    """Add ``trip_group`` from each trip's pickup and dropoff zones."""
    return trips.withColumn("trip_group", trip_group(F.col("pu_zone"), F.col("do_zone"), zones))


def zone_pair_groups(trips: DataFrame, zones: ZoneSets = DEFAULT_ZONES) -> DataFrame:
    """Trip counts per occurring (pickup, dropoff) zone pair, with the pair's group.

    The group is a function of the pair, so it is derived after the aggregation:
    at most 263 x 263 rows are classified instead of every trip.
    """
    pairs = trips.groupBy("pu_zone", "do_zone").agg(F.count(F.lit(1)).alias("trips"))
    return pairs.select(
        "pu_zone", "do_zone",
        trip_group(F.col("pu_zone"), F.col("do_zone"), zones).alias("trip_group"),
        "trips",
    )


def tag_source(trips: DataFrame, source: str) -> DataFrame:
    return trips.withColumn("source", F.lit(source))
