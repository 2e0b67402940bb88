"""Declared schemas of the raw trip files, the cleaned trip layout and the summary."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FOR_HIRE_RAW = _schema(
    ("hvfhs_license_num", _S),
    ("dispatching_base_num", _S),
    ("originating_base_num", _S),
    ("request_datetime", _TS),
    ("on_scene_datetime", _TS),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("trip_miles", _D),
    ("trip_time", _L),
    ("base_passenger_fare", _D),
    ("tolls", _D),
    ("bcf", _D),
    ("sales_tax", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("tips", _D),
    ("driver_pay", _D),
    ("shared_request_flag", _S),
    ("shared_match_flag", _S),
    ("access_a_ride_flag", _S),
    ("wav_request_flag", _S),
    ("wav_match_flag", _S),
    ("cbd_congestion_fee", _D),
    ("file_month", _S),
)

TAXI_RAW = _schema(
    ("VendorID", _I),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("Airport_fee", _D),
    ("cbd_congestion_fee", _D),
    ("file_month", _S),
)

ZONE_LOOKUP = _schema(("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

ZONE_SHAPES = _schema(
    ("OBJECTID", _L),
    ("Shape_Leng", _D),
    ("Shape_Area", _D),
    ("zone", _S),
    ("LocationID", _I),
    ("borough", _S),
    ("geometry", _S),
)

# Columns that may be missing from older monthly files, with the value they take.
OPTIONAL_DEFAULTS = {"cbd_congestion_fee": 0.0}

# One cleaned trip, the same for both sources.
TRIP = _schema(
    ("file_month", _S),
    ("pickup_datetime", _TS),
    ("trip_date", T.DateType()),
    ("hour", _I),
    ("company", _S),
    ("pu_zone", _I),
    ("do_zone", _I),
    ("miles", _D),
    ("trip_seconds", _L),
    ("rider_cost", _D),
    ("base_fare", _D),
    ("driver_pay", _D),
    ("tips", _D),
    ("cbd_fee", _D),
    ("wait_seconds", _L),
)

SUMMARY_KEY = ("trip_date", "hour", "company", "pu_zone", "trip_group")

SUMMARY_MEASURES = _schema(
    ("trips", _L),
    ("sum_miles", _D),
    ("sum_trip_seconds", _L),
    ("sum_rider_cost", _D),
    ("sum_base_fare", _D),
    ("sum_driver_pay", _D),
    ("sum_tips", _D),
    ("sum_cbd_fee", _D),
    ("tolled_trips", _L),
    ("sum_wait_seconds", _L),
    ("wait_trips", _L),
)

SUMMARY = _schema(
    ("source", _S),
    ("month", _S),
    ("trip_date", T.DateType()),
    ("hour", _I),
    ("company", _S),
    ("pu_zone", _I),
    ("trip_group", _S),
    *[(f.name, f.dataType) for f in SUMMARY_MEASURES.fields],
)

SUMMARY_COLUMNS = tuple(SUMMARY.fieldNames())
