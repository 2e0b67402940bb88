"""SQL shared by the study's checks.

Each query module states what it returns as plain SQL over the raw tables
(``fhvhv_trips``, ``yellow_trips``, ``taxi_zones``, ``zone_shapes`` as views); the
tests run that SQL in DuckDB and compare it with the Spark job. The pieces here
are the shared parts: the valid trips of each source and the hourly summary.
"""

from __future__ import annotations

from cordon import config


def id_list(ids) -> str:
    return ", ".join(str(i) for i in ids)


TREATED = id_list(config.TREATED_ZONES)
BOUNDARY = id_list(config.BOUNDARY_ZONES)
ISLANDS = id_list(config.ISLAND_ZONES)

_MONTH_START = "TRY_CAST(file_month || '-01' AS DATE)"

VALID_FOR_HIRE_TRIPS_SQL = f"""
SELECT file_month, pickup_datetime,
       CAST(pickup_datetime AS DATE) AS trip_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber'
            WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft' ELSE 'Other' END AS company,
       PULocationID AS pu_zone, DOLocationID AS do_zone,
       trip_miles AS miles, CAST(trip_time AS BIGINT) AS trip_seconds,
       base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge
         + COALESCE(airport_fee, 0) + COALESCE(cbd_congestion_fee, 0) AS rider_cost,
       base_passenger_fare AS base_fare, driver_pay, tips,
       COALESCE(cbd_congestion_fee, 0) AS cbd_fee,
       CAST(CASE WHEN pickup_datetime >= request_datetime
                  AND date_diff('second', request_datetime, pickup_datetime) < 3600
                 THEN date_diff('second', request_datetime, pickup_datetime) END AS BIGINT) AS wait_seconds
FROM fhvhv_trips
WHERE pickup_datetime >= {_MONTH_START}
  AND pickup_datetime < {_MONTH_START} + INTERVAL 1 MONTH
  AND trip_miles > 0 AND trip_miles < 100
  AND trip_time > 0 AND trip_time < 14400
  AND base_passenger_fare > 0
  AND trip_miles / (trip_time / 3600.0::DOUBLE) < 80
  AND PULocationID < 264 AND DOLocationID < 264
"""

VALID_TAXI_TRIPS_SQL = f"""
SELECT file_month, pickup_datetime, trip_date, hour, company, pu_zone, do_zone, miles,
       trip_seconds, rider_cost, base_fare, driver_pay, tips, cbd_fee, wait_seconds
FROM (
  SELECT file_month, tpep_pickup_datetime AS pickup_datetime,
         CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         'Yellow' AS company,
         PULocationID AS pu_zone, DOLocationID AS do_zone,
         trip_distance AS miles,
         CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS BIGINT) AS trip_seconds,
         total_amount - tip_amount AS rider_cost,
         fare_amount AS base_fare, CAST(NULL AS DOUBLE) AS driver_pay, tip_amount AS tips,
         COALESCE(cbd_congestion_fee, 0) AS cbd_fee, CAST(NULL AS BIGINT) AS wait_seconds
  FROM yellow_trips
  WHERE tpep_pickup_datetime >= {_MONTH_START}
    AND tpep_pickup_datetime < {_MONTH_START} + INTERVAL 1 MONTH
)
WHERE miles > 0 AND base_fare > 0 AND trip_seconds > 0 AND trip_seconds < 14400
  AND miles < 100 AND miles / (trip_seconds / 3600.0::DOUBLE) < 80
  AND pu_zone < 264 AND do_zone < 264
"""

TRIP_GROUP_SQL = f"""CASE WHEN pu_zone IN ({BOUNDARY}) OR do_zone IN ({BOUNDARY}) THEN 'boundary'
     WHEN pu_zone IN ({TREATED}) AND do_zone IN ({TREATED}) THEN 'inside'
     WHEN do_zone IN ({TREATED}) THEN 'entering'
     WHEN pu_zone IN ({TREATED}) THEN 'exiting'
     ELSE 'outside' END"""

SUMMARY_SQL = f"""
SELECT source, file_month AS month, trip_date, hour, company, pu_zone, trip_group,
       CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(miles) AS sum_miles,
       CAST(SUM(trip_seconds) AS BIGINT) AS sum_trip_seconds,
       SUM(rider_cost) AS sum_rider_cost,
       SUM(base_fare) AS sum_base_fare,
       SUM(driver_pay) AS sum_driver_pay,
       SUM(tips) AS sum_tips,
       SUM(cbd_fee) AS sum_cbd_fee,
       CAST(COUNT(*) FILTER (WHERE cbd_fee > 0) AS BIGINT) AS tolled_trips,
       CAST(SUM(wait_seconds) AS BIGINT) AS sum_wait_seconds,
       CAST(CASE WHEN source = 'fhvhv' THEN COUNT(wait_seconds) END AS BIGINT) AS wait_trips
FROM (
  SELECT *, {TRIP_GROUP_SQL} AS trip_group
  FROM (SELECT 'fhvhv' AS source, * FROM ({VALID_FOR_HIRE_TRIPS_SQL})
        UNION ALL
        SELECT 'yellow' AS source, * FROM ({VALID_TAXI_TRIPS_SQL}))
)
GROUP BY source, file_month, trip_date, hour, company, pu_zone, trip_group
"""

UPTOWN_CONTROL_ZONES_SQL = f"""
SELECT LocationID, Zone FROM taxi_zones
WHERE Borough = 'Manhattan'
  AND LocationID NOT IN ({TREATED}) AND LocationID NOT IN ({BOUNDARY}) AND LocationID NOT IN ({ISLANDS})
"""


def with_summary(body: str) -> str:
    """Prefix a query with the ``summary`` CTE."""
    return f"WITH summary AS ({SUMMARY_SQL})\n{body}"
