"""Who changed what after the toll: zone-pair flows, waits, company shares, costs and spillover.

Jobs that the summary can answer read only the summary; zone pairs and wait quantiles
need the trips, which are counted per distinct value before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import DEFAULT_ZONES, TREATED_GROUPS, ZONE_WINDOWS, BeforeAfter, ZoneSets
from cordon.functions.dates import month_key, whole_seconds_between
from cordon.operators.kpis import label_periods, pair_periods, pct_change, summary_between
from cordon.operators.trips import clean_for_hire, clean_taxi, trip_group
from cordon.plans.context import Study
from cordon.plans.sql import TREATED, TRIP_GROUP_SQL, VALID_FOR_HIRE_TRIPS_SQL, VALID_TAXI_TRIPS_SQL, with_summary

EARTH_KM = 6371.0088


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips of each company per (pickup, dropoff) zone pair that touches the toll zone."""
    s = Study(spark, data_dir)
    columns = ["trip_date", "company", "pu_zone", "do_zone"]
    trips = clean_for_hire(s.raw_for_hire(), s.limits).select(columns).unionByName(clean_taxi(s.raw_taxi(), s.limits).select(columns))
    group = trip_group(F.col("pu_zone"), F.col("do_zone"), s.zones)
    touching = trips.filter(group.isin(list(TREATED_GROUPS))).groupBy(columns).agg(F.count("*").alias("trips"))
    return touching.select(*columns, group.alias("trip_group"), "trips")


ZONE_PAIR_FLOWS_SQL = f"""
SELECT trip_date, company, pu_zone, do_zone, {TRIP_GROUP_SQL} AS trip_group, CAST(COUNT(*) AS BIGINT) AS trips
FROM (SELECT trip_date, company, pu_zone, do_zone FROM ({VALID_FOR_HIRE_TRIPS_SQL})
      UNION ALL SELECT trip_date, company, pu_zone, do_zone FROM ({VALID_TAXI_TRIPS_SQL}))
WHERE {TRIP_GROUP_SQL} IN ('inside', 'entering', 'exiting')
GROUP BY ALL
"""


def wait_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the pickup wait, in minutes, per month, company and trip group.

    Waits are whole seconds under an hour, so each group is first reduced to at most
    3,600 distinct waits with their counts; the quantiles over those are exact.
    """
    s = Study(spark, data_dir)
    trips = clean_for_hire(s.raw_for_hire(), s.limits).filter(F.col("wait_seconds").isNotNull())
    keys = ["month", "company", "trip_group"]
    waits = trips.groupBy(
        month_key("trip_date").alias("month"), "company",
        trip_group(F.col("pu_zone"), F.col("do_zone"), s.zones).alias("trip_group"), "wait_seconds",
    ).agg(F.count("*").alias("n"))

    def minutes(quantile: float) -> F.Column:
        return F.percentile("wait_seconds", F.lit(quantile), F.col("n")) / 60

    return waits.groupBy(keys).agg(F.sum("n").alias("waits"), minutes(0.5).alias("median_min"), minutes(0.9).alias("p90_min"))


WAIT_TIME_SPREAD_SQL = f"""
SELECT strftime(trip_date, '%Y-%m') AS month, company, {TRIP_GROUP_SQL} AS trip_group, CAST(COUNT(*) AS BIGINT) AS waits,
       quantile_cont(wait_seconds::DOUBLE, 0.5) / 60 AS median_min, quantile_cont(wait_seconds::DOUBLE, 0.9) / 60 AS p90_min
FROM ({VALID_FOR_HIRE_TRIPS_SQL}) WHERE wait_seconds IS NOT NULL
GROUP BY ALL
"""


def driver_arrival_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup wait in two parts, per month, company and trip group: until the driver arrives, then until the rider boards.

    The means, in minutes, are over the trips whose recorded arrival lies between request and
    pickup (``arrivals``); many companies don't record it, so ``waits`` counts all trips with a wait.
    """
    s = Study(spark, data_dir)
    trips = clean_for_hire(s.raw_for_hire(), s.limits, also=["request_datetime", "on_scene_datetime"]).filter(F.col("wait_seconds").isNotNull())
    arrival, boarding = whole_seconds_between("request_datetime", "on_scene_datetime"), whole_seconds_between("on_scene_datetime", "pickup_datetime")
    recorded = (arrival >= 0) & (boarding >= 0)
    return trips.groupBy(
        month_key("trip_date").alias("month"), "company", trip_group(F.col("pu_zone"), F.col("do_zone"), s.zones).alias("trip_group"),
    ).agg(
        F.count("*").alias("waits"), F.count_if(recorded).alias("arrivals"),
        (F.avg(F.when(recorded, arrival)) / 60).alias("arrival_min"), (F.avg(F.when(recorded, boarding)) / 60).alias("boarding_min"),
    )


DRIVER_ARRIVAL_WAIT_SQL = f"""
WITH t AS (
  SELECT *, date_trunc('second', request_datetime) AS r, date_trunc('second', on_scene_datetime) AS s, date_trunc('second', pickup_datetime) AS p
  FROM fhvhv_trips
), v AS (
  SELECT *, COALESCE(s BETWEEN r AND p, FALSE) AS recorded
  FROM ({VALID_FOR_HIRE_TRIPS_SQL.replace("SELECT file_month,", "SELECT r, s, p, file_month,", 1).replace("FROM fhvhv_trips", "FROM t")})
  WHERE wait_seconds IS NOT NULL
)
SELECT strftime(trip_date, '%Y-%m') AS month, company, {TRIP_GROUP_SQL} AS trip_group, COUNT(*) AS waits,
       COUNT(*) FILTER (WHERE recorded) AS arrivals,
       AVG(date_diff('second', r, s)) FILTER (WHERE recorded) / 60 AS arrival_min,
       AVG(date_diff('second', s, p)) FILTER (WHERE recorded) / 60 AS boarding_min
FROM v GROUP BY ALL
"""


def company_share_shift_of(summary: DataFrame) -> DataFrame:
    """Each company's monthly share of a trip group's trips, and its change in points over twelve months.

    Only months in which both for-hire companies and taxis have trips count: a taxi file
    that is published late would distort the shares.
    """
    monthly = summary.groupBy(month_key("trip_date").alias("month"), "source", "trip_group", "company").agg(F.sum("trips").alias("trips"))
    both = monthly.groupBy("month").agg(F.count_distinct("source").alias("sources")).filter(F.col("sources") == 2)
    rows = monthly.join(both, "month", "left_semi").groupBy("month", "trip_group", "company").agg(F.sum("trips").alias("trips"))
    total = rows.groupBy("month", "trip_group").agg(F.sum("trips").alias("total"))
    shares = rows.join(total, ["month", "trip_group"]).withColumn("share_pct", 100 * F.col("trips") / F.col("total"))
    year_later = month_key(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 12))
    earlier = shares.select(year_later.alias("month"), "trip_group", "company", F.col("share_pct").alias("earlier_pct"))
    return shares.join(earlier, ["month", "trip_group", "company"], "left").select(
        "month", "trip_group", "company", "trips", "share_pct", (F.col("share_pct") - F.col("earlier_pct")).alias("change_pp")
    )


def company_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_share_shift_of(Study(spark, data_dir).summary())


COMPANY_SHARE_SHIFT_SQL = with_summary("""
, m AS (
  SELECT strftime(trip_date, '%Y-%m') AS month, trip_group, company, CAST(SUM(trips) AS BIGINT) AS trips FROM summary
  WHERE strftime(trip_date, '%Y-%m') IN (SELECT strftime(trip_date, '%Y-%m') FROM summary GROUP BY 1 HAVING COUNT(DISTINCT source) = 2)
  GROUP BY ALL
), s AS (SELECT *, 100.0 * trips / SUM(trips) OVER (PARTITION BY month, trip_group) AS share_pct FROM m)
SELECT s.month, s.trip_group, s.company, s.trips, s.share_pct, s.share_pct - e.share_pct AS change_pp
FROM s LEFT JOIN s e ON e.trip_group = s.trip_group AND e.company = s.company
  AND e.month = strftime(CAST(s.month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')
""")

_BURDEN = {"rider_cost": "sum_rider_cost", "toll": "sum_cbd_fee", "base_fare": "sum_base_fare", "driver_pay": "sum_driver_pay"}


def toll_burden_per_trip_of(summary: DataFrame, windows: BeforeAfter = ZONE_WINDOWS, companies=("Uber", "Lyft", "Yellow")) -> DataFrame:
    """Change in dollars per trip of what riders pay and drivers and platforms get, per company and trip group."""
    b, a = windows.before, windows.after
    rows = label_periods(summary_between(summary, b.start, a.end).filter(F.col("company").isin(list(companies))), [b, a])
    sums = rows.groupBy("company", "trip_group", "period").agg(F.sum("trips").alias("trips"), *(F.sum(m).alias(n) for n, m in _BURDEN.items()))
    sums = sums.withColumn("margin", F.col("base_fare") - F.col("driver_pay"))
    names = [*_BURDEN, "margin"]
    wide = pair_periods(sums, ["company", "trip_group"], ["trips", *names], before=b.name, after=a.name)

    def per_trip(name: str, period: str) -> F.Column:
        return F.try_divide(F.col(f"{name}_{period}"), F.col(f"trips_{period}"))

    changes = [(per_trip(n, a.name) - per_trip(n, b.name)).alias(f"{n}_change") for n in names]
    return wide.select("company", "trip_group", F.col(f"trips_{b.name}").alias("trips_before"), F.col(f"trips_{a.name}").alias("trips_after"), *changes)


def toll_burden_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return toll_burden_per_trip_of(Study(spark, data_dir).summary())


TOLL_BURDEN_PER_TRIP_SQL = with_summary("""
, p AS (
  SELECT company, trip_group, trip_date >= DATE '2025-01-01' AS after, CAST(SUM(trips) AS BIGINT) AS n,
         SUM(sum_rider_cost) / SUM(trips) AS c, SUM(sum_cbd_fee) / SUM(trips) AS t,
         SUM(sum_base_fare) / SUM(trips) AS f, SUM(sum_driver_pay) / SUM(trips) AS d
  FROM summary WHERE company IN ('Uber', 'Lyft', 'Yellow')
    AND (trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-12-31' OR trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-12-31')
  GROUP BY ALL
)
SELECT a.company, a.trip_group, b.n AS trips_before, a.n AS trips_after, a.c - b.c AS rider_cost_change, a.t - b.t AS toll_change,
       a.f - b.f AS base_fare_change, a.d - b.d AS driver_pay_change, (a.f - b.f) - (a.d - b.d) AS margin_change
FROM p a JOIN p b ON a.company = b.company AND a.trip_group = b.trip_group AND a.after AND NOT b.after
""")


def zone_centres(shapes: DataFrame) -> DataFrame:
    """LocationID, lon and lat of the middle of the smallest box around all shapes of each zone."""
    number = r"(-?[0-9.]+(?:[eE][+-]?[0-9]+)?)"
    pair = rf"\[\s*{number}\s*,\s*{number}"

    def numbers(group: int) -> F.Column:
        return F.transform(F.regexp_extract_all("geometry", F.lit(pair), F.lit(group)), lambda x: x.cast("double"))

    boxes = shapes.select("LocationID", numbers(1).alias("x"), numbers(2).alias("y")).groupBy("LocationID").agg(
        *(f(g(c)).alias(n) for c, n, f, g in (("x", "x0", F.min, F.array_min), ("x", "x1", F.max, F.array_max),
                                              ("y", "y0", F.min, F.array_min), ("y", "y1", F.max, F.array_max)))
    )
    return boxes.select("LocationID", ((F.col("x0") + F.col("x1")) / 2).alias("lon"), ((F.col("y0") + F.col("y1")) / 2).alias("lat"))


def distance_km(lon: F.Column, lat: F.Column, to_lon: float, to_lat: float) -> F.Column:
    """Great-circle distance to a fixed point."""
    lon, lat, to_lon, to_lat = F.radians(lon), F.radians(lat), F.radians(F.lit(to_lon)), F.radians(F.lit(to_lat))
    half = F.pow(F.sin((lat - to_lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((lon - to_lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def spillover_by_distance_of(summary: DataFrame, shapes: DataFrame, zones: ZoneSets = DEFAULT_ZONES,
                             windows: BeforeAfter = ZONE_WINDOWS, company: str = "Uber") -> DataFrame:
    """Each zone outside the toll zone: kilometres to the nearest toll zone and its change in pickups."""
    centres = zone_centres(shapes)
    treated = F.col("LocationID").isin(list(zones.treated))
    # At most one point for each configured toll zone.
    points = [p for p in centres.filter(treated).collect() if p["lon"] is not None]
    near = F.array_min(F.array(*(distance_km(F.col("lon"), F.col("lat"), p["lon"], p["lat"]) for p in points))) if points else F.lit(None)
    b, a = windows.before, windows.after
    rows = label_periods(summary_between(summary, b.start, a.end).filter(F.col("company") == company), [b, a])
    trips = rows.groupBy(F.col("pu_zone").alias("LocationID")).agg(
        F.sum(F.when(F.col("period") == b.name, F.col("trips"))).alias("before"),
        F.sum(F.when(F.col("period") == a.name, F.col("trips"))).alias("after"),
    )
    before, after = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("before", "after"))
    return centres.filter(~treated).join(trips, "LocationID", "left").select(
        "LocationID", near.cast("double").alias("distance_km"), before.alias("trips_2024"), after.alias("trips_2025"),
        pct_change(after, before).alias("trips_pct"),
    )


def spillover_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return spillover_by_distance_of(s.summary(), s.shapes(), s.zones)


SPILLOVER_BY_DISTANCE_SQL = with_summary(f"""
, p AS (
  SELECT LocationID, unnest(regexp_extract_all(geometry, '\\[\\s*(-?[0-9.]+)\\s*,', 1))::DOUBLE AS x,
         unnest(regexp_extract_all(geometry, ',\\s*(-?[0-9.]+)\\s*\\]', 1))::DOUBLE AS y FROM zone_shapes
), c AS (SELECT LocationID, radians((min(x) + max(x)) / 2) AS x, radians((min(y) + max(y)) / 2) AS y FROM p GROUP BY 1),
d AS (
  SELECT o.LocationID, min({EARTH_KM} * 2 * asin(sqrt(sin((o.y - t.y) / 2) ** 2 + cos(o.y) * cos(t.y) * sin((o.x - t.x) / 2) ** 2))) AS km
  FROM c o LEFT JOIN c t ON t.LocationID IN ({TREATED}) WHERE o.LocationID NOT IN ({TREATED}) GROUP BY 1
), n AS (
  SELECT pu_zone, SUM(trips) FILTER (WHERE trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-12-31') AS b,
         SUM(trips) FILTER (WHERE trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-12-31') AS a
  FROM summary WHERE company = 'Uber' GROUP BY 1
)
SELECT LocationID, km AS distance_km, CAST(COALESCE(b, 0) AS BIGINT) AS trips_2024, CAST(COALESCE(a, 0) AS BIGINT) AS trips_2025,
       100 * (COALESCE(a, 0) / NULLIF(b, 0) - 1) AS trips_pct
FROM d LEFT JOIN n ON n.pu_zone = d.LocationID
""")
