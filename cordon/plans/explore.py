"""Zone exploration: which zones the toll covers, and the uptown control zones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordon.config import DEFAULT_ZONES, ZoneSets
from cordon.operators.reshape import top_k
from cordon.operators.zones import control_zones, join_dimension
from cordon.plans.context import Study
from cordon.plans.ingest import DEFAULT_MONTH, raw_file_totals
from cordon.plans.sql import UPTOWN_CONTROL_ZONES_SQL
from cordon.sources import tables

log = logging.getLogger("cordon")


def uptown_control_zones_of(lookup: DataFrame, zones: ZoneSets = DEFAULT_ZONES) -> DataFrame:
    """Manhattan zones outside the toll zone, its boundary and the harbor islands."""
    return control_zones(lookup, "Manhattan", zones)


def uptown_control_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return uptown_control_zones_of(s.zone_lookup(), s.zones)


def zone_toll_share_of(raw_for_hire: DataFrame, lookup: DataFrame, month: str = DEFAULT_MONTH, min_trips: int = 100) -> DataFrame:
    """Share of same-zone raw trips charged the toll, per pickup zone of one monthly file.

    Uncleaned rows count (repeated ones too). Rows are aggregated per zone before
    the join to the zone lookup, which drops unknown zones; only zones with more
    than ``min_trips`` trips are kept. The share is rounded to 3 places.
    """
    same = raw_for_hire.filter(
        (F.col("file_month") == F.lit(month)) & (F.col("PULocationID") == F.col("DOLocationID"))
    )
    per_zone = same.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(F.col("cbd_congestion_fee") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share"),
    )
    dim = lookup.select(F.col("LocationID").alias("zone_id"), "Borough", "Zone")
    joined = join_dimension(per_zone, dim, "zone_id")
    return joined.filter(F.col("trips") > min_trips).select(
        "zone_id", "Borough", "Zone", "trips", F.round("share", 3).alias("pct_tolled")
    )


def zone_toll_share(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, min_trips: int = 100) -> DataFrame:
    s = Study(spark, data_dir)
    return zone_toll_share_of(s.raw_for_hire(month), s.zone_lookup(), month, min_trips)


ZONE_TOLL_SHARE_SQL = f"""
SELECT z.LocationID AS zone_id, z.Borough, z.Zone, CAST(t.trips AS BIGINT) AS trips, round(t.share, 3) AS pct_tolled
FROM (SELECT PULocationID, COUNT(*) AS trips, AVG(CASE WHEN cbd_congestion_fee > 0 THEN 1.0 ELSE 0.0 END) AS share
      FROM fhvhv_trips WHERE file_month = '{DEFAULT_MONTH}' AND PULocationID = DOLocationID GROUP BY 1) t
JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE t.trips > 100
"""


def most_tolled_zones(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, min_trips: int = 100, n: int = 80) -> DataFrame:
    """The ``n`` zones whose same-zone trips are charged the toll most often, ranked from 1."""
    order = [F.desc("pct_tolled"), F.desc("trips"), F.col("zone_id")]
    top = top_k(zone_toll_share(spark, data_dir, month, min_trips), order, n)
    # At most n rows reach the ranking.
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, "zone_id", "Borough", "Zone", "trips", "pct_tolled")


MOST_TOLLED_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pct_tolled DESC, trips DESC, zone_id) AS INTEGER) AS rank, *
FROM ({ZONE_TOLL_SHARE_SQL}) ORDER BY rank LIMIT 80
"""


def infer_zone_roles_of(shares: DataFrame, inside_at: float = 0.8, border_above: float = 0.05) -> DataFrame:
    """Propose roles from charged shares: 'inside' at or above ``inside_at``, 'borderline' between."""
    p = F.col("pct_tolled")
    role = F.when(p >= inside_at, F.lit("inside")).when((p > border_above) & (p < inside_at), F.lit("borderline"))
    return shares.withColumn("role", role).filter(F.col("role").isNotNull())


def infer_zone_roles(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, min_trips: int = 100) -> DataFrame:
    return infer_zone_roles_of(zone_toll_share(spark, data_dir, month, min_trips))


INFER_ZONE_ROLES_SQL = f"""
SELECT *, CASE WHEN pct_tolled >= 0.8 THEN 'inside' ELSE 'borderline' END AS role
FROM ({ZONE_TOLL_SHARE_SQL}) WHERE pct_tolled > 0.05
"""


def explore_raw_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, min_trips: int = 100) -> DataFrame:
    """First look at one raw for-hire month: schema, file totals, then proposed zone roles.

    The schema and the month's totals are logged; the returned rows are the proposed
    roles, which stay advisory (zone lists remain configuration).
    """
    s = Study(spark, data_dir)
    raw = s.raw_for_hire(month)
    stored = spark.read.parquet(tables.table_path(data_dir, tables.FOR_HIRE))
    log.info("for-hire raw schema: %s", ", ".join(f"{n} {t}" for n, t in stored.dtypes))
    totals = raw_file_totals(spark, data_dir).filter((F.col("source") == "fhvhv") & (F.col("file_month") == month))
    for row in totals.collect():
        log.info("for-hire %s totals: %s", month, row.asDict())
    return infer_zone_roles_of(zone_toll_share_of(raw, s.zone_lookup(), month, min_trips))


EXPLORE_RAW_MONTH_SQL = INFER_ZONE_ROLES_SQL

__all__ = [
    "UPTOWN_CONTROL_ZONES_SQL",
    "uptown_control_zones",
    "zone_toll_share",
    "most_tolled_zones",
    "infer_zone_roles",
    "explore_raw_month",
]
