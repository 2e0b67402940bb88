"""Zone change features and zone clusters.

Per pickup zone, how Uber trips and trip economics changed from the year before
the toll to the year after; those changes, clipped and standardised, are
clustered with k-means, and the clusters are profiled, cross-tabulated by area,
named by their busiest zones and drawn as a map layer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon import config
from cordon.config import ZONE_WINDOWS, BeforeAfter, ZoneSets
from cordon.operators.clustering import clip_standardize, kmeans, renumber_by, silhouette_scores, silhouettes
from cordon.operators.kpis import label_periods, pct_change, summary_between
from cordon.operators.reshape import crosstab, join_ranked_names, recode, top_k_per_group
from cordon.operators.zones import area_of
from cordon.plans.context import Study
from cordon.plans.sql import BOUNDARY, TREATED, with_summary
from cordon.sources.sinks import write_csv, write_geojson
from cordon.sources.storage import keep_small

log = logging.getLogger("cordon")

FEATURES = ("trips_pct", "cost_pct", "speed_pct", "pay_hr_pct", "wait_change_min")
MIN_BASE_TRIPS = 20_000
K_RANGE = range(3, 8)
RESTARTS = 20
SEED = 42

_SUMS = ("trips", "sum_rider_cost", "sum_miles", "sum_trip_seconds", "sum_driver_pay",
         "sum_wait_seconds", "wait_trips", "tolled_trips")


def zone_kpi_changes_of(summary: DataFrame, lookup: DataFrame, zones: ZoneSets = config.DEFAULT_ZONES,
                        windows: BeforeAfter = ZONE_WINDOWS, min_base_trips: int = MIN_BASE_TRIPS,
                        company: str = "Uber") -> DataFrame:
    """Per pickup zone: percent changes of trips, cost, speed and pay, the wait change and toll exposure.

    Zones need rows in both windows, no NULL among their sums, and at least
    ``min_base_trips`` trips in the first window.
    """
    b, a = windows.before, windows.after
    rows = label_periods(
        summary_between(summary, b.start, a.end).filter(F.col("company") == company), [b, a]
    )
    wide = rows.groupBy(F.col("pu_zone").alias("LocationID")).agg(
        *[F.sum(F.when(F.col("period") == p, F.col(m))).alias(f"{m}_{p}") for m in _SUMS for p in (b.name, a.name)],
        F.count_if(F.col("period") == b.name).alias("_nb"),
        F.count_if(F.col("period") == a.name).alias("_na"),
    )
    cols = [f"{m}_{p}" for m in _SUMS for p in (b.name, a.name)]
    complete = (F.col("_nb") > 0) & (F.col("_na") > 0)
    for c in cols:
        complete = complete & F.col(c).isNotNull()

    def v(m, p):
        return F.col(f"{m}_{p}")

    def per(num, den, p):
        return F.try_divide(v(num, p), v(den, p))

    out = wide.filter(complete & (v("trips", b.name) >= min_base_trips)).select(
        "LocationID",
        v("trips", b.name).cast("bigint").alias("trips_2024"),
        pct_change(v("trips", a.name), v("trips", b.name)).alias("trips_pct"),
        pct_change(per("sum_rider_cost", "trips", a.name), per("sum_rider_cost", "trips", b.name)).alias("cost_pct"),
        pct_change(per("sum_miles", "sum_trip_seconds", a.name), per("sum_miles", "sum_trip_seconds", b.name)).alias("speed_pct"),
        pct_change(per("sum_driver_pay", "sum_trip_seconds", a.name), per("sum_driver_pay", "sum_trip_seconds", b.name)).alias("pay_hr_pct"),
        ((per("sum_wait_seconds", "wait_trips", a.name) - per("sum_wait_seconds", "wait_trips", b.name)) / F.lit(60.0)).alias("wait_change_min"),
        (F.lit(100.0) * F.try_divide(v("tolled_trips", a.name), v("trips", a.name))).alias("toll_exposure_pct"),
    )
    # The zone lookup is a fixed dimension: a bounded broadcast.
    dim = lookup.select("LocationID", "Borough", "Zone").dropDuplicates(["LocationID"])
    joined = out.join(F.broadcast(dim), "LocationID", "left")
    return joined.withColumn("area", area_of(F.col("LocationID"), F.col("Borough"), zones))


def zone_kpi_changes(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    out = zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    write_csv(out, s.output("zone_kpi_changes.csv"), order_by=["LocationID"])
    return out


def medians(df: DataFrame, cols, by=None) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count)."""
    aggs = [F.percentile(F.col(c), 0.5).alias(c) for c in cols]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def citywide_median_change(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    """Citywide median of each zone change feature."""
    s = Study(spark, data_dir)
    return medians(zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips), FEATURES)


def zone_cluster_features_of(changes: DataFrame) -> DataFrame:
    """The five change features clipped to their 1st-99th percentiles and standardised."""
    return clip_standardize(changes, "LocationID", FEATURES)


def zone_cluster_features(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    return zone_cluster_features_of(zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips))


CHOICE_SCHEMA = T.StructType(
    [T.StructField("k", T.IntegerType()), T.StructField("silhouette", T.DoubleType()), T.StructField("chosen", T.BooleanType())]
)


def _partitions(points: DataFrame, ks, restarts: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The best partition for each k (k, LocationID, cluster), and each k's silhouette with the chosen one."""
    labelled = kmeans(points, "LocationID", FEATURES, list(ks), restarts, seed).withColumnRenamed("key", "LocationID").cache()
    scores = silhouettes(labelled.join(points, "LocationID"), FEATURES, run="k").select(F.col("run").cast("int").alias("k"), "silhouette")
    every = points.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    # One row per k: the ranking runs over a handful of rows.
    top = F.row_number().over(Window.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k")))
    chosen = (top == 1) & F.col("silhouette").isNotNull()
    return labelled, every.join(scores, "k", "left").withColumn("chosen", chosen).select("k", "silhouette", "chosen")


def choose_cluster_count_of(points: DataFrame, ks=K_RANGE, restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """Mean silhouette of the best k-means partition for each k; the best k is chosen.

    There is a row for every k; without any point the silhouettes are NULL and none is chosen.
    """
    return _partitions(points, ks, restarts, seed)[1]


def choose_cluster_count(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    return choose_cluster_count_of(zone_cluster_features(spark, data_dir, min_base_trips))


def _numbered(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """Changes with their cluster, numbered by descending 2024 trips, ties by smallest zone id."""
    labelled = changes.join(labels.select(F.col("LocationID").cast("int"), "cluster"), "LocationID")
    return renumber_by(labelled, "cluster", "trips_2024", "LocationID").select(*changes.columns, "cluster")


def zone_clusters_of(changes: DataFrame, k: int | None = None, restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """Each zone's unclipped features with a k-means cluster label.

    ``k`` defaults to the count with the best mean silhouette. Labels are numbered
    by descending 2024 trips of the cluster, ties by smallest zone id.
    """
    points = zone_cluster_features_of(changes)
    if k is None:
        labelled, choice = _partitions(points, K_RANGE, restarts, seed)
        best = choice.filter("chosen").first()
        labels = labelled.filter(F.col("k") == (best["k"] if best else 0))
    else:
        labels = kmeans(points, "LocationID", FEATURES, [k], restarts, seed).withColumnRenamed("key", "LocationID")
    return _numbered(changes, labels)


def zone_clusters(spark: SparkSession, data_dir: str, k: int | None = None, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    changes = zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    out = zone_clusters_of(changes, k)
    write_csv(out, s.output("zone_clusters.csv"), order_by=["LocationID"])
    return out


# ---- reports over a labelled zone table (``LocationID``, change features, ``cluster``) ----

def cluster_silhouette_of(labelled: DataFrame) -> DataFrame:
    """Mean silhouette of a zone labelling on the standardised features: ``k, zones, silhouette``."""
    points = zone_cluster_features_of(labelled.drop("cluster")).join(labelled.select("LocationID", "cluster"), "LocationID")
    return silhouettes(points, FEATURES, "cluster").select("k", "zones", "silhouette")


def cluster_profile_of(labelled: DataFrame) -> DataFrame:
    """Per cluster: zone count, 2024 trips in millions and medians of the changes and toll exposure."""
    meds = [F.percentile(F.col(c), 0.5).alias(c) for c in (*FEATURES, "toll_exposure_pct")]
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("zones"), (F.sum("trips_2024") / F.lit(1e6)).alias("trips_2024_M"), *meds
    )


AREAS = ("Toll zone", "Boundary", "Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR")


def _column_name(label: str) -> str:
    return label.lower().replace(" ", "_")


def cluster_area_crosstab_of(labelled: DataFrame) -> DataFrame:
    """Zones of each cluster by area, zero-filled; other areas are not counted."""
    return crosstab(labelled, "cluster", "area", AREAS, [_column_name(a) for a in AREAS])


def top_zones_per_cluster_of(labelled: DataFrame, n: int = 5) -> DataFrame:
    """Names of each cluster's ``n`` busiest zones by 2024 trips, joined by ', '."""
    ranked = top_k_per_group(labelled, "cluster", [F.col("trips_2024").desc(), F.col("LocationID")], n)
    return join_ranked_names(ranked, "cluster", "rank", "Zone", ", ", "top_zones")


def zone_map_layer_of(shapes: DataFrame, labelled: DataFrame, zones: ZoneSets = config.DEFAULT_ZONES) -> DataFrame:
    """Every zone shape with its cluster attributes, cluster name and toll-zone label."""
    attrs = labelled.select("LocationID", "trips_2024", *FEATURES, "toll_exposure_pct", "area", "cluster")
    # Attributes hold at most one row per zone id: a bounded broadcast.
    out = shapes.select("OBJECTID", "LocationID", "zone", "borough", "geometry").join(F.broadcast(attrs), "LocationID", "left")
    return out.select(
        "OBJECTID", "LocationID", "zone", "borough", "geometry", "trips_2024", *FEATURES, "toll_exposure_pct", "area", "cluster",
        recode("cluster", config.CLUSTER_NAMES, config.UNCLUSTERED_NAME).alias("cluster_name"),
        F.when(F.col("LocationID").isin(list(zones.treated)), F.lit("Toll zone")).otherwise(F.lit("Outside")).alias("in_toll_zone"),
    )


def write_zone_map(layer: DataFrame, path: str) -> int:
    """Write the map layer as one GeoJSON FeatureCollection (the zone map is bounded)."""
    return write_geojson(layer, path, collection=True, order_by=["OBJECTID"])


def _clustered(s: Study, min_base_trips: int) -> DataFrame:
    changes = zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    return zone_clusters_of(changes)


def cluster_profile(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    return cluster_profile_of(_clustered(Study(spark, data_dir), min_base_trips))


def cluster_report_of(labelled: DataFrame) -> DataFrame:
    """One row per cluster: its zones, profile, areas, busiest zones and mean silhouette."""
    points = zone_cluster_features_of(labelled.drop("cluster")).join(labelled.select("LocationID", "cluster"), "LocationID")
    scores = silhouette_scores(points, FEATURES).groupBy(F.col("label").alias("cluster")).agg(F.avg("score").alias("silhouette"))
    members = labelled.groupBy("cluster").agg(F.array_sort(F.collect_list(F.col("LocationID").cast("int"))).alias("zone_ids"))
    out = members
    for part in (cluster_profile_of(labelled), cluster_area_crosstab_of(labelled), top_zones_per_cluster_of(labelled), scores):
        out = out.join(part, "cluster", "left")
    return out


def zone_clustering_analysis(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS, k: int | None = None) -> DataFrame:
    """The neighbourhood study in one run: zone changes, choice of k, clusters and a report on each.

    The citywide medians and each k's silhouette are logged, and the labelled zones are written
    as CSV. ``k`` defaults to the count with the best silhouette.
    """
    s = Study(spark, data_dir)
    changes = zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    changes = keep_small(changes)
    log.info("citywide median changes: %s", medians(changes, FEATURES).first().asDict())
    labels, choice = _partitions(zone_cluster_features_of(changes), sorted({*K_RANGE, k or K_RANGE[0]}), RESTARTS, SEED)
    for row in choice.orderBy("k").collect():
        log.info("k = %s: silhouette %s", row["k"], row["silhouette"])
        k = k or (row["k"] if row["chosen"] else None)
    labelled = _numbered(changes, labels.filter(F.col("k") == (k or 0)))
    labelled = keep_small(labelled)
    write_csv(labelled, s.output("zone_clusters.csv"), order_by=["LocationID"])
    return cluster_report_of(labelled)


def zone_map_layer(spark: SparkSession, data_dir: str, min_base_trips: int = MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    layer = zone_map_layer_of(s.shapes(), _clustered(s, min_base_trips), s.zones)
    write_zone_map(layer, s.output("zone_map.geojson"))
    return layer


def zone_kpi_changes_sql(min_base_trips: int = MIN_BASE_TRIPS) -> str:
    """The zone change table in SQL over the raw tables."""
    return with_summary(f"""
, p AS (
  SELECT pu_zone AS LocationID,
         CASE WHEN trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-12-31' THEN 'b' ELSE 'a' END AS period,
         SUM(trips) AS t, SUM(sum_rider_cost) AS c, SUM(sum_miles) AS mi, SUM(sum_trip_seconds) AS s,
         SUM(sum_driver_pay) AS pay, SUM(sum_wait_seconds) AS ws, SUM(wait_trips) AS wt, SUM(tolled_trips) AS tt
  FROM summary
  WHERE company = 'Uber' AND (trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-12-31'
                              OR trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-12-31')
  GROUP BY 1, 2
), z AS (
  SELECT b.LocationID, CAST(b.t AS BIGINT) AS trips_2024,
         100 * (a.t / b.t - 1) AS trips_pct,
         100 * ((a.c / a.t) / (b.c / b.t) - 1) AS cost_pct,
         100 * ((a.mi / a.s) / (b.mi / b.s) - 1) AS speed_pct,
         100 * ((a.pay / a.s) / (b.pay / b.s) - 1) AS pay_hr_pct,
         (a.ws / a.wt - b.ws / b.wt) / 60.0 AS wait_change_min,
         100.0 * a.tt / a.t AS toll_exposure_pct
  FROM p b JOIN p a ON a.LocationID = b.LocationID AND b.period = 'b' AND a.period = 'a'
  WHERE b.t >= {min_base_trips}
    AND b.c IS NOT NULL AND b.mi IS NOT NULL AND b.s IS NOT NULL AND b.pay IS NOT NULL AND b.ws IS NOT NULL
    AND b.wt IS NOT NULL AND b.tt IS NOT NULL AND a.c IS NOT NULL AND a.mi IS NOT NULL AND a.s IS NOT NULL
    AND a.pay IS NOT NULL AND a.ws IS NOT NULL AND a.wt IS NOT NULL AND a.tt IS NOT NULL AND a.t IS NOT NULL
)
SELECT z.*, l.Borough, l.Zone,
       CASE WHEN z.LocationID IN ({TREATED}) THEN 'Toll zone' WHEN z.LocationID IN ({BOUNDARY}) THEN 'Boundary'
            ELSE l.Borough END AS area
FROM z LEFT JOIN taxi_zones l ON l.LocationID = z.LocationID
""")


ZONE_KPI_CHANGES_SQL = zone_kpi_changes_sql()


def citywide_median_change_sql(min_base_trips: int = MIN_BASE_TRIPS) -> str:
    inner = zone_kpi_changes_sql(min_base_trips)
    return (f"SELECT median(trips_pct) AS trips_pct, median(cost_pct) AS cost_pct, median(speed_pct) AS speed_pct, "
            f"median(pay_hr_pct) AS pay_hr_pct, median(wait_change_min) AS wait_change_min FROM ({inner})")


CITYWIDE_MEDIAN_CHANGE_SQL = citywide_median_change_sql()


def zone_cluster_features_sql(min_base_trips: int = MIN_BASE_TRIPS) -> str:
    inner = zone_kpi_changes_sql(min_base_trips)
    q = ", ".join(f"quantile_cont({f}, 0.01) AS lo_{f}, quantile_cont({f}, 0.99) AS hi_{f}" for f in FEATURES)
    clip = ", ".join(f"least(greatest(z.{f}, q.lo_{f}), q.hi_{f}) AS {f}" for f in FEATURES)
    mom = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
    std = ", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0.0 END AS {f}" for f in FEATURES)
    return f"""
WITH z AS ({inner}), q AS (SELECT {q} FROM z),
c AS (SELECT z.LocationID, {clip} FROM z, q),
m AS (SELECT {mom} FROM c)
SELECT LocationID, {std} FROM c, m
"""


ZONE_CLUSTER_FEATURES_SQL = zone_cluster_features_sql()
