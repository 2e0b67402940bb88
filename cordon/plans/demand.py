"""The demand-timing study: when and where Uber demand sits, and what longer waits cost.

A zone-hour panel of stable zones after the toll feeds a boosted-tree model of
each zone-hour's trips relative to the zone's mean; tree attributions explain it.
Cluster-by-time-of-day economics then price the trips at risk from longer waits
under three loss-rate assumptions.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordon import config
from cordon.config import ZONE_WINDOWS, BeforeAfter, ZoneSets
from cordon.functions.holidays import holiday_calendar
from cordon.operators.forecast import BoostParams, fit_or_load, predict_log, saved_model
from cordon.operators.kpis import label_periods, pct_change, summary_between
from cordon.operators.reshape import recode, top_k, with_total
from cordon.operators.summary import FOR_HIRE_SOURCE
from cordon.operators.zones import airport_flag, toll_zone_flag
from cordon.plans import clusters
from cordon.plans.context import Study
from cordon.plans.sql import SUMMARY_SQL
from cordon.sources.sinks import write_csv
from cordon.sources.storage import cut_lineage, keep_small

PANEL_START, PANEL_END = dt.date(2025, 2, 1), dt.date(2025, 12, 31)
BASE_START, BASE_END = dt.date(2024, 2, 1), dt.date(2024, 12, 31)
FEATURES = ("hour_of_day", "weekday", "is_weekend", "month", "is_holiday", "toll_zone", "airport", "borough", "cluster",
            "avg_trip_miles")
KEYS = ("LocationID", "trip_date", "hour")
SAMPLE_CAP = 600_000
SAMPLE_SEED = 42
TRAIN_SHARE = 0.8
DEMAND_PARAMS = BoostParams(trees=400, learning_rate=0.08, depth=6, row_sample=0.8, column_sample=0.8, seed=42)


def zone_hour_panel_of(summary: DataFrame, changes: DataFrame, company: str = "Uber") -> DataFrame:
    """Trips per (zone, date, hour) after the toll for zones with a change row and 2024 trips.

    ``avg_trip_miles`` is the zone's 2024 miles per trip; ``area`` comes from the
    change table. Both zone tables hold one row per zone: bounded broadcasts.
    """
    rows = summary.filter(F.col("company") == company)
    base = summary_between(rows, BASE_START, BASE_END).groupBy(F.col("pu_zone").alias("LocationID")).agg(
        F.try_divide(F.sum("sum_miles"), F.sum("trips")).alias("avg_trip_miles")
    )
    zones = changes.select("LocationID", "area").join(base, "LocationID")
    panel = summary_between(rows, PANEL_START, PANEL_END).groupBy(
        F.col("pu_zone").alias("LocationID"), "trip_date", "hour"
    ).agg(F.sum("trips").alias("trips"))
    return panel.filter(F.col("trips") > 0).join(F.broadcast(zones), "LocationID").select(
        "LocationID", "trip_date", "hour", "trips", "area", "avg_trip_miles"
    )


def zone_hour_panel(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    changes = clusters.zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    return zone_hour_panel_of(s.summary(), changes)


def demand_features_of(panel: DataFrame, labels: DataFrame, holidays: DataFrame, zones: ZoneSets = config.DEFAULT_ZONES) -> DataFrame:
    """Model features of each zone-hour; ``y = ln(trips / the zone's mean trips)``.

    ``labels`` gives each zone's ``cluster`` (one row per zone, a bounded broadcast).
    """
    mean = F.avg("trips").over(Window.partitionBy("LocationID"))
    hol = holidays.select(F.col("holiday").alias("trip_date")).distinct().withColumn("is_holiday", F.lit(1))
    z = F.col("LocationID")
    out = panel.join(F.broadcast(labels.select("LocationID", "cluster")), "LocationID", "left").join(
        F.broadcast(hol), "trip_date", "left"
    )
    return out.select(
        "LocationID", "trip_date", "hour", "trips",
        F.log(F.col("trips") / mean).alias("y"),
        F.col("hour").alias("hour_of_day"),
        F.weekday("trip_date").alias("weekday"),
        (F.weekday("trip_date") >= 5).cast("int").alias("is_weekend"),
        F.month("trip_date").alias("month"),
        F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int").alias("is_holiday"),
        toll_zone_flag(z, zones).alias("toll_zone"),
        airport_flag(z, zones).alias("airport"),
        recode("area", config.AREA_CODES, config.OTHER_AREA_CODE).cast("int").alias("borough"),
        F.col("cluster").cast("int"),
        "avg_trip_miles",
    )


def _lowest(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Add ``_low``: whether a row is among the ``n`` with the smallest seeded hash of its keys.

    Rows are counted by the hash's upper 16 bits, and only those in the one bucket where the
    count is reached are ranked, so no task holds the table.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS])
    rows = rows.withColumn("_h", order).withColumn("_bucket", F.shiftright("_h", 48))
    edge, left = None, n
    for r in rows.groupBy("_bucket").count().orderBy("_bucket").collect():  # at most 65,536 buckets
        if r["count"] > left:
            edge = r["_bucket"]
            break
        left -= r["count"]
    if edge is None:
        return rows.withColumn("_low", F.lit(True)).drop("_h", "_bucket")
    at_edge = F.row_number().over(Window.orderBy("_h", *KEYS)) <= left
    ranked = rows.filter(F.col("_bucket") == edge).withColumn("_low", at_edge)
    others = rows.filter(F.col("_bucket") != edge).withColumn("_low", F.col("_bucket") < edge)
    return others.unionByName(ranked).drop("_h", "_bucket")


def demand_sample_of(features: DataFrame, cap: int = SAMPLE_CAP, seed: int = SAMPLE_SEED) -> DataFrame:
    """At most ``cap`` rows, without replacement, chosen by a seeded hash of the row keys.

    The rows with the smallest hash are kept (ties by key), so a rerun returns the same rows.
    """
    return _lowest(features, cap, seed).filter("_low").drop("_low")


def holdout_split_of(sample: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Label ``round(train_share * n)`` rows 'train' (by a second seeded hash order), the rest 'test'."""
    n_train = int(round(train_share * sample.count()))
    split = F.when(F.col("_low"), F.lit("train")).otherwise(F.lit("test"))
    return _lowest(sample, n_train, seed + 1).withColumn("split", split).drop("_low")


def _empty(schema: str, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schema)


PRED_SCHEMA = "LocationID int, trip_date date, hour int, y double, pred double"


def demand_model_of(split: DataFrame, model_path: str, key: str | None = None) -> tuple[DataFrame, object | None]:
    """Fit (or load) the boosted-tree demand model on the train rows; predict the test rows."""
    train = split.filter(F.col("split") == "train")
    if train.isEmpty():
        return _empty(PRED_SCHEMA, split.sparkSession), None
    # A zone left unclustered (too few zones to cluster) gets its own cluster code.
    split = split.fillna({"cluster": -1})
    model = fit_or_load(split.filter(F.col("split") == "train"), model_path, DEMAND_PARAMS, FEATURES, key=key)
    test = split.filter(F.col("split") == "test")
    return predict_log(model, test, FEATURES).select(*KEYS, "y", "pred"), model


def r2_of(pred: DataFrame) -> DataFrame:
    """Holdout R squared: ``1 - SSE / SST`` over the test rows, with the row count."""
    m = pred.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean")).withColumn("_one", F.lit(1))
    joined = pred.withColumn("_one", F.lit(1)).join(F.broadcast(m), "_one")
    return joined.agg(
        F.max("n").cast("bigint").alias("test_rows"),
        (F.lit(1.0) - F.try_divide(F.sum((F.col("y") - F.col("pred")) ** 2), F.sum((F.col("y") - F.col("mean")) ** 2))).alias("r2"),
    ).select(F.coalesce("test_rows", F.lit(0).cast("bigint")).alias("test_rows"), "r2")


class DemandStudy:
    """The demand pipeline of one study, each stage built once."""

    def __init__(self, study: Study, min_base_trips: int = clusters.MIN_BASE_TRIPS, labelled: DataFrame | None = None):
        self.s = study
        summary = study.summary()
        if labelled is None:
            changes = clusters.zone_kpi_changes_of(summary, study.zone_lookup(), study.zones, min_base_trips=min_base_trips)
            labelled = keep_small(clusters.zone_clusters_of(keep_small(changes)))
        self.labelled, self.changes = labelled, labelled.drop("cluster")
        panel = zone_hour_panel_of(summary, self.changes)
        hol = holiday_calendar(study.spark, 2025, 2025)
        # Read several times to draw and split the sample; at most a row for each zone and hour.
        self.features = cut_lineage(demand_features_of(panel, self.labelled, hol, study.zones))
        self.split = holdout_split_of(demand_sample_of(self.features)).cache()

    @property
    def models(self) -> str:
        return self.s.output("models", "demand_timing")

    @functools.cached_property
    def key(self) -> str:
        """What the training rows are made from: builds of the summary, zone labels and settings of the sample."""
        labels = sorted((r["LocationID"], r["cluster"]) for r in self.labelled.select("LocationID", "cluster").collect())  # a row a zone
        return self.s.inputs_key(labels, SAMPLE_CAP, SAMPLE_SEED, TRAIN_SHARE, sources=(FOR_HIRE_SOURCE,), first=BASE_START, last=PANEL_END)

    def saved_model(self) -> str:
        """The folder of the demand model, fitted if it isn't saved yet."""
        train = self.split.fillna({"cluster": -1}).filter(F.col("split") == "train")
        return saved_model(train, self.models, DEMAND_PARAMS, FEATURES, key=self.key)

    def model(self):
        return demand_model_of(self.split, self.models, self.key)


def demand_model(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    """Test-row predictions of the demand model (zone clusters from k-means)."""
    return DemandStudy(Study(spark, data_dir), min_base_trips).model()[0]


def demand_model_r2(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    return r2_of(demand_model(spark, data_dir, min_base_trips))


# ---- attributions ----------------------------------------------------------

def importance_of(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, ranked (1 for the largest, ties by name)."""
    imp = attributions.groupBy("feature").agg(F.avg(F.abs("shap")).alias("importance"))
    # One row per feature: a ranking over a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.withColumn("rank", rank.cast("int"))


def dependence_of(attributions: DataFrame, feature: str = "hour_of_day") -> DataFrame:
    """Mean attribution of one feature by its value and the toll-zone flag."""
    rows = attributions.filter(F.col("feature") == feature)
    out = rows.groupBy(F.col("value").cast("int").alias(feature), F.col("toll_zone").cast("int").alias("toll_zone")).agg(
        F.avg("shap").alias("mean_shap"), F.count(F.lit(1)).alias("rows")
    )
    area = F.when(F.col("toll_zone") == 1, F.lit("Toll zone")).otherwise(F.lit("Rest of city"))
    return out.select(feature, "toll_zone", area.alias("area"), "mean_shap", "rows")


def long_features(df: DataFrame, features=FEATURES, keys=KEYS, extra=("toll_zone",)) -> DataFrame:
    """One row per (row, feature) with the feature's value; ``extra`` columns ride along."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    return df.select(*keys, *[F.col(e).alias(f"_{e}") for e in extra], pairs.alias("_p")).select(
        *keys, "_p.feature", "_p.value", *[F.col(f"_{e}").alias(e) for e in extra]
    )


# ---- cluster economics and the cost of longer waits --------------------------

def time_block(hour) -> F.Column:
    """Time-of-day block label of an hour."""
    blocks = config.TIME_BLOCKS
    expr = None
    for i, (start, label) in enumerate(blocks):
        end = blocks[i + 1][0] if i + 1 < len(blocks) else 24
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cluster_time_economics_of(summary: DataFrame, labelled: DataFrame, windows: BeforeAfter = ZONE_WINDOWS,
                              company: str = "Uber") -> DataFrame:
    """Per cluster and time block: 2025 trips and change, wait and wait change, margin and pay per hour."""
    b, a = windows.before, windows.after
    rows = label_periods(summary_between(summary, b.start, a.end).filter(F.col("company") == company), [b, a])
    zl = labelled.select(F.col("LocationID").alias("pu_zone"), "cluster")
    # One row per zone: a bounded broadcast.
    rows = rows.join(F.broadcast(zl), "pu_zone").withColumn("time_block", time_block(F.col("hour")))

    def s(m, p):
        return F.sum(F.when(F.col("period") == p, F.col(m)))

    agg = rows.groupBy("cluster", "time_block").agg(
        s("trips", a.name).alias("t1"), s("trips", b.name).alias("t0"),
        s("sum_wait_seconds", a.name).alias("w1"), s("wait_trips", a.name).alias("n1"),
        s("sum_wait_seconds", b.name).alias("w0"), s("wait_trips", b.name).alias("n0"),
        s("sum_base_fare", a.name).alias("fare1"), s("sum_driver_pay", a.name).alias("pay1"),
        s("sum_trip_seconds", a.name).alias("sec1"),
    )
    wait1 = F.try_divide(F.try_divide(F.col("w1"), F.col("n1")), F.lit(60.0))
    wait0 = F.try_divide(F.try_divide(F.col("w0"), F.col("n0")), F.lit(60.0))
    return agg.select(
        F.col("cluster").cast("int"),
        recode("cluster", config.CLUSTER_NAMES).alias("cluster_name"),
        "time_block",
        F.col("t1").cast("bigint").alias("trips_2025"),
        pct_change(F.col("t1"), F.col("t0")).alias("trips_change_pct"),
        wait1.alias("wait_2025_min"),
        (wait1 - wait0).alias("wait_change_min"),
        F.try_divide(F.col("fare1") - F.col("pay1"), F.col("t1")).alias("margin_per_trip"),
        F.try_divide(F.col("pay1"), F.try_divide(F.col("sec1"), F.lit(3600.0))).alias("driver_pay_per_hr"),
    )


def opportunity_filter_of(econ: DataFrame, rates=config.LOSS_RATES, annualise: float = config.ANNUALISE) -> DataFrame:
    """Trips and margin at risk where waits rose, per loss-rate scenario, by mid margin descending."""
    rows = econ.filter(F.col("wait_change_min") > 0)
    scen = []
    for name, rate in rates.items():
        at_risk = F.col("trips_2025") * F.col("wait_change_min") * F.lit(rate) * F.lit(annualise)
        scen += [(at_risk / F.lit(1e3)).alias(f"trips_at_risk_k_{name}"),
                 (at_risk * F.col("margin_per_trip") / F.lit(1e6)).alias(f"margin_musd_{name}")]
    out = rows.select(
        "cluster", "cluster_name", recode("time_block", config.TIME_BLOCK_SHORT).alias("time_block"),
        (F.col("trips_2025") / F.lit(1e3)).alias("trips_2025_K"),
        F.col("trips_change_pct").alias("trips_chg_pct"), "wait_2025_min",
        F.col("wait_change_min").alias("wait_chg_min"), "margin_per_trip",
        F.col("driver_pay_per_hr").alias("driver_pay_hr"), *scen,
    )
    return out.orderBy(F.col("margin_musd_mid").desc_nulls_last(), "cluster", "time_block")


def opportunity_clip_of(econ: DataFrame, rates=config.LOSS_RATES, annualise: float = config.ANNUALISE) -> DataFrame:
    """Dollar opportunity of every row, falling waits counted as zero (NULL inputs stay NULL)."""
    rising = F.greatest(F.col("wait_change_min"), F.lit(0.0))
    rising = F.when(F.col("wait_change_min").isNotNull(), rising)
    scen = [
        (F.col("trips_2025") * rising * F.lit(rate) * F.lit(annualise) * F.col("margin_per_trip")).alias(f"opportunity_usd_{name}")
        for name, rate in rates.items()
    ]
    return econ.select(*econ.columns, *scen)


def opportunity_totals_of(filtered: DataFrame) -> DataFrame:
    """Margin at risk per cluster name and scenario, plus a TOTAL row (a rollup)."""
    return with_total(filtered, "cluster_name", ["margin_musd_low", "margin_musd_mid", "margin_musd_high"])


def _econ(s: Study, min_base_trips: int) -> DataFrame:
    changes = clusters.zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=min_base_trips)
    return cluster_time_economics_of(s.summary(), clusters.zone_clusters_of(changes))


def cluster_time_economics(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    """Cluster economics by time of day, with k-means zone clusters."""
    return _econ(Study(spark, data_dir), min_base_trips)


def opportunity_filter(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    out = opportunity_filter_of(_econ(s, min_base_trips))
    write_csv(out, s.output("opportunity_filter.csv"))
    return out


def opportunity_clip(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    s = Study(spark, data_dir)
    out = opportunity_clip_of(_econ(s, min_base_trips))
    write_csv(out, s.output("cluster_time_opportunity.csv"), order_by=["cluster", "time_block"])
    return out


def opportunity_totals(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    return opportunity_totals_of(opportunity_filter_of(_econ(Study(spark, data_dir), min_base_trips)))


def top_driver_slots_of(filtered: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cluster and time-of-day slots with the largest margin at risk, ranked from 1."""
    order = [F.desc("margin_musd_mid"), F.col("cluster"), F.col("time_block")]
    top = top_k(filtered.filter(F.col("margin_musd_mid").isNotNull()), order, n)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, "cluster", "cluster_name", "time_block", "trips_2025_K", "wait_chg_min", "margin_per_trip",
                      "driver_pay_hr", "trips_at_risk_k_mid", "margin_musd_mid")


def top_driver_slots(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    return top_driver_slots_of(opportunity_filter_of(_econ(Study(spark, data_dir), min_base_trips)))


def zone_hour_panel_sql(min_base_trips: int = clusters.MIN_BASE_TRIPS) -> str:
    """The zone-hour panel in SQL over the raw tables."""
    changes = clusters.zone_kpi_changes_sql(min_base_trips)
    return f"""
WITH c AS ({changes}),
summary AS ({SUMMARY_SQL}),
b AS (SELECT pu_zone AS LocationID, SUM(sum_miles) / SUM(trips) AS avg_trip_miles FROM summary
      WHERE company = 'Uber' AND trip_date BETWEEN DATE '2024-02-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT p.pu_zone AS LocationID, p.trip_date, p.hour, CAST(SUM(p.trips) AS BIGINT) AS trips, c.area, b.avg_trip_miles
FROM summary p JOIN c ON c.LocationID = p.pu_zone JOIN b ON b.LocationID = p.pu_zone
WHERE p.company = 'Uber' AND p.trip_date BETWEEN DATE '2025-02-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3, 5, 6 HAVING SUM(p.trips) > 0
"""


ZONE_HOUR_PANEL_SQL = zone_hour_panel_sql()
