"""Attributions of the demand model: per-row tree SHAP values and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.operators.attributions import attributions
from cordon.plans import clusters, demand
from cordon.plans.context import Study
from cordon.sources.sinks import write_csv

EXPLAINED_ROWS = 4000
EXPLAIN_SEED = 7


def explained_rows(split: DataFrame, n: int = EXPLAINED_ROWS, seed: int = EXPLAIN_SEED) -> DataFrame:
    """``n`` test rows (all when fewer), the smallest by a seeded hash of the row keys."""
    test = split.filter(F.col("split") == "test").fillna({"cluster": -1})
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in demand.KEYS])
    return test.withColumn("_h", h).orderBy("_h", *demand.KEYS).limit(n).drop("_h")


def tree_attributions(ds: demand.DemandStudy) -> DataFrame:
    """Tree SHAP values of the demand model for the explained rows (empty without a model)."""
    _, model = ds.model()
    if model is None:
        return ds.s.spark.createDataFrame([], "LocationID int, trip_date date, hour int, feature string, "
                                              "value double, shap double, base_value double, toll_zone int")
    return attributions(model.trees, explained_rows(ds.split), demand.FEATURES, demand.KEYS)


def shap_values(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    """Per explained row and feature: the feature's value, its attribution and the base value."""
    ds = demand.DemandStudy(Study(spark, data_dir), min_base_trips)
    return tree_attributions(ds).drop("toll_zone")


def shap_dependence_model(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    """The demand model's mean attribution of the hour of day, by hour, in the toll zone and elsewhere."""
    return demand.dependence_of(tree_attributions(demand.DemandStudy(Study(spark, data_dir), min_base_trips)))


def shap_importance_model(spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS) -> DataFrame:
    """The demand model's features ranked by mean absolute attribution."""
    s = Study(spark, data_dir)
    ds = demand.DemandStudy(s, min_base_trips)
    out = demand.importance_of(tree_attributions(ds)).cache()  # a row for each feature, written and returned
    write_csv(out, s.output("shap_importance.csv"), order_by=["rank"])
    return out
