"""Results kept between runs: what counts as current after rebuilds, cuts, new settings and new data."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.config import ZoneSets
from cordon.operators.clustering import kmeans
from cordon.operators.forecast import BoostParams, fit_or_load
from cordon.operators.regression import fe_ols
from cordon.operators.summary import summarize
from cordon.plans import clusters
from cordon.plans.context import Study


@pytest.fixture()
def study(spark, sf0001, scratch_dir):
    """A study over a copy of the raw tables that a test may change."""
    for name in ("fhvhv_trips", "yellow_trips", "taxi_zones", "zone_shapes"):
        os.makedirs(os.path.join(scratch_dir, f"{name}.parquet"))
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet", "all.parquet"))
    return Study(spark, scratch_dir)


def test_cut_off_rebuild_leaves_the_finished_unit(study):
    before = study.summary().filter("month = '2024-03'").agg(F.sum("trips")).first()[0]
    half = summarize(study.raw_for_hire("2024-03").limit(3), None)
    study.store.write_rows(half, "cut off")
    assert study.build() == []
    assert study.store.read().filter("month = '2024-03'").agg(F.sum("trips")).first()[0] == before


def test_month_without_valid_rows_becomes_empty(spark, study):
    assert study.summary().filter("month = '2024-03'").count() > 0
    raw = study.raw_for_hire().withColumn("trip_miles", F.when(F.col("file_month") == "2024-03", -1.0).otherwise(F.col("trip_miles")))
    raw.coalesce(1).write.parquet(os.path.join(study.data_dir, "new"))
    study.raw_for_hire = lambda month=None: spark.read.parquet(os.path.join(study.data_dir, "new"))
    study.raw_taxi = lambda month=None: spark.read.schema("file_month string").parquet(os.path.join(study.data_dir, "yellow_trips.parquet")).limit(0)
    written = study.build(["2024-03"], force=True)
    assert ("fhvhv", "2024-03") in written and ("yellow", "2024-03") in written
    left = study.store.read()
    assert left.filter("month = '2024-03'").count() == 0 and left.filter("month = '2024-04'").count() > 0


def test_finished_summary_is_read_without_raw_files(study):
    rows = study.summary().count()
    again = Study(study.spark, study.data_dir)
    again.raw_for_hire = again.raw_taxi = None  # a call would fail
    assert again.summary().count() == rows


def test_other_zone_lists_have_their_own_summary(spark, study):
    other = Study(spark, study.data_dir, zones=ZoneSets(treated=(1, 2)))
    assert other.store_path != study.store_path and other.output("x") != study.output("x")


def test_model_is_refitted_for_new_rows_and_settings(spark, scratch_dir):
    rows = spark.range(60).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("y"))
    fit = lambda data, trees=2: fit_or_load(data, scratch_dir, BoostParams(trees=trees), ["a"])
    fit(rows)
    fit(rows.orderBy(F.desc("a")))
    assert len(os.listdir(scratch_dir)) == 1
    fit(rows.limit(50))
    assert fit(rows, trees=3).getNumTrees == 3
    assert len(os.listdir(scratch_dir)) == 3


def test_no_term_of_a_collinear_set_is_identified(spark):
    rows = [(d, d // 7, float(g), float(g), float(d % 3 == g), float(d + g)) for d in range(30) for g in range(3)]
    panel = spark.createDataFrame(rows, "day int, week int, a double, b double, c double, y double")
    fit = fe_ols(panel, "y", ["a", "b", "c"], "day", "week")[""]
    assert fit.term("a") == fit.term("b") == (None, None)
    assert fit.term("c")[0] == pytest.approx(0.0, abs=1e-9)
    empty = fe_ols(panel.limit(0), "y", ["a"], "day", "week")[""]
    assert empty.term("a") == (None, None)


@pytest.mark.parametrize("n", [0, 1, 3, 200])
def test_every_zone_and_k_is_returned_at_any_count(spark, n):
    random = np.random.default_rng(n)
    rows = [(i, *map(float, random.normal(size=len(clusters.FEATURES)))) for i in range(n)]
    points = spark.createDataFrame(rows, "LocationID int, " + ", ".join(f"{f} double" for f in clusters.FEATURES))
    labelled = kmeans(points, "LocationID", clusters.FEATURES, [3, 4], restarts=2)
    assert labelled.groupBy("k").count().filter(F.col("count") == n).count() == (2 if n else 0)
    choice = clusters.choose_cluster_count_of(points, ks=[3, 4], restarts=2).toPandas()
    assert len(choice) == 2 and choice["chosen"].sum() == (n > 0)
