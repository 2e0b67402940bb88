"""Written files read back: CSV extracts and the GeoJSON layer."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cordon.sources.sinks import write_csv, write_geojson
from cordon.sources.storage import keep_small
from cordon.sources.tables import read_csv


def test_csv_reads_back_in_order_and_rounded(spark, scratch_dir):
    rows = [(2, 'Inwood, "upper"', 1.25), (1, None, None), (3, "Chelsea", -0.125)]
    path = os.path.join(scratch_dir, "zones.csv")
    assert write_csv(spark.createDataFrame(rows, "id int, zone string, change double"), path, order_by=["id"], digits=1) == 3
    back = [tuple(r) for r in read_csv(spark, path, "id int, zone string, change double").collect()]
    assert sorted(back) == [(1, None, None), (2, 'Inwood, "upper"', 1.3), (3, "Chelsea", -0.1)]
    written = next(f for f in os.listdir(path) if f.endswith(".csv"))
    with open(os.path.join(path, written)) as f:
        assert [line[:2] for line in f] == ["id", "1,", "2,", "3,"]


def test_layer_is_one_feature_collection(spark, scratch_dir):
    point = '{"type":"Point","coordinates":[-73.9,40.7]}'
    path = os.path.join(scratch_dir, "map.geojson")
    layer = spark.createDataFrame([(2, 'Flat "iron"', point), (1, None, None)], "OBJECTID int, zone string, geometry string")
    assert write_geojson(layer, path, collection=True, order_by=["OBJECTID"]) == 2
    body = json.loads("".join(r.value for r in spark.read.text(path).collect()))
    assert body == {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "geometry": None, "properties": {"OBJECTID": 1, "zone": None}},
            {"type": "Feature", "geometry": json.loads(point), "properties": {"OBJECTID": 2, "zone": 'Flat "iron"'}},
        ],
    }


def test_small_table_is_kept_in_one_partition(spark):
    days = keep_small(spark.range(90).repartition(30).groupBy((F.col("id") % 30).alias("day")).count())
    assert days.rdd.getNumPartitions() == 1
    assert {tuple(r) for r in days.collect()} == {(day, 3) for day in range(30)}
    days.unpersist()
