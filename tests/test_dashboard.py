"""Dashboard and cluster reports on rows made for the test, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest

from cordon.operators.reshape import top_k_per_group
from cordon.plans import clusters, dashboard, demand
from cordon.sources import schemas


def test_each_tile_takes_its_own_value(spark):
    toll = spark.createDataFrame([("Uber", 100.0), ("Yellow", 20.5), ("Lyft", None)], "company string, toll_revenue double")
    plain, trend, ml = "Difference-in-differences", "DiD + pre-existing trend", "ML forecast (placebo-adjusted)"
    panel = spark.createDataFrame([
        ("Traffic speed", plain, 3.25), ("Traffic speed", trend, 9.0), ("Driver pay per hour", plain, -1.5),
        ("Driver pay per hour", trend, 9.0), ("Trips", plain, 9.0), ("Trips", trend, 9.0), ("Trips", ml, -4.75),
    ], "outcome string, method string, effect_pct double")
    opportunity = spark.createDataFrame([(1.0, 2.0), (None, None), (10.0, 20.0)], "opportunity_usd_low double, opportunity_usd_mid double")
    tiles = dashboard.kpi_tiles_of(toll, panel, opportunity).orderBy("order").collect()
    assert [(t.order, t.kpi, t.value, t.format) for t in tiles] == [
        (1, "Toll paid on rides", 120.5, "usd"), (2, "Faster traffic", 3.25, "pct"), (3, "Driver pay per hour", -1.5, "pct"),
        (4, "Trips into the zone", -4.75, "pct"), (5, "Driver repositioning upside", 22.0, "usd"),
    ]
    assert all(t.note for t in tiles)
    empty = dashboard.kpi_tiles_of(toll.limit(0), panel.limit(0), opportunity.limit(0)).collect()
    assert [t.value for t in empty] == [None] * 5


def _hour(day, hour, zone, trips, fare=10.0, pay=7.0, seconds=600, wait=120, company="Uber"):
    """A summary row in which every trip has these values."""
    row = dict.fromkeys(schemas.SUMMARY_COLUMNS)
    row |= dict(source="fhvhv", month=f"{day:%Y-%m}", trip_date=day, hour=hour, company=company, pu_zone=zone, trip_group="outside",
                trips=trips, sum_base_fare=fare * trips, sum_driver_pay=pay * trips, sum_trip_seconds=seconds * trips,
                sum_wait_seconds=wait * trips, wait_trips=trips)
    return tuple(row.values())


def test_cluster_economics_by_hand(spark):
    before, after = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
    rows = [
        _hour(before, 0, 1, 100, wait=120), _hour(before, 5, 2, 100, wait=240),  # 3 minutes on average
        _hour(after, 3, 1, 150, fare=12.0, pay=8.0, seconds=900, wait=300),  # 5 minutes
        _hour(after, 6, 1, 40, wait=60),  # the next block, without trips before
        _hour(dt.date(2025, 1, 20), 3, 1, 999), _hour(after, 3, 3, 999), _hour(after, 3, 1, 999, company="Lyft"),  # not counted
    ]
    labels = spark.createDataFrame([(1, 1), (2, 1)], "LocationID int, cluster int")
    econ = demand.cluster_time_economics_of(spark.createDataFrame(rows, schemas.SUMMARY), labels)
    night, morning = econ.orderBy("time_block").collect()
    assert (night.cluster, night.cluster_name, night.time_block, night.trips_2025) == (1, "Toll zone", "1 Night (12-6am)", 150)
    assert night.trips_change_pct == pytest.approx(-25.0)
    assert (night.wait_2025_min, night.wait_change_min) == (pytest.approx(5.0), pytest.approx(2.0))
    assert (night.margin_per_trip, night.driver_pay_per_hr) == (pytest.approx(4.0), pytest.approx(32.0))
    assert (morning.trips_2025, morning.trips_change_pct, morning.wait_change_min) == (40, None, None)


ATTRIBUTES = ", ".join(f"{f} double" for f in clusters.FEATURES)


def _zone(zone, trips, cluster, name="", area="Queens"):
    return (zone, trips, *[1.0] * len(clusters.FEATURES), 2.0, area, name, cluster)


@pytest.fixture(scope="module")
def labelled(spark):
    zones = [_zone(161, 900, 1, "Midtown", "Toll zone"), _zone(7, 500, 0, "Astoria"), _zone(8, 500, 0, "Corona"),
             _zone(9, 700, 0, "Bayside"), _zone(10, 100, 0, "Elmhurst")]
    return spark.createDataFrame(zones, f"LocationID int, trips_2024 long, {ATTRIBUTES}, toll_exposure_pct double, area string, "
                                        "Zone string, cluster int")


def test_map_keeps_every_shape(spark, labelled, scratch_dir):
    point = '{"type":"Point","coordinates":[-73.9,40.7]}'
    shapes = [(1, 161, "Midtown"), (2, 7, "Astoria"), (3, 7, "Astoria"), (4, 99, "Rikers Island"), (5, 230, "Times Sq")]
    shapes = spark.createDataFrame([(i, z, n, "Queens", point) for i, z, n in shapes],
                                   "OBJECTID long, LocationID int, zone string, borough string, geometry string")
    layer = clusters.zone_map_layer_of(shapes, labelled)
    assert [(r.OBJECTID, r.cluster_name, r.in_toll_zone, r.trips_2024) for r in layer.orderBy("OBJECTID").collect()] == [
        (1, "Toll zone", "Toll zone", 900), (2, "Growing outer boroughs", "Outside", 500),
        (3, "Growing outer boroughs", "Outside", 500), (4, "Too few trips", "Outside", None), (5, "Too few trips", "Toll zone", None)]
    path = f"{scratch_dir}/map.geojson"
    assert clusters.write_zone_map(layer, path) == 5
    features = json.loads("".join(r.value for r in spark.read.text(path).collect()))["features"]
    assert [f["properties"]["OBJECTID"] for f in features] == [1, 2, 3, 4, 5]
    assert features[3]["properties"]["cluster"] is None and features[0]["geometry"]["type"] == "Point"


def test_busiest_zones_with_ties(labelled):
    top = {r.cluster: r.top_zones for r in clusters.top_zones_per_cluster_of(labelled, 3).collect()}
    assert top == {0: "Bayside, Astoria, Corona", 1: "Midtown"}
    ranked = top_k_per_group(labelled, "cluster", [labelled.trips_2024.desc(), labelled.LocationID], 2)
    assert sorted((r.cluster, r["rank"], r.LocationID) for r in ranked.collect()) == [(0, 1, 9), (0, 2, 7), (1, 1, 161)]


def test_independent_results_are_made_at_the_same_time(spark, sf0001, monkeypatch):
    names, second = [], threading.Event()

    def saved(self, name, *_, **__):
        names.append(name)
        if len(names) > 1:
            second.set()
        assert second.wait(20), f"{name} was alone"

    monkeypatch.setattr(dashboard.StudyRun, "_saved", saved)
    with dashboard.StudyRun(spark, sf0001) as run:
        run.before_after()
    assert sorted(names) == ["control_comparison.csv", "did_kpis_uptown.csv", "did_robustness.csv", "did_trips.csv", "event_study.csv",
                             "parallel_trends.csv", "year_over_year.csv"]
