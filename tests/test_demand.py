"""Demand features, the seeded sample and split, and the wait-cost arithmetic, at a low zone threshold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.functions.holidays import holiday_calendar
from cordon.plans import clusters, demand
from cordon.plans.context import Study

MIN_TRIPS = 20


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    s = Study(spark, sf001)
    changes = clusters.zone_kpi_changes_of(s.summary(), s.zone_lookup(), s.zones, min_base_trips=MIN_TRIPS)
    # a fixed labelling for the test: four clusters by zone id
    return changes.withColumn("cluster", (F.col("LocationID") % 4).cast("int")).cache()


@pytest.fixture(scope="module")
def features(spark, sf001, labelled):
    s = Study(spark, sf001)
    panel = demand.zone_hour_panel_of(s.summary(), labelled)
    return demand.demand_features_of(panel, labelled, holiday_calendar(spark, 2025, 2025), s.zones).cache()


def test_features_laws(features):
    pdf = features.toPandas()
    assert len(pdf) > 1000
    per_zone = pdf.assign(e=np.exp(pdf.y)).groupby("LocationID").e.mean()
    assert np.allclose(per_zone, 1.0)
    assert set(pdf.is_weekend) <= {0, 1} and (pdf.is_weekend == (pdf.weekday >= 5)).all()
    assert pdf.borough.between(0, 8).all() and pdf.cluster.notna().all()
    assert pdf.groupby(["LocationID", "trip_date", "hour"]).size().max() == 1


def test_sample_and_split(features):
    n = features.count()
    small = demand.demand_sample_of(features, cap=500)
    again = demand.demand_sample_of(features, cap=500)
    keys = sorted(tuple(r) for r in small.select(*demand.KEYS).collect())
    assert len(keys) == 500 and keys == sorted(tuple(r) for r in again.select(*demand.KEYS).collect())
    assert demand.demand_sample_of(features).count() == n
    split = demand.holdout_split_of(small).toPandas()
    assert (split.split == "train").sum() == round(0.8 * 500) and len(split) == 500


def test_wait_cost_arithmetic(spark, sf001, labelled):
    s = Study(spark, sf001)
    econ = demand.cluster_time_economics_of(s.summary(), labelled).cache()
    filt = demand.opportunity_filter_of(econ).toPandas()
    assert (filt.wait_chg_min > 0).all()
    for col in ("trips_at_risk_k", "margin_musd"):
        assert np.allclose(filt[f"{col}_mid"] / 0.05, filt[f"{col}_low"] / 0.02, equal_nan=True)
        assert np.allclose(filt[f"{col}_high"] / 0.08, filt[f"{col}_low"] / 0.02, equal_nan=True)
    row = filt.iloc[0]
    assert row.trips_at_risk_k_mid == pytest.approx(row.trips_2025_K * row.wait_chg_min * 0.05 * 12 / 11)
    slots = demand.top_driver_slots_of(demand.opportunity_filter_of(econ)).toPandas()
    assert list(slots["rank"]) == list(range(1, min(10, filt.margin_musd_mid.notna().sum()) + 1))
    assert np.allclose(slots.margin_musd_mid, filt.margin_musd_mid.dropna().nlargest(10))
    totals = demand.opportunity_totals_of(demand.opportunity_filter_of(econ)).toPandas().set_index("cluster_name")
    assert totals.loc["TOTAL", "margin_musd_mid"] == pytest.approx(totals.drop("TOTAL").margin_musd_mid.sum())
    clip = demand.opportunity_clip_of(econ).toPandas()
    assert len(clip) == econ.count()
    falling = clip[clip.wait_change_min <= 0]
    assert (falling.opportunity_usd_mid.fillna(0) == 0).all()


def test_zone_hour_panel_matches_sql(spark, sf001):
    from tests.oracle import assert_same, run_sql

    got = demand.zone_hour_panel(spark, sf001, MIN_TRIPS)
    assert_same(got, run_sql(sf001, demand.zone_hour_panel_sql(MIN_TRIPS)), key=list(demand.KEYS), rtol=1e-12, atol=1e-12)


def test_demand_model_and_attributions_on_rows(spark, sf001, monkeypatch):
    from cordon.operators.forecast import BoostParams
    from cordon.plans import attributions
    from cordon.plans.context import Study

    monkeypatch.setattr(demand, "DEMAND_PARAMS", BoostParams(trees=4, depth=3))
    study = demand.DemandStudy(Study(spark, sf001), min_base_trips=60)
    pred, model = study.model()
    test_rows = study.split.filter("split = 'test'").count()
    assert model.getNumTrees == 4 and pred.count() == test_rows > 0
    scores = demand.r2_of(pred).first()
    assert scores.test_rows == test_rows and scores.r2 <= 1
    explained = attributions.tree_attributions(study).toPandas()
    sums = explained.groupby(["LocationID", "trip_date", "hour"]).agg(shap=("shap", "sum"), base=("base_value", "first"))
    joined = sums.join(pred.toPandas().set_index(["LocationID", "trip_date", "hour"]))
    assert ((joined["shap"] + joined["base"] - joined["pred"]).abs() < 1e-6).all()
    ranked = demand.importance_of(attributions.tree_attributions(study)).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, len(demand.FEATURES) + 1))
    curve = demand.dependence_of(attributions.tree_attributions(study)).toPandas()
    hours = explained[explained.feature == "hour_of_day"]
    assert curve["rows"].sum() == len(hours)
    assert (curve["rows"] * curve.mean_shap).sum() == pytest.approx(hours["shap"].sum())


def test_the_sample_is_drawn_from_stored_features(spark, sf001, labelled):
    """Drawing and splitting read the features several times; the summary is read for them once."""
    study = demand.DemandStudy(Study(spark, sf001), labelled=labelled)
    assert "Aggregate" not in study.features._jdf.queryExecution().optimizedPlan().toString()
