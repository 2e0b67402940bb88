"""Zone change features and clusters against SQL and brute-force checks."""

from __future__ import annotations

import numpy as np
import pytest

from cordon.operators.clustering import _lloyd, kmeans, silhouettes
from cordon.plans import clusters
from tests.oracle import assert_same, run_sql

# A low threshold so that the small test tables leave enough zones to cluster.
MIN_TRIPS = 20


def test_zone_kpi_changes_matches_sql(spark, sf001):
    got = clusters.zone_kpi_changes(spark, sf001, min_base_trips=MIN_TRIPS)
    assert got.count() > 20
    assert_same(got, run_sql(sf001, clusters.zone_kpi_changes_sql(MIN_TRIPS)), key=["LocationID"], rtol=1e-9, atol=1e-9)


def test_default_threshold_matches_sql(spark, sf001):
    assert_same(clusters.zone_kpi_changes(spark, sf001), run_sql(sf001, clusters.ZONE_KPI_CHANGES_SQL), key=["LocationID"])


def test_medians_and_features_match_sql(spark, sf001):
    med = clusters.citywide_median_change(spark, sf001, MIN_TRIPS)
    assert_same(med, run_sql(sf001, clusters.citywide_median_change_sql(MIN_TRIPS)), rtol=1e-9, atol=1e-9)
    feats = clusters.zone_cluster_features(spark, sf001, MIN_TRIPS)
    assert_same(feats, run_sql(sf001, clusters.zone_cluster_features_sql(MIN_TRIPS)), key=["LocationID"], rtol=1e-9, atol=1e-9)
    pdf = feats.toPandas()
    for f in clusters.FEATURES:
        assert pdf[f].mean() == pytest.approx(0.0, abs=1e-9)
        assert pdf[f].std(ddof=0) == pytest.approx(1.0, abs=1e-9)


def _brute_silhouette(x, lab):
    n = len(x)
    s = []
    for i in range(n):
        own = [j for j in range(n) if lab[j] == lab[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        a = np.mean([np.linalg.norm(x[i] - x[j]) for j in own])
        b = min(
            np.mean([np.linalg.norm(x[i] - x[j]) for j in range(n) if lab[j] == c])
            for c in set(lab) if c != lab[i]
        )
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 5))
    lab = np.array([i % 4 for i in range(40)])
    lab[0] = 9  # a singleton cluster scores 0
    rows = [(int(i), int(lab[i]), *map(float, x[i])) for i in range(40)]
    df = spark.createDataFrame(rows, "LocationID int, cluster int, a double, b double, c double, d double, e double")
    got = silhouettes(df, ["a", "b", "c", "d", "e"]).first()
    assert got.k == 5 and got.zones == 40
    assert got.silhouette == pytest.approx(_brute_silhouette(x, lab), abs=1e-12)


def test_lloyd_reaches_local_optimum():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(loc=c, size=(30, 2)) for c in (0, 5, 10)])
    labels, cost = _lloyd(x, 3, 42)
    centres = np.array([x[labels == j].mean(axis=0) for j in range(3)])
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(axis=1)
    assert np.array_equal(nearest, labels)
    assert cost == pytest.approx(((x - centres[labels]) ** 2).sum())


def test_clusters_are_best_of_restarts(spark, sf001):
    changes = clusters.zone_kpi_changes(spark, sf001, min_base_trips=MIN_TRIPS)
    choice = clusters.choose_cluster_count_of(clusters.zone_cluster_features_of(changes)).toPandas()
    assert sorted(choice.k) == [3, 4, 5, 6, 7] and choice.chosen.sum() == 1
    k = int(choice.loc[choice.chosen, "k"].iloc[0])
    assert choice.loc[choice.chosen, "silhouette"].iloc[0] == choice.silhouette.max()
    labelled = clusters.zone_clusters_of(changes, k).toPandas().sort_values("LocationID")
    feats = clusters.zone_cluster_features_of(changes).toPandas().sort_values("LocationID")
    x = feats[list(clusters.FEATURES)].to_numpy()
    lab = labelled.cluster.to_numpy()
    assert set(lab) == set(range(k))
    centres = np.array([x[lab == j].mean(axis=0) for j in range(k)])
    cost = ((x - centres[lab]) ** 2).sum()
    assert np.array_equal(((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(axis=1), lab)
    best = min(_lloyd(x, k, s)[1] for s in range(100, 120))
    assert cost <= best * 1.01
    # labels are numbered by descending 2024 trips of the cluster
    totals = labelled.groupby("cluster").trips_2024.sum().sort_index().to_numpy()
    assert all(totals[i] >= totals[i + 1] for i in range(len(totals) - 1))


def test_clustering_analysis_reports_every_zone_once(spark, sf001):
    changes = clusters.zone_kpi_changes(spark, sf001, min_base_trips=MIN_TRIPS)
    report = clusters.zone_clustering_analysis(spark, sf001, MIN_TRIPS, k=4).toPandas().sort_values("cluster")
    zones = changes.toPandas().set_index("LocationID")
    assert sorted(z for ids in report.zone_ids for z in ids) == sorted(zones.index)
    labels = {z: c for c, ids in zip(report.cluster, report.zone_ids) for z in ids}
    feats = clusters.zone_cluster_features_of(changes).toPandas()
    whole = _brute_silhouette(feats[list(clusters.FEATURES)].to_numpy(), np.array([labels[z] for z in feats.LocationID]))
    assert (report.silhouette * report.zones).sum() / report.zones.sum() == pytest.approx(whole, abs=1e-9)
    first = report.iloc[0]
    own = zones.loc[list(first.zone_ids)]
    assert first.trips_pct == pytest.approx(own.trips_pct.median())
    assert first.toll_zone == (own.area == "Toll zone").sum()
    assert clusters.zone_clustering_analysis(spark, sf001).count() == 0


def test_kmeans_passes_over_few_partitions(spark):
    """Its steps start a task for each partition, so many small ones are put together first."""
    rows = [(i, *(float((i * (f + 3)) % 7) for f in range(len(clusters.FEATURES)))) for i in range(60)]
    points = spark.createDataFrame(rows, ["LocationID", *clusters.FEATURES]).repartition(40)
    labelled = kmeans(points, "LocationID", clusters.FEATURES, [3], restarts=2)
    assert labelled.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert labelled.count() == 60
