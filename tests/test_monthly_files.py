"""Monthly files that arrive late, broken or revised, and the results saved between runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cordon.operators.forecast import BoostParams
from cordon.operators.summary import summarize
from cordon.plans import dashboard, forecast, ingest
from cordon.plans.context import Study
from cordon.sources import monthly_build
from cordon.sources.monthly_files import month_files
from cordon.sources.saved_results import SavedResults
from cordon.sources.tables import read_csv, read_for_hire, read_taxi
from tests.oracle import assert_same

MONTHS = ["2023-12", "2024-01", "2024-02", "2024-03"]
TABLES = {"fhvhv": "fhvhv_trips", "yellow": "yellow_trips"}


class Deliveries:
    """A data folder that gets the raw trips one monthly file at a time."""

    def __init__(self, given: str, folder: str):
        self.raw = {s: pq.read_table(os.path.join(given, f"{t}.parquet")) for s, t in TABLES.items()}
        self.folder = folder
        for table in TABLES.values():
            os.makedirs(os.path.join(folder, f"{table}.parquet"))
        for table in ("taxi_zones", "zone_shapes"):
            shutil.copy(os.path.join(given, f"{table}.parquet"), folder)

    def path(self, source: str, month: str) -> str:
        return os.path.join(self.folder, f"{TABLES[source]}.parquet", f"tripdata_{month}.parquet")

    def rows(self, source: str, month: str):
        raw = self.raw[source]
        return raw.filter(pc.equal(raw["file_month"], month))

    def deliver(self, months, sources=tuple(TABLES)):
        for source in sources:
            for month in months:
                pq.write_table(self.rows(source, month), self.path(source, month))


@pytest.fixture()
def files(sf0001, scratch_dir) -> Deliveries:
    return Deliveries(sf0001, scratch_dir)


def _actions(outcomes):
    return {(u.source, u.month): u.action for u in outcomes}


def _expected(spark, folder, months):
    keep = F.col("file_month").isin(list(months))
    return summarize(read_for_hire(spark, folder).filter(keep), read_taxi(spark, folder).filter(keep))


def test_months_come_from_names(spark, scratch_dir):
    table = os.path.join(scratch_dir, "2022-01 trips.parquet")
    os.makedirs(os.path.join(table, "file_month=2024-05"))
    for name in ("trips_2023-02.parquet", "file_month=2024-05/part-00000-1234-12.parquet", "_SUCCESS"):
        open(os.path.join(table, name), "w").close()
    assert list(month_files(spark, table)) == ["2023-02", "2024-05"]
    open(os.path.join(table, "all.parquet"), "w").close()
    assert month_files(spark, table) is None


def test_stopped_build_keeps_its_finished_months(spark, sf0001, files, monkeypatch):
    files.deliver(MONTHS)
    study = Study(spark, files.folder)
    write = monthly_build.MonthlyBuild._write

    def stop_at_third(self, units, contents):
        if units[0][1] == MONTHS[2]:
            raise KeyboardInterrupt
        write(self, units, contents)

    monkeypatch.setattr(monthly_build.MonthlyBuild, "_write", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        study.build_months(months_per_commit=1)
    assert {r.month for r in study.store.committed_units().collect()} == set(MONTHS[:2])
    monkeypatch.undo()
    finished = {tuple(r) for r in study.store.valid_builds().collect()}
    done = _actions(study.build_months())
    assert all(done[s, m] == ("kept" if m in MONTHS[:2] else "built") for s in TABLES for m in MONTHS)
    assert finished <= {tuple(r) for r in study.store.valid_builds().collect()}
    assert_same(study.summary(), _expected(spark, sf0001, MONTHS).toPandas(), atol=1e-6)
    assert study.build() == []


def test_broken_file_leaves_the_other_months_in_one_job(spark, files, monkeypatch):
    files.deliver(MONTHS)
    with open(files.path("yellow", MONTHS[2]), "r+b") as f:  # cut off on purpose
        f.truncate(os.path.getsize(f.name) // 2)
    written, write = [], monthly_build.MonthlyBuild._write
    monkeypatch.setattr(monthly_build.MonthlyBuild, "_write", lambda self, units, contents: written.append(len(units)) or write(self, units, contents))
    outcomes = _actions(Study(spark, files.folder).build_months(wait_seconds=0))
    assert [unit for unit, action in outcomes.items() if action == "failed"] == [("yellow", MONTHS[2])]
    assert written == [8, 7]


def test_broken_file_costs_only_its_month(spark, sf0001, files):
    files.deliver(MONTHS)
    broken = files.path("fhvhv", MONTHS[1])
    with open(broken, "rb") as f:
        half = f.read()[: os.path.getsize(broken) // 2]
    with open(broken, "wb") as f:
        f.write(half)
    study = Study(spark, files.folder)
    first = study.build_months(wait_seconds=0)
    assert [(u.source, u.month) for u in first if u.action == "failed"] == [("fhvhv", MONTHS[1])]
    assert "parquet" in next(u.reason for u in first if u.reason).lower()
    want = _expected(spark, sf0001, MONTHS)
    assert_same(study.store.read(), want.filter(f"source != 'fhvhv' or month != '{MONTHS[1]}'").toPandas(), atol=1e-6)
    with pytest.raises(monthly_build.UnreadableMonths):
        study.summary()
    files.deliver([MONTHS[1]], ["fhvhv"])
    report = ingest.compare_builds(study, first, study.build_months()).collect()
    assert {(r.source, r.month): (r.first_run, r.second_run) for r in report} == {
        (s, m): ("failed", "built") if (s, m) == ("fhvhv", MONTHS[1]) else ("built", "kept") for s in TABLES for m in MONTHS}
    assert_same(study.store.read(), want.toPandas(), atol=1e-6)


def test_revised_months_are_restated_whole(spark, files):
    files.deliver(MONTHS)
    study = Study(spark, files.folder)
    study.build_months(track_content=True)
    before = {(r.source, r.month): r.build for r in study.store.valid_builds().collect()}
    same, changed = files.rows("fhvhv", MONTHS[0]), files.rows("fhvhv", MONTHS[1])
    pq.write_table(same.take(list(range(len(same)))[::-1]), files.path("fhvhv", MONTHS[0]))
    pq.write_table(changed.slice(0, len(changed) - 1), files.path("fhvhv", MONTHS[1]))
    report = {(r.source, r.month): r for r in ingest.restate_revised_months(study).collect()}
    assert {unit: r.changed for unit, r in report.items()} == {("fhvhv", MONTHS[0]): False, ("fhvhv", MONTHS[1]): True}
    assert report["fhvhv", MONTHS[0]].trips_before == report["fhvhv", MONTHS[0]].trips_after > 0
    after = {(r.source, r.month): r.build for r in study.store.valid_builds().collect()}
    assert {u for u in before if before[u] != after[u]} == {("fhvhv", MONTHS[1])}
    assert ingest.restate_revised_months(study).count() == 0


def test_results_are_read_back_while_current(spark, scratch_dir):
    rows = [(1, "Inwood ", dt.date(2025, 1, 5), 0.1 + 0.2), (2, None, None, None), (3, 'a "b",\nc', dt.date(2025, 2, 1), -0.0)]
    df = spark.createDataFrame(rows, "id int, zone string, day date, value double")
    made = []

    def make():
        made.append(1)
        return df

    results = SavedResults(spark, scratch_dir)
    for key, times in (("a", 1), ("a", 1), ("b", 2), ("a", 3)):
        assert sorted(tuple(r) for r in results.table("x.csv", key, make).collect()) == rows
        assert len(made) == times
    df.write.mode("overwrite").csv(os.path.join(scratch_dir, "x.csv"))  # written by another job, without a manifest
    results.table("x.csv", "a", make)
    assert len(made) == 4


def test_refresh_computes_only_what_the_month_changes(spark, sf0001, files, monkeypatch):
    monkeypatch.setattr(forecast, "FORECAST_PARAMS", BoostParams(trees=2, depth=2))
    months = sorted(set(files.raw["fhvhv"]["file_month"].to_pylist()))
    taxi = sorted(set(files.raw["yellow"]["file_month"].to_pylist()))
    files.deliver(months[:-1], ["fhvhv"])
    files.deliver([m for m in taxi if m < months[-1]], ["yellow"])
    dashboard.export_dashboard(spark, files.folder)
    files.deliver(months[-1:], ["fhvhv"])
    read = []
    monkeypatch.setattr(monthly_build, "read_months", lambda *a, f=monthly_build.read_months: read.extend(a[1]) or f(*a))
    with dashboard.StudyRun(spark, files.folder) as run:
        actions = _actions(run.s.build_months())
        assert {f.month for f in read} == {months[-1]} and actions["fhvhv", months[-1]] == "built"
        run.export()
        assert "tableau/effects_entering_trips.csv" in run.results.kept and "tableau/monthly_toll_revenue.csv" in run.results.written
        results, output = run.results.kept + run.results.written, run.s.output
    report = {(r.source, r.month): r for r in dashboard.refresh_study(spark, files.folder).collect()}
    assert len(report) == 2 * len(months) and all(r.action == "kept" for unit, r in report.items() if unit != ("yellow", months[-1]))
    assert tuple(report["yellow", months[-1]])[2:] == (("no file", None) if months[-1] not in taxi else ("kept", report["yellow", months[-1]].trips))
    with dashboard.StudyRun(spark, sf0001) as afresh:
        afresh.export()
        for name in results:
            if name.endswith(".csv"):
                assert_same(read_csv(spark, output(name)), read_csv(spark, afresh.s.output(name)).toPandas(), rtol=1e-9, atol=1e-6)
