"""Dashboard extracts, headline tiles, and the study's end-to-end runs.

``export_dashboard`` writes every extract the dashboard reads; the ``*_analysis``
runs and ``toll_impact_study`` chain the study's stages. Each result is saved with the
months that it is made from and read back as long as those are unchanged, so
``refresh_study`` computes only what a new month changes.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import FORECAST_TRAIN_END, PLACEBO_TEST_END, PLACEBO_TRAIN_END, POLICY_DATE, YOY_WINDOWS, ZONE_WINDOWS
from cordon.operators.forecast import effect_by_year, placebo_scores, weekly_actual_vs_forecast_of
from cordon.operators.summary import FOR_HIRE_SOURCE, TAXI_SOURCE
from cordon.plans import causal, clusters, demand, forecast, reports, trends
from cordon.plans.attributions import tree_attributions
from cordon.plans.context import Study
from cordon.sources.monthly_build import FAILED, UnreadableMonths
from cordon.sources.saved_results import SavedResults
from cordon.sources.storage import keep_small
from cordon.sources.tables import SHAPES, ZONES

log = logging.getLogger("cordon")

TILE_NOTES = {
    1: ("Toll paid on rides", "usd", "Uber, Lyft & yellow taxis, Jan 2025 onward"),
    2: ("Faster traffic", "pct", "Uber trips entering the zone vs uptown Manhattan"),
    3: ("Driver pay per hour", "pct", "Uber trips entering the zone"),
    4: ("Trips into the zone", "pct", "Range across 3 methods: about -3% to -7%"),
    5: ("Driver repositioning upside", "usd", "Annual platform margin (range: low to high assumption)"),
}


def _tile(order: int, value_df: DataFrame) -> DataFrame:
    kpi, fmt, note = TILE_NOTES[order]
    return value_df.select(
        F.lit(order).alias("order"), F.lit(kpi).alias("kpi"), F.col("value").cast("double").alias("value"),
        F.lit(fmt).alias("format"), F.lit(note).alias("note"),
    )


def kpi_tiles_of(monthly_toll: DataFrame, panel: DataFrame, opportunity: DataFrame) -> DataFrame:
    """The five headline tiles, each a one-row aggregate of an earlier result."""
    def panel_value(outcome: str, method: str) -> DataFrame:
        rows = panel.filter((F.col("outcome") == outcome) & (F.col("method") == method))
        return rows.agg(F.first("effect_pct", ignorenulls=True).alias("value"))

    tiles = [
        _tile(1, monthly_toll.agg(F.sum("toll_revenue").alias("value"))),
        _tile(2, panel_value("Traffic speed", "Difference-in-differences")),
        _tile(3, panel_value("Driver pay per hour", "Difference-in-differences")),
        _tile(4, panel_value("Trips", "ML forecast (placebo-adjusted)")),
        _tile(5, opportunity.agg(F.sum("opportunity_usd_mid").alias("value"))),
    ]
    out = tiles[0]
    for t in tiles[1:]:
        out = out.unionByName(t)
    return out


UBER_ONLY = (FOR_HIRE_SOURCE,)
BOTH = (FOR_HIRE_SOURCE, TAXI_SOURCE)
STEPS_AT_A_TIME = 6


class StudyRun:
    """One run of the study: every result is read back if it is current, else made once and saved.

    Leave it with ``with``: the tables that it keeps in memory are then released. What its
    methods return is read from the saved files and stays usable.
    """

    def __init__(self, spark: SparkSession, data_dir: str, min_base_trips: int = clusters.MIN_BASE_TRIPS):
        self.s = Study(spark, data_dir)
        self.min_base_trips = min_base_trips
        self.results = SavedResults(spark, self.s.output())
        self._held: list[DataFrame] = []

    def __enter__(self) -> StudyRun:
        return self

    def __exit__(self, *_) -> None:
        while self._held:
            self._held.pop().unpersist()

    def _hold(self, df: DataFrame) -> DataFrame:
        self._held.append(df.cache())
        return df

    def _hold_small(self, df: DataFrame) -> DataFrame:
        """Hold a table with a row for each day, zone or cluster at most, or for a few kinds of them."""
        self._held.append(keep_small(df))
        return self._held[-1]

    def _saved(self, name: str, make: Callable[[], DataFrame], first: dt.date | None = None, last: dt.date | None = None,
               sources: tuple[str, ...] = UBER_ONLY, order_by: Sequence[str] | None = None, settings: object = None) -> DataFrame:
        """The result ``name``, made from the summary's months from ``first`` to ``last``."""
        key = self.s.inputs_key(name, settings, sources=sources, first=first, last=last)
        return self.results.table(name, key, make, order_by)

    def _side_by_side(self, steps: Sequence[Callable[[], object]]) -> None:
        """Run steps that need no result of each other at the same time.

        After the summary most jobs are short and use a few cores, so one after the other they leave
        the rest idle. Steps that share a result belong into one step, or into a later call.
        """
        self.s.inputs_key()  # builds the summary, which every step reads
        _ = self.summary, self.lookup
        with ThreadPoolExecutor(max_workers=STEPS_AT_A_TIME) as pool:
            list(pool.map(lambda step: step(), steps))

    @functools.cached_property
    def summary(self) -> DataFrame:
        """The stored summary. It isn't held in memory: a result reads only the columns that it needs."""
        return self.s.summary()

    @functools.cached_property
    def lookup(self) -> DataFrame:
        return self._hold(self.s.zone_lookup())

    # before and after -------------------------------------------------------
    @functools.cached_property
    def did_kpis(self) -> DataFrame:
        def make():
            return causal.did_kpis_of(self._hold_small(causal.uptown_panel(self.summary, self.lookup, self.s.zones)))
        return self._saved("did_kpis_uptown.csv", make, causal.DID_START, causal.DID_END)

    # the forecast -----------------------------------------------------------
    @functools.cached_property
    def scored(self) -> tuple[DataFrame, DataFrame]:
        daily = forecast.daily_groups_and_control(self.summary, self.lookup, self.s.zones)
        feats = self._hold(forecast.forecast_features_of(daily, forecast.holiday_calendar(self.s.spark, 2023, 2026)))
        main, placebo = forecast.both_scored(self.s, feats)
        return self._hold_small(main), self._hold_small(placebo)

    @functools.cached_property
    def effects(self) -> DataFrame:
        return self._saved("counterfactual_effect.csv", lambda: effect_by_year(self.scored[0], POLICY_DATE),
                           order_by=["year", "grp"], settings=(forecast.FORECAST_PARAMS, FORECAST_TRAIN_END))

    @functools.cached_property
    def placebo(self) -> DataFrame:
        return self._saved("placebo_metrics.csv", lambda: placebo_scores(self.scored[1], PLACEBO_TRAIN_END, PLACEBO_TEST_END),
                           last=PLACEBO_TEST_END, order_by=["grp"], settings=(forecast.FORECAST_PARAMS, PLACEBO_TRAIN_END))

    @functools.cached_property
    def evidence(self) -> DataFrame:
        """Every estimate for trips entering the zone; the forecast's part is its effect in 2025."""
        def make():
            return forecast.effects_panel_of(self.did_kpis, forecast.placebo_adjusted_of(self.effects, self.placebo))
        return self._saved("tableau/effects_entering_trips.csv", make, last=causal.DID_END, settings=forecast.FORECAST_PARAMS)

    # zones and waits --------------------------------------------------------
    def _of_zones(self, name: str, make: Callable[[], DataFrame], settings: object = None, **kw) -> DataFrame:
        """A result over the two windows in which zones are compared."""
        return self._saved(name, make, ZONE_WINDOWS.before.start, ZONE_WINDOWS.after.end, settings=(self.min_base_trips, settings), **kw)

    @functools.cached_property
    def labelled(self) -> DataFrame:
        def make():
            return clusters.zone_clusters_of(self._hold_small(clusters.zone_kpi_changes_of(
                self.summary, self.lookup, self.s.zones, min_base_trips=self.min_base_trips)))
        return self._of_zones("zone_clusters.csv", make, order_by=["LocationID"])

    @functools.cached_property
    def economics(self) -> DataFrame:
        return self._hold_small(demand.cluster_time_economics_of(self.summary, self.labelled))

    @functools.cached_property
    def opportunity(self) -> DataFrame:
        return self._of_zones("tableau/cluster_time_opportunity.csv", lambda: demand.opportunity_clip_of(self.economics),
                              order_by=["cluster", "time_block"])

    # the dashboard ----------------------------------------------------------
    @functools.cached_property
    def toll_revenue(self) -> DataFrame:
        return self._saved("tableau/monthly_toll_revenue.csv", lambda: reports.monthly_toll_revenue_of(self.summary), sources=BOTH)

    @functools.cached_property
    def tiles(self) -> DataFrame:
        return self._saved("tableau/kpi_tiles.csv", lambda: kpi_tiles_of(self.toll_revenue, self.evidence, self.opportunity),
                           sources=BOTH, order_by=["order"], settings=(self.min_base_trips, forecast.FORECAST_PARAMS))

    def _comparisons(self) -> list[Callable[[], object]]:
        """Steps that compare the time before the toll with that after it."""
        yoy, did = (YOY_WINDOWS.before.start, YOY_WINDOWS.after.end), (causal.DID_START, causal.DID_END)
        return [
            lambda: self.did_kpis,
            lambda: self._saved("did_robustness.csv", lambda: causal.did_robustness_of(self.summary), *did),
            lambda: self._saved("did_trips.csv", lambda: causal.did_trips_of(self.summary), *did),
            lambda: self._saved("event_study.csv", lambda: causal.event_study_of(self.summary), causal.EVENT_START, causal.EVENT_END,
                                order_by=["month"]),
            lambda: self._saved("year_over_year.csv", lambda: reports.year_over_year_of(self.summary), *yoy, sources=BOTH),
            lambda: self._saved("parallel_trends.csv", lambda: trends.parallel_trends_of(self.summary), order_by=["trip_group", "week"]),
            lambda: self._saved("control_comparison.csv",
                                lambda: trends.control_comparison_of(self.summary, self.lookup, zones=self.s.zones),
                                order_by=["control", "week"]),
        ]

    def before_after(self) -> DataFrame:
        """Year-over-year changes, trend indices, both DiD designs, robustness and the event study."""
        self._side_by_side(self._comparisons())
        return self.did_kpis

    def demand_opportunity(self) -> DataFrame:
        """The demand model's importances, and the margin at risk from longer waits."""
        def importance():
            study = demand.DemandStudy(self.s, self.min_base_trips, self.labelled)
            r2 = demand.r2_of(study.model()[0]).first()
            log.info("demand model holdout R squared: %s over %s test rows", r2["r2"], r2["test_rows"])
            return demand.importance_of(tree_attributions(study))
        self._of_zones("shap_importance.csv", importance, demand.DEMAND_PARAMS, order_by=["rank"])
        return self._of_zones("opportunity_filter.csv", lambda: demand.opportunity_filter_of(self.economics))

    def _forecast_extracts(self) -> None:
        """The forecast's effect and its placebo check, then the weekly extract of the same predictions."""
        _ = self.effects, self.placebo
        self._saved("tableau/weekly_actual_vs_forecast.csv", lambda: weekly_actual_vs_forecast_of(self.scored[0], POLICY_DATE),
                    order_by=["week_ending", "series"], settings=(forecast.FORECAST_PARAMS, FORECAST_TRAIN_END))

    def _zone_extracts(self) -> None:
        """The opportunity extract and the zone map, both with the same cluster labels."""
        _ = self.opportunity
        key = self.s.inputs_key("zone map", self.min_base_trips, sources=UBER_ONLY, first=ZONE_WINDOWS.before.start,
                                last=ZONE_WINDOWS.after.end, tables_read=(ZONES, SHAPES))
        self.results.layer("tableau/zone_map.geojson", key, lambda path: clusters.write_zone_map(
            clusters.zone_map_layer_of(self.s.shapes(), self.labelled, self.s.zones), path))

    def _trip_extracts(self) -> list[Callable[[], object]]:
        """Steps that write the extracts made from the summary alone."""
        return [
            lambda: self.toll_revenue,
            lambda: self._saved("tableau/weekly_trips_by_group.csv", lambda: reports.weekly_trips_by_group_of(self.summary),
                                reports.WEEKLY_START, reports.WEEKLY_END, order_by=["week", "trip_group"]),
            lambda: self._saved("tableau/hourly_demand_profile.csv",
                                lambda: reports.hourly_demand_profile_of(self.summary, self.s.zones),
                                reports.PROFILE_START, reports.PROFILE_END, order_by=["area", "day_type", "hour"]),
        ]

    def export(self) -> DataFrame:
        """All dashboard extracts and the zone map; returns the headline tiles."""
        self._side_by_side([self._zone_extracts, self._forecast_extracts, lambda: self.did_kpis, *self._trip_extracts()])
        return self.tiles

    def whole_study(self) -> DataFrame:
        """Every result of the study; returns the headline tiles."""
        def zones():
            self.demand_opportunity()
            self._zone_extracts()
        self._side_by_side([zones, self._forecast_extracts, *self._comparisons(), *self._trip_extracts()])
        return self.tiles


def before_after_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year changes, trend indices, both DiD designs, robustness and the event study."""
    with StudyRun(spark, data_dir) as run:
        return run.before_after()


def demand_opportunity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand model and its attributions, then cluster economics and the margin at risk."""
    with StudyRun(spark, data_dir) as run:
        return run.demand_opportunity()


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard extracts and the zone map; return the headline tiles."""
    with StudyRun(spark, data_dir) as run:
        return run.export()


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline tiles, from the toll revenue, the evidence panel and the opportunity extract."""
    with StudyRun(spark, data_dir) as run:
        return run.tiles


def toll_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study in dependency order: summary, before/after, forecast, demand, dashboard.

    Returns the headline tiles; every other result is written under the study's
    results folder.
    """
    with StudyRun(spark, data_dir) as run:
        return run.whole_study()


def unit_report(study: Study, actions: dict[tuple[str, str], str]) -> DataFrame:
    """One row per source and calendar month from the earliest file to the latest, with the unit's trips.

    Months for which a source has no file say 'no file' and have NULL trips.
    """
    months = sorted(month for _, month in actions)
    span = f"sequence(to_date('{months[0]}-01'), to_date('{months[-1]}-01'), interval 1 month)"
    rows = study.spark.createDataFrame([(*unit, action) for unit, action in sorted(actions.items())], "source string, month string, action string")
    calendar = study.spark.sql(f"SELECT source, date_format(day, 'yyyy-MM') AS month FROM (SELECT explode(array{BOTH}) AS source) "
                               f"LATERAL VIEW explode({span}) AS day")
    trips = study.store.read().groupBy("source", "month").agg(F.sum("trips").alias("trips"))
    out = calendar.join(rows, ["source", "month"], "left").join(trips, ["source", "month"], "left")
    found = F.col("action").isNotNull()
    return out.select("source", "month", F.coalesce("action", F.lit("no file")).alias("action"),
                      F.when(found, F.coalesce("trips", F.lit(0))).cast("bigint").alias("trips"))


def refresh_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in monthly files that arrived since the last run, and bring every dashboard result up to date.

    New months are found from the files' names and only their files are read. Saved results whose
    dates don't reach a new month are read back, and forecast models whose training days are
    unchanged are loaded. Returns what was done with each source and month.
    """
    with StudyRun(spark, data_dir) as run:
        outcomes = run.s.build_months()
        if failed := [u for u in outcomes if u.action == FAILED]:
            raise UnreadableMonths(failed)
        run.export()
        log.info("results written: %s; kept: %s", run.results.written, run.results.kept)
        return unit_report(run.s, {(u.source, u.month): u.action for u in outcomes})
