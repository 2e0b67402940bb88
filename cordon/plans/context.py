"""A study run: where the raw tables are, the configuration, and the shared summary.

Every query of the study goes through one ``Study``: it reads the raw tables of a
data folder with their declared schemas and keeps the hourly summary in a store
under the session's shared folder. The first query that needs the summary builds
the missing (source, month) units; later queries (and later runs over the same
data folder) read the stored table, pruned to the months they need.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession

from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.operators.summary import FOR_HIRE_SOURCE, TAXI_SOURCE
from cordon.sources import storage, tables
from cordon.sources.monthly_build import BUILT, FAILED, MonthlyBuild, UnitOutcome, UnreadableMonths
from cordon.sources.monthly_files import MonthFiles, month_files
from cordon.sources.summary_store import SummaryStore, build_incremental


def _tag(*parts: object) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:12]


class Study:
    """Inputs, configuration and shared intermediates of one study."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        zones: ZoneSets = DEFAULT_ZONES,
        limits: TripLimits = DEFAULT_LIMITS,
        store_path: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.zones = zones
        self.limits = limits
        # Other data, zone lists or limits give other results, so each combination has folders of its own.
        place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
        self.tag = _tag(place, dataclasses.asdict(zones), dataclasses.asdict(limits))
        self.store_path = store_path or storage.output_path(spark, "summary", self.tag)
        self._summary: DataFrame | None = None
        self._builds: list[tuple] | None = None

    # raw inputs -------------------------------------------------------------
    def raw_for_hire(self, month: str | None = None) -> DataFrame:
        return tables.read_for_hire(self.spark, self.data_dir, month)

    def raw_taxi(self, month: str | None = None) -> DataFrame:
        return tables.read_taxi(self.spark, self.data_dir, month)

    def zone_lookup(self) -> DataFrame:
        return tables.read_zones(self.spark, self.data_dir)

    def shapes(self) -> DataFrame:
        return tables.read_shapes(self.spark, self.data_dir)

    # the summary ------------------------------------------------------------
    @property
    def store(self) -> SummaryStore:
        return SummaryStore(self.spark, self.store_path)

    def monthly_files(self) -> dict[str, dict[str, MonthFiles]] | None:
        """The files of each source and month; None if a raw table doesn't lie in monthly files."""
        found = {source: month_files(self.spark, tables.table_path(self.data_dir, name))
                 for source, name in ((FOR_HIRE_SOURCE, tables.FOR_HIRE), (TAXI_SOURCE, tables.TAXI))}
        return None if None in found.values() else found

    def build_months(self, months: list[str] | None = None, force: bool = False, **options) -> list[UnitOutcome]:
        """Bring the store up to date with the monthly files; what was done with each unit.

        Months that can't be read are reported, and all others are finished. ``options`` are those
        of ``MonthlyBuild``.
        """
        outcomes = MonthlyBuild(self.store, self.monthly_files() or {}, self.zones, self.limits, **options).run(months, force)
        if any(u.action == BUILT for u in outcomes):
            self._summary = None
        return outcomes

    def build(self, months: list[str] | None = None, force: bool = False) -> list[tuple[str, str]]:
        """Summarise missing (or, with ``force``, the given) months into the store.

        Monthly files are found by name and committed in groups of months; if some can't be read,
        all others are finished before this raises ``UnreadableMonths``. Other tables are
        summarised in one job, and read only if their listing differs from that of every complete build.
        """
        if self.monthly_files():
            outcomes = self.build_months(months, force)
            if failed := [u for u in outcomes if u.action == FAILED]:
                raise UnreadableMonths(failed)
            return [(u.source, u.month) for u in outcomes if u.action == BUILT]
        whole = months is None and not force
        paths = [tables.table_path(self.data_dir, name) for name in (tables.FOR_HIRE, tables.TAXI)]
        inputs = _tag([storage.listing(self.spark, path) for path in paths])
        if whole and self.store.covers(inputs):
            return []
        written = build_incremental(
            self.store, self.raw_for_hire(), self.raw_taxi(), months, force, self.zones, self.limits
        )
        if whole:
            self.store.mark_covered(inputs)
        if written:
            self._summary = None
        return written

    def summary(self) -> DataFrame:
        """The complete hourly summary, built where missing, read from the store."""
        if self._summary is None:
            self.build()
            self._summary, self._builds = self.store.read(), None
        return self._summary

    def inputs_key(self, *settings: object, sources: tuple[str, ...] = (FOR_HIRE_SOURCE, TAXI_SOURCE),
                   first: dt.date | None = None, last: dt.date | None = None, tables_read: tuple[str, ...] = (tables.ZONES,)) -> str:
        """A key that changes when anything changes that a result over these dates is made from.

        That is the builds of the summary's units in the months from ``first`` to ``last`` (None: open),
        the files of the small tables, and the settings.
        """
        self.summary()
        if self._builds is None:
            self._builds = sorted(tuple(r) for r in self.store.valid_builds().collect())  # sources x months
        low, high = f"{first:%Y-%m}" if first else "", f"{last:%Y-%m}" if last else "9999"
        builds = [b for b in self._builds if b[0] in sources and low <= b[1] <= high]
        files = [storage.listing(self.spark, tables.table_path(self.data_dir, t)) for t in tables_read]
        return _tag(builds, files, repr(settings))

    def output(self, *parts: str) -> str:
        """A result location for this study under the shared folder."""
        return storage.output_path(self.spark, "results", self.tag, *parts)
