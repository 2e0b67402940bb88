"""The stored summary table and its incremental, restartable build.

Layout under the store folder::

    data/source=<s>/month=<YYYY-MM>/build=<id>/part-*.parquet   summary rows
    _units/part-*.parquet      commit log: which build of a unit is valid, and the raw files it read
    _inputs/part-*.parquet     listings of the raw files that complete builds have covered

Every write goes to a build of its own, and the commit log, appended after the data write,
says which build of a (source, month) unit is valid: the one committed last. A build that was
cut off is never read, whether its unit was new or being replaced, and a unit rebuilt without
any row is empty. Rows of replaced builds stay until the store's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.operators.summary import FOR_HIRE_SOURCE, TAXI_SOURCE, summarize
from cordon.sources import schemas
from cordon.sources.tables import available_units

UNIT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("build", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),  # UTC
        T.StructField("state", T.StringType()),  # of the raw files read, NULL if they don't name their month
        T.StructField("content", T.StringType()),  # digest of the raw rows, NULL if not asked for
    ]
)
_STORED = T.StructType([*schemas.SUMMARY.fields, T.StructField("build", T.StringType())])
_INPUTS = "listing string"
# State and content of the raw files of a (source, month) unit.
Inputs = dict[tuple[str, str], tuple[str | None, str | None]]


class SummaryStore:
    """A summary table partitioned by source and month, with a unit commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data_path = os.path.join(path, "data")
        self.log_path = os.path.join(path, "_units")

    def _read_or_none(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def units(self) -> DataFrame:
        """Every committed unit with the build committed last and the raw files that it read."""
        log = self._read_or_none(self.log_path, UNIT_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], UNIT_SCHEMA).drop("committed_at")
        last = F.max(F.struct("committed_at", "build", "state", "content")).alias("last")
        return log.groupBy("source", "month").agg(last).select("source", "month", "last.build", "last.state", "last.content")

    def valid_builds(self) -> DataFrame:
        """source, month and build of every committed unit, each with the build committed last."""
        return self.units().select("source", "month", "build")

    def committed_units(self) -> DataFrame:
        """Distinct (source, month) units whose write has committed."""
        return self.valid_builds().select("source", "month")

    def write_rows(self, summary: DataFrame, build: str) -> None:
        """Write summary rows under a build id; they count once their units are committed."""
        # One task per unit: a unit's summary is bounded by its calendar and the zone
        # map (days x hours x companies x zones x groups), so each unit becomes one file.
        (
            summary.select(*schemas.SUMMARY_COLUMNS)
            .withColumn("build", F.lit(build))
            .repartition("source", "month")
            .write.mode("append")
            .partitionBy("source", "month", "build")
            .parquet(self.data_path)
        )

    def write_units(self, summary: DataFrame, units: Iterable[tuple[str, str]], inputs: Inputs | None = None) -> None:
        """Replace the rows of ``units`` with ``summary`` rows, then log the units.

        ``summary`` must hold only rows of those units. Units without rows (a month
        whose trips were all invalid, or whose file is gone) are logged too: they are
        finished and empty. ``inputs`` gives the state and content of each unit's raw files.
        """
        units = sorted(set(units))
        if not units:
            return
        build = uuid.uuid4().hex
        self.write_rows(summary, build)
        self.commit([(*u, build) for u in units], inputs)

    def commit(self, units: Iterable[tuple[str, str, str]], inputs: Inputs | None = None) -> None:
        """Log that these builds of units are valid from now on."""
        now, inputs = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), inputs or {}
        rows = [(s, m, build, now, *inputs.get((s, m), (None, None))) for s, m, build in units]
        self.spark.createDataFrame(rows, UNIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def covers(self, inputs: str) -> bool:
        """Whether a complete build has covered raw files with this listing."""
        seen = self._read_or_none(os.path.join(self.path, "_inputs"), _INPUTS)
        return seen is not None and not seen.filter(F.col("listing") == inputs).isEmpty()

    def mark_covered(self, inputs: str) -> None:
        row = self.spark.createDataFrame([(inputs,)], _INPUTS)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "_inputs"))

    def read(self) -> DataFrame:
        """The stored summary, valid builds only, in the declared column order."""
        data = self._read_or_none(self.data_path, _STORED)
        if data is None:
            return self.spark.createDataFrame([], schemas.SUMMARY)
        # The unit log holds at most (sources x months) units: a bounded broadcast.
        return data.join(F.broadcast(self.valid_builds()), ["source", "month", "build"], "left_semi").select(*schemas.SUMMARY_COLUMNS)


def _units_by_source(units: list[tuple[str, str]], source: str) -> list[str]:
    return sorted(m for s, m in units if s == source)


def build_incremental(
    store: SummaryStore,
    raw_for_hire: DataFrame | None,
    raw_taxi: DataFrame | None,
    months: Iterable[str] | None = None,
    force: bool = False,
    zones: ZoneSets = DEFAULT_ZONES,
    limits: TripLimits = DEFAULT_LIMITS,
) -> list[tuple[str, str]]:
    """Summarise the raw units that are not finished yet, all in one job.

    Units are the (source, month) pairs present in the raw tables, optionally
    restricted to ``months``; months without a raw file are skipped. Finished units
    are skipped unless ``force``, which rebuilds the given months and replaces only
    their rows; a finished unit among them whose raw file is gone becomes empty. Returns the units written; an empty list means nothing was
    missing and nothing changed.
    """
    avail = available_units(raw_for_hire, raw_taxi)
    if force:
        avail = avail.unionByName(store.committed_units()).distinct()
    if months is not None:
        avail = avail.filter(F.col("month").isin(list(months)))
    if not force:
        avail = avail.join(F.broadcast(store.committed_units()), ["source", "month"], "left_anti")
    # Unit keys are metadata (sources x months), small enough to plan with on the driver.
    todo = [(r["source"], r["month"]) for r in avail.collect()]
    if not todo:
        return []
    fh_months = _units_by_source(todo, FOR_HIRE_SOURCE)
    tx_months = _units_by_source(todo, TAXI_SOURCE)
    fh = raw_for_hire.filter(F.col("file_month").isin(fh_months)) if fh_months else None
    tx = raw_taxi.filter(F.col("file_month").isin(tx_months)) if tx_months else None
    store.write_units(summarize(fh, tx, zones, limits), todo)
    return todo
