"""Build the summary from monthly files in groups of months, each with a commit of its own.

Finished groups stay whatever happens afterwards, so a build that stops goes on from the last
group, and a file that can't be read costs its own month only.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cordon.config import DEFAULT_LIMITS, DEFAULT_ZONES, TripLimits, ZoneSets
from cordon.operators.summary import FOR_HIRE_SOURCE, TAXI_SOURCE, summarize
from cordon.sources import schemas
from cordon.sources.monthly_files import MonthFiles, read_months, row_digests
from cordon.sources.summary_store import SummaryStore

log = logging.getLogger("cordon")

RAW_SCHEMAS = {FOR_HIRE_SOURCE: schemas.FOR_HIRE_RAW, TAXI_SOURCE: schemas.TAXI_RAW}
KEPT, BUILT, FAILED = "kept", "built", "failed"
Unit = tuple[str, str]


@dataclass(frozen=True)
class UnitOutcome:
    """What a build did with one (source, month) unit: kept, built or failed, and why it failed."""

    source: str
    month: str
    action: str
    reason: str | None = None


class UnreadableMonths(RuntimeError):
    """Some monthly files could not be read; all other months are finished and stay so."""

    def __init__(self, failed: list[UnitOutcome]):
        super().__init__("; ".join(f"{u.source} {u.month}: {u.reason}" for u in failed))
        self.failed = failed


def _reason(error: Exception) -> str:
    """The message of what lies at the bottom of a failed job."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        text = cause.toString()
    else:
        text = str(error)
    lines = [line.strip() for line in text.splitlines() if line.strip()]
    caused = [line.removeprefix("Caused by: ") for line in lines if line.startswith("Caused by: ")]
    return (caused or lines or [type(error).__name__])[-1 if caused else 0][:300]


class MonthlyBuild:
    """One build of a store from the monthly files of each source."""

    def __init__(self, store: SummaryStore, files: Mapping[str, Mapping[str, MonthFiles]], zones: ZoneSets = DEFAULT_ZONES,
                 limits: TripLimits = DEFAULT_LIMITS, months_per_commit: int = 12, bytes_per_commit: int = 1 << 40,
                 attempts: int = 3, wait_seconds: float = 1.0, track_content: bool = False):
        self.store, self.zones, self.limits = store, zones, limits
        self.files = {(source, month): f for source, months in files.items() for month, f in months.items()}
        self.months_per_commit, self.bytes_per_commit = months_per_commit, bytes_per_commit
        self.attempts, self.wait_seconds, self.track_content = attempts, wait_seconds, track_content

    def run(self, months: Iterable[str] | None = None, force: bool = False) -> list[UnitOutcome]:
        """Build every unit that isn't finished or whose file was replaced since; report on each unit.

        A replaced file whose rows are the same as before (known only if the build before tracked
        content) leaves its unit as it is. ``force`` builds the given months anew.
        """
        wanted = {u: f for u, f in self.files.items() if months is None or u[1] in set(months)}
        # Unit keys are metadata (sources x months), small enough to plan with on the driver.
        done = {(r["source"], r["month"]): r for r in self.store.units().collect()}
        stale = [u for u, f in wanted.items() if force or u not in done or done[u]["state"] not in (None, f.state)]
        contents, failed = self._contents(stale) if self.track_content or any(
            u in done and done[u]["content"] for u in stale) else ({}, {})
        same = [] if force else [u for u in stale if u in done and u in contents and done[u]["content"] == contents[u]]
        if same:
            self.store.commit([(*u, done[u]["build"]) for u in same], self._inputs(same, contents))
        todo = [u for u in stale if u not in same and u not in failed]
        for group in self._groups(todo):
            failed |= self._build_group(group, contents)
        for unit, reason in failed.items():
            log.error("%s %s failed: %s", *unit, reason)
        built = set(todo) - set(failed)
        return [UnitOutcome(*u, FAILED if u in failed else BUILT if u in built else KEPT, failed.get(u)) for u in sorted(wanted)]

    def _groups(self, units: list[Unit]) -> list[list[Unit]]:
        """Units in order of their months, cut where a group has enough months or bytes."""
        groups: list[list[Unit]] = []
        size = 0
        for unit in sorted(units, key=lambda u: (u[1], u[0])):
            months = {m for _, m in groups[-1]} | {unit[1]} if groups else set()
            size += self.files[unit].size
            if not groups or len(months) > self.months_per_commit or size > self.bytes_per_commit:
                groups.append([])
                size = self.files[unit].size
            groups[-1].append(unit)
        return groups

    def _raw(self, units: list[Unit], source: str):
        files = [self.files[u] for u in units if u[0] == source]
        return read_months(self.store.spark, files, RAW_SCHEMAS[source]) if files else None

    def _inputs(self, units: list[Unit], contents: Mapping[Unit, str]) -> dict:
        return {u: (self.files[u].state, contents.get(u)) for u in units}

    def _write(self, units: list[Unit], contents: Mapping[Unit, str]) -> None:
        rows = summarize(self._raw(units, FOR_HIRE_SOURCE), self._raw(units, TAXI_SOURCE), self.zones, self.limits)
        self.store.write_units(rows, units, self._inputs(units, contents))

    def _build_group(self, units: list[Unit], contents: Mapping[Unit, str]) -> dict[Unit, str]:
        """Build units in one job, past those that can't be read. Returns the reasons of those that failed."""
        return self._past_failures(units, lambda some: self._write(some, contents))[1]

    def _open(self, unit: Unit) -> None:
        """Open each file of a unit, which fails at once for one that was cut off."""
        for path in self.files[unit].paths:
            self.store.spark.read.schema(RAW_SCHEMAS[unit[0]]).parquet(path).isEmpty()

    def _past_failures(self, units: list[Unit], task) -> tuple[list, dict[Unit, str]]:
        """Results of a task over all units that can be read, and the reasons of the others.

        If the task fails, it runs again without the units whose files can't be opened. Only if that
        doesn't help, as where a file is broken further inside, does it run on each unit alone.
        """
        failed: dict[Unit, str] = {}
        for _ in range(2):
            try:
                return [task(units)] if units else [], failed
            except (PySparkException, Py4JJavaError) as error:
                log.warning("months %s to %s failed together: %s", units[0][1], units[-1][1], _reason(error))
            unopened = {} if failed else self._each(units, self._open)[1]
            if not unopened:
                break
            failed, units = unopened, [u for u in units if u not in unopened]
        done, bad = self._each(units, lambda unit: task([unit]))
        return list(done.values()), failed | bad

    def _each(self, units: list[Unit], task) -> tuple[dict, dict[Unit, str]]:
        """Results of a task per unit, and the reasons of the units that failed at every attempt."""
        def attempt(unit):
            for tried in range(1, self.attempts + 1):
                try:
                    return task(unit), None
                except (PySparkException, Py4JJavaError) as error:
                    reason = _reason(error)
                    log.warning("%s %s, attempt %d of %d: %s", *unit, tried, self.attempts, reason)
                    time.sleep(self.wait_seconds * tried if tried < self.attempts else 0)
            return None, reason

        # One after the other: two jobs that append to one folder at a time delete each other's unfinished files.
        out = {u: attempt(u) for u in units}
        return {u: r for u, (r, why) in out.items() if why is None}, {u: why for u, (_, why) in out.items() if why is not None}

    def _contents(self, units: list[Unit]) -> tuple[dict[Unit, str], dict[Unit, str]]:
        """The digest of each unit's raw rows, and the reasons of the units that can't be read."""
        contents: dict[Unit, str] = {}
        failed: dict[Unit, str] = {}

        def read(group: list[Unit]) -> dict[Unit, str]:
            out = {u: "0" for u in group}  # a file without rows
            for source in {s for s, _ in group}:
                for r in row_digests(self._raw(group, source)).collect():
                    out[source, r["file_month"]] = r["content"]
            return out

        for group in self._groups(units):
            done, bad = self._past_failures(group, read)
            failed |= bad
            for some in done:
                contents |= some
        return contents, failed
