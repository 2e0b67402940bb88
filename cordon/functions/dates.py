"""Date and time column functions.

Timestamps are local wall-clock times without a zone (``timestamp_ntz``), so these
helpers never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp (its second, truncated)."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_(ts))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, both truncated to the second first.

    This counts second boundaries crossed, as SQL engines' ``date_diff('second')`` does.
    """
    return epoch_second(end) - epoch_second(start)


def month_start(month: str | Column) -> Column:
    """First day of a ``YYYY-MM`` month key; NULL when the key is malformed."""
    return F.try_to_date(col_(month), "yyyy-MM")


def month_key(d: str | Column) -> Column:
    """``YYYY-MM`` key of a date or timestamp."""
    return F.date_format(col_(d), "yyyy-MM")


def in_month(ts: str | Column, month: str | Column) -> Column:
    """True when ``ts`` lies in ``[first day of month, first day of next month)``."""
    return F.trunc(F.to_date(col_(ts)), "MM") == month_start(month)


def week_ending(d: str | Column) -> Column:
    """The Sunday on or after a date (the label of a Monday-Sunday week)."""
    return F.date_add(F.trunc(col_(d), "week"), 6)


def weekday(d: str | Column) -> Column:
    """Day of week, Monday 0 through Sunday 6."""
    return F.weekday(col_(d))
