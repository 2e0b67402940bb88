"""Time-series window operators over short calendar series.

Each window is partitioned by a series key (a trip group, a control, a zone), so a
partition holds one series of at most a few hundred weekly or daily points; the
partition size is set by the calendar, not by the trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, by: Sequence[str], order: str, value: str, before: int = 2, after: int = 1, out: str = "smoothed") -> DataFrame:
    """Mean over the rows ``before`` back to ``after`` ahead, NULL unless all are present.

    The frame is by rows of the series in ``order``; a NULL value or a frame cut
    short at either end of the series gives NULL.
    """
    n = before + after + 1
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-before, after)
    return df.withColumn(out, F.when(F.count(F.col(value)).over(w) == n, F.avg(F.col(value)).over(w)))


def share_of_group(df: DataFrame, by: Sequence[str], value: str, out: str = "share_pct") -> DataFrame:
    """Percent of the group total."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*by))
    return df.withColumn(out, F.lit(100.0) * F.try_divide(F.col(value), total))
