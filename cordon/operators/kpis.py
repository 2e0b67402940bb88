"""Re-aggregation of the summary and ratio-of-sums KPIs.

KPIs are always ratios of sums over the rows of a group, never means of per-row
ratios; a NULL or zero denominator gives NULL (``try_divide``), never an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "trips", "sum_miles", "sum_trip_seconds", "sum_rider_cost", "sum_base_fare",
    "sum_driver_pay", "sum_tips", "sum_cbd_fee", "tolled_trips", "sum_wait_seconds", "wait_trips",
)


def _hours(seconds: Column) -> Column:
    return F.try_divide(seconds, F.lit(3600.0))


def kpi_formulas() -> dict[str, Column]:
    """KPI name to its ratio-of-sums expression over summary measure columns."""
    return {
        "avg_cost": F.try_divide(F.col("sum_rider_cost"), F.col("trips")),
        "mph": F.try_divide(F.col("sum_miles"), _hours(F.col("sum_trip_seconds"))),
        "pay_hr": F.try_divide(F.col("sum_driver_pay"), _hours(F.col("sum_trip_seconds"))),
        "wait_min": F.try_divide(F.try_divide(F.col("sum_wait_seconds"), F.col("wait_trips")), F.lit(60.0)),
        "base_fare": F.try_divide(F.col("sum_base_fare"), F.col("trips")),
        "avg_trip_miles": F.try_divide(F.col("sum_miles"), F.col("trips")),
        "margin_per_trip": F.try_divide(F.col("sum_base_fare") - F.col("sum_driver_pay"), F.col("trips")),
        "toll_per_trip": F.try_divide(F.col("sum_cbd_fee"), F.col("trips")),
    }


def measure_sums(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Sum of each additive measure, under its own name."""
    return [F.sum(m).alias(m) for m in measures]


def kpi_columns(metrics: Sequence[str]) -> list[Column]:
    f = kpi_formulas()
    return [f[m].alias(m) for m in metrics]


def kpis(
    summary: DataFrame,
    by: Sequence[str | Column],
    metrics: Sequence[str] = ("avg_cost", "mph", "pay_hr", "wait_min"),
    keep_sums: bool = False,
) -> DataFrame:
    """Re-aggregate the summary to ``by`` and derive KPIs as ratios of sums.

    The result carries ``trips`` and the requested KPIs (and every measure sum
    with ``keep_sums``).
    """
    agg = summary.groupBy(*by).agg(*measure_sums())
    keys = [F.col(f"`{c}`") for c in agg.columns[: len(by)]]
    extra = [F.col(m) for m in MEASURES if m != "trips"] if keep_sums else []
    return agg.select(*keys, F.col("trips"), *kpi_columns(metrics), *extra)


def summary_between(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Summary rows with ``trip_date`` in ``[start, end]``.

    The matching ``month`` range is added so that a stored summary partitioned by
    month reads only those months' files.
    """
    m0, m1 = start.strftime("%Y-%m"), end.strftime("%Y-%m")
    return summary.filter(
        (F.col("month") >= F.lit(m0)) & (F.col("month") <= F.lit(m1))
        & F.col("trip_date").between(F.lit(start), F.lit(end))
    )


def label_periods(df: DataFrame, windows: Sequence, date_col: str = "trip_date", label: str = "period") -> DataFrame:
    """Keep rows inside any of the named inclusive date windows and label them."""
    d = F.col(date_col)
    expr = None
    for w in windows:
        cond = d.between(F.lit(w.start), F.lit(w.end))
        expr = F.when(cond, F.lit(w.name)) if expr is None else expr.when(cond, F.lit(w.name))
    return df.withColumn(label, expr).filter(F.col(label).isNotNull())


def pair_periods(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    period_col: str = "period",
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Before and after values of each key side by side, keys in both periods only.

    One aggregation instead of a self-join: ``<value>_before`` and ``<value>_after``.
    """
    aggs = []
    for v in values:
        aggs.append(F.max(F.when(F.col(period_col) == before, F.col(v))).alias(f"{v}_{before}"))
        aggs.append(F.max(F.when(F.col(period_col) == after, F.col(v))).alias(f"{v}_{after}"))
    aggs.append(F.count_if(F.col(period_col) == before).alias("_n_before"))
    aggs.append(F.count_if(F.col(period_col) == after).alias("_n_after"))
    out = df.groupBy(*keys).agg(*aggs)
    return out.filter((F.col("_n_before") > 0) & (F.col("_n_after") > 0)).drop("_n_before", "_n_after")


def pct_change(after: Column, before: Column) -> Column:
    """``100 * (after / before - 1)``; NULL when either is NULL or before is 0."""
    return F.lit(100.0) * (F.try_divide(after, before) - F.lit(1.0))
