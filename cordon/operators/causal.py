"""Difference-in-differences and event-study designs on a daily group panel.

The panel has one row per (trip_date, grp) with a log outcome. Treated groups get
their own weekday terms (the control has none); date effects are absorbed; errors
are clustered by Monday-Sunday week. Nuisance terms come first in the design so
that when a treatment term is collinear with them, the treatment term is the one
reported as not identified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.config import POLICY_DATE, TREATED_GROUPS
from cordon.operators.regression import Fit, effect_row, fe_ols

TREND_ORIGIN = dt.date(2024, 1, 1)


def weekday_terms(groups: Sequence[str] = TREATED_GROUPS) -> dict[str, F.Column]:
    """One indicator per (treated group, weekday Monday 0)."""
    g, wd = F.col("grp"), F.weekday("trip_date")
    return {
        f"dow_{grp}_{d}": ((g == F.lit(grp)) & (wd == d)).cast("double")
        for grp in groups for d in range(7)
    }


def post_terms(policy_date: dt.date = POLICY_DATE, groups: Sequence[str] = TREATED_GROUPS) -> dict[str, F.Column]:
    """``<group>_post``: the row's group is that group and the date is on or after the policy date."""
    return {
        f"{grp}_post": ((F.col("grp") == F.lit(grp)) & (F.col("trip_date") >= F.lit(policy_date))).cast("double")
        for grp in groups
    }


def trend_terms(origin: dt.date = TREND_ORIGIN, groups: Sequence[str] = TREATED_GROUPS) -> dict[str, F.Column]:
    """``<group>_trend``: the group's indicator times years since ``origin``."""
    t = F.datediff("trip_date", F.lit(origin)) / F.lit(365.0)
    return {f"{grp}_trend": F.when(F.col("grp") == F.lit(grp), t).otherwise(F.lit(0.0)) for grp in groups}


def month_terms(months: Sequence[dt.date], reference: dt.date, control: str = "control") -> dict[str, F.Column]:
    """``m_YYYY_MM``: a treated row (any group but the control) in that month; reference omitted."""
    m = F.trunc("trip_date", "MM")
    treated = F.col("grp") != F.lit(control)
    return {
        f"m_{d:%Y_%m}": (treated & (m == F.lit(d))).cast("double")
        for d in months if d != reference
    }


def design(panel: DataFrame, terms: dict[str, F.Column]) -> DataFrame:
    """Add the design columns and the week cluster key."""
    return panel.withColumns(terms).withColumn("week", F.trunc("trip_date", "week"))


def did_fits(
    panel: DataFrame,
    outcome: str = "y",
    trends: bool = False,
    policy_date: dt.date = POLICY_DATE,
    model: str | None = None,
) -> tuple[dict[str, Fit], list[str]]:
    """Fit the DiD: group-post terms, group-by-weekday terms, optional group trends, date effects."""
    nuisance = weekday_terms()
    if trends:
        nuisance.update(trend_terms())
    effects = post_terms(policy_date)
    d = design(panel, {**nuisance, **effects})
    names = list(nuisance) + list(effects)
    return fe_ols(d, outcome, names, "trip_date", "week", model=model), names


EFFECT_SCHEMA = T.StructType(
    [
        T.StructField("trip_group", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("effect_pct", T.DoubleType()),
        T.StructField("ci_low_pct", T.DoubleType()),
        T.StructField("ci_high_pct", T.DoubleType()),
    ]
)


def effect_table(spark: SparkSession, fit: Fit, groups: Sequence[str] = TREATED_GROUPS) -> DataFrame:
    """One row per treated group: coefficient, clustered error, p-value and percent effect."""
    rows = []
    for g in groups:
        e = effect_row(*fit.term(f"{g}_post"))
        rows.append((g, e["coef"], e["se"], e["p_value"], e["effect_pct"], e["ci_low_pct"], e["ci_high_pct"]))
    return spark.createDataFrame(rows, EFFECT_SCHEMA)
