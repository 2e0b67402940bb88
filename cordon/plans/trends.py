"""Weekly trend indices: parallel trends and the choice of control group.

Weekly series are short (one point per week of the study), so each window runs
over one series per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import TREATED_GROUPS
from cordon.operators.kpis import summary_between
from cordon.operators.series import rolling_mean
from cordon.operators.zones import flag_zones
from cordon.plans.context import Study
from cordon.plans.explore import uptown_control_zones_of
from cordon.plans.sql import UPTOWN_CONTROL_ZONES_SQL, with_summary

TREND_START, TREND_END = dt.date(2023, 1, 9), dt.date(2026, 7, 27)
BASE_YEAR = 2024


def _weekly(summary: DataFrame, company: str, start: dt.date, end: dt.date) -> DataFrame:
    rows = summary_between(summary, start, end - dt.timedelta(days=1)).filter(F.col("company") == company)
    return rows.withColumn("week", F.trunc("trip_date", "week"))


def parallel_trends_of(summary: DataFrame, company: str = "Uber", start: dt.date = TREND_START,
                       end: dt.date = TREND_END, base_year: int = BASE_YEAR, control: str = "outside") -> DataFrame:
    """Weekly index of each treated group relative to the control group's index, smoothed.

    ``index`` is 100 x weekly trips over the group's mean weekly trips in base-year
    weeks; ``relative`` is 100 x index over the control's index that week;
    ``smoothed`` averages relative over the two weeks before to one after.
    """
    groups = [*TREATED_GROUPS, control]
    weekly = (
        _weekly(summary, company, start, end).filter(F.col("trip_group").isin(groups))
        .groupBy("week", "trip_group").agg(F.sum("trips").alias("trips"))
    )
    # One row per week with any of the groups, one column per group (absent as NULL).
    wide = weekly.groupBy("week").pivot("trip_group", groups).agg(F.first("trips"))
    in_base = F.year("week") == base_year
    means = wide.agg(*[F.avg(F.when(in_base, F.col(g))).alias(g) for g in groups])
    idx = wide.select(
        "week",
        *[F.col(g).alias(f"t_{g}") for g in groups],
        *[(F.lit(100.0) * F.try_divide(F.col(g), means.select(g).scalar())).alias(f"i_{g}") for g in groups],
    )
    long = idx.select(
        "week",
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("trip_group"), F.col(f"t_{g}").alias("trips"), F.col(f"i_{g}").alias("index"))
            for g in TREATED_GROUPS
        ])).alias("s"),
        F.col(f"i_{control}").alias("control_index"),
    ).select("week", "s.trip_group", "s.trips", "s.index", "control_index")
    rel = long.withColumn("relative", F.lit(100.0) * F.try_divide(F.col("index"), F.col("control_index")))
    return rolling_mean(rel, ["trip_group"], "week", "relative").select(
        "week", "trip_group", "trips", "index", "relative", "smoothed"
    )


def parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return parallel_trends_of(Study(spark, data_dir).summary())


_SMOOTH = """CASE WHEN COUNT({v}) OVER w = 4 THEN AVG({v}) OVER w END"""

PARALLEL_TRENDS_SQL = with_summary(f"""
, wk AS (
  SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week, trip_group, CAST(SUM(trips) AS BIGINT) AS trips
  FROM summary WHERE company = 'Uber' AND trip_date >= DATE '2023-01-09' AND trip_date < DATE '2026-07-27'
    AND trip_group IN ('inside', 'entering', 'exiting', 'outside')
  GROUP BY 1, 2
), weeks AS (SELECT DISTINCT week FROM wk),
base AS (SELECT trip_group, AVG(trips) AS m FROM wk WHERE year(week) = 2024 GROUP BY 1),
grid AS (
  SELECT w.week, g.trip_group, wk.trips, 100.0 * wk.trips / b.m AS idx
  FROM weeks w CROSS JOIN (VALUES ('inside'), ('entering'), ('exiting'), ('outside')) g(trip_group)
  LEFT JOIN wk ON wk.week = w.week AND wk.trip_group = g.trip_group
  LEFT JOIN base b ON b.trip_group = g.trip_group
), rel AS (
  SELECT t.week, t.trip_group, t.trips, t.idx AS "index", 100.0 * t.idx / o.idx AS relative
  FROM grid t JOIN grid o ON o.week = t.week AND o.trip_group = 'outside'
  WHERE t.trip_group <> 'outside'
)
SELECT week, trip_group, trips, "index", relative, {_SMOOTH.format(v='relative')} AS smoothed
FROM rel WINDOW w AS (PARTITION BY trip_group ORDER BY week ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
""")

CONTROLS = ("vs all outside", "vs uptown Manhattan")


def control_comparison_of(summary: DataFrame, lookup: DataFrame, company: str = "Uber", start: dt.date = TREND_START,
                          end: dt.date = TREND_END, base_year: int = BASE_YEAR, zones=None) -> DataFrame:
    """Weekly treated trips over each candidate control, indexed to the base year and smoothed."""
    from cordon.config import DEFAULT_ZONES

    zones = zones or DEFAULT_ZONES
    uptown = uptown_control_zones_of(lookup, zones)
    rows = flag_zones(_weekly(summary, company, start, end), "pu_zone", uptown, "is_uptown")
    g = F.col("trip_group")
    weekly = rows.groupBy("week").agg(
        F.sum(F.when(g.isin(list(TREATED_GROUPS)), F.col("trips"))).alias("zone"),
        F.sum(F.when(g == "outside", F.col("trips"))).alias("all_outside"),
        F.sum(F.when((g == "outside") & F.col("is_uptown"), F.col("trips"))).alias("uptown"),
    )
    long = weekly.select(
        "week",
        F.explode(F.array(
            F.struct(F.lit(CONTROLS[0]).alias("control"), F.try_divide(F.col("zone"), F.col("all_outside")).alias("ratio")),
            F.struct(F.lit(CONTROLS[1]).alias("control"), F.try_divide(F.col("zone"), F.col("uptown")).alias("ratio")),
        )).alias("s"),
    ).select("week", "s.control", "s.ratio")
    base = long.groupBy("control").agg(F.avg(F.when(F.year("week") == base_year, F.col("ratio"))).alias("base"))
    # One row per control: a bounded broadcast.
    indexed = long.join(F.broadcast(base), "control").withColumn(
        "index", F.lit(100.0) * F.try_divide(F.col("ratio"), F.col("base"))
    )
    return rolling_mean(indexed, ["control"], "week", "index").select("week", "control", "ratio", "index", "smoothed")


def control_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return control_comparison_of(s.summary(), s.zone_lookup(), zones=s.zones)


CONTROL_COMPARISON_SQL = with_summary(f"""
, up AS ({UPTOWN_CONTROL_ZONES_SQL}),
wk AS (
  SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week,
         SUM(trips) FILTER (WHERE trip_group IN ('inside', 'entering', 'exiting')) AS zone,
         SUM(trips) FILTER (WHERE trip_group = 'outside') AS all_outside,
         SUM(trips) FILTER (WHERE trip_group = 'outside' AND pu_zone IN (SELECT LocationID FROM up)) AS uptown
  FROM summary WHERE company = 'Uber' AND trip_date >= DATE '2023-01-09' AND trip_date < DATE '2026-07-27'
  GROUP BY 1
), r AS (
  SELECT week, 'vs all outside' AS control, zone / NULLIF(all_outside, 0) AS ratio FROM wk
  UNION ALL SELECT week, 'vs uptown Manhattan', zone / NULLIF(uptown, 0) FROM wk
), i AS (
  SELECT r.week, r.control, r.ratio, 100.0 * r.ratio / b.m AS "index"
  FROM r JOIN (SELECT control, AVG(ratio) FILTER (WHERE year(week) = 2024) AS m FROM r GROUP BY 1) b USING (control)
)
SELECT week, control, ratio, "index", {_SMOOTH.format(v='"index"')} AS smoothed
FROM i WINDOW w AS (PARTITION BY control ORDER BY week ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
""")
