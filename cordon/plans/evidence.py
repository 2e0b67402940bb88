"""Further tests of the toll's effect: like-for-like routes, placebo start dates and a synthetic control.

Each guards against another way of being misled: a changed mix of trips, a drop that chance
explains, and a comparison group that moved differently before the toll.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordon.config import DEFAULT_ZONES, POLICY_DATE, TIME_BLOCKS, TREATED_GROUPS, ZONE_WINDOWS, BeforeAfter, ZoneSets
from cordon.operators.kpis import pct_change, summary_between
from cordon.operators.synthetic_control import closest_mix
from cordon.operators.trips import clean_for_hire, trip_group
from cordon.plans.context import Study
from cordon.plans.demand import time_block
from cordon.plans.sql import TRIP_GROUP_SQL, VALID_FOR_HIRE_TRIPS_SQL, with_summary
from cordon.sources.storage import cut_lineage

# ---- the same routes before and after -----------------------------------------


def same_route_changes_of(trips: DataFrame, zones: ZoneSets = DEFAULT_ZONES, windows: BeforeAfter = ZONE_WINDOWS, company: str = "Uber") -> DataFrame:
    """Change of speed, cost and driver pay per hour on routes with trips in both windows, per trip group.

    A route is a zone pair in one time block on weekdays or weekends. Changes are averaged over
    routes on the log scale, weighted by the trips before, so that more trips on a route after
    the toll don't move them.
    """
    b, a = windows.before, windows.after
    date = F.col("trip_date")
    before, after = date.between(F.lit(b.start), F.lit(b.end)), date.between(F.lit(a.start), F.lit(a.end))
    measures = {"miles": "miles", "seconds": "trip_seconds", "cost": "rider_cost", "pay": "driver_pay"}
    routes = (
        trips.filter((F.col("company") == company) & (before | after))
        .groupBy("pu_zone", "do_zone", time_block(F.col("hour")).alias("time_block"), (F.weekday("trip_date") >= 5).alias("weekend"))
        .agg(
            F.count_if(before).alias("n0"), F.count_if(after).alias("n1"),
            *(F.sum(F.when(when, F.col(c))).alias(f"{m}{i}") for i, when in enumerate((before, after)) for m, c in measures.items()),
        )
    )
    matched = (F.col("n0") > 0) & (F.col("n1") > 0)

    def change(value: str, per: str) -> F.Column:
        was, now = (F.try_divide(F.col(f"{value}{i}"), F.col(f"{per}{i}")) for i in (0, 1))
        ratio = F.when(matched & (was > 0) & (now > 0), F.ln(now / was))
        mean = F.try_divide(F.sum(ratio * F.col("n0")), F.sum(F.when(ratio.isNotNull(), F.col("n0"))))
        return 100 * (F.exp(mean) - 1)

    return (
        routes.groupBy(trip_group(F.col("pu_zone"), F.col("do_zone"), zones).alias("trip_group"))
        .agg(
            F.count_if(matched).alias("routes"),
            (100 * F.try_divide(F.sum(F.when(matched, F.col("n1"))), F.sum("n1"))).alias("matched_pct"),
            change("miles", "seconds").alias("speed_pct"), change("cost", "n").alias("cost_pct"), change("pay", "seconds").alias("pay_hr_pct"),
        )
        .filter(F.col("routes") > 0)
    )


def same_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return same_route_changes_of(clean_for_hire(s.raw_for_hire(), s.limits), s.zones)


_BLOCK_SQL = "CASE " + " ".join(f"WHEN hour >= {first} THEN '{label}'" for first, label in reversed(TIME_BLOCKS)) + " END"
SAME_ROUTE_CHANGES_SQL = f"""
WITH t AS (
  SELECT *, {TRIP_GROUP_SQL} AS trip_group, {_BLOCK_SQL} AS block, isodow(trip_date) >= 6 AS weekend, year(trip_date) AS y
  FROM ({VALID_FOR_HIRE_TRIPS_SQL}) WHERE company = 'Uber' AND year(trip_date) IN (2024, 2025) AND month(trip_date) >= 2
), p AS (
  SELECT trip_group, pu_zone, do_zone, block, weekend, y, COUNT(*) AS n, SUM(miles) / SUM(trip_seconds) AS speed,
         SUM(rider_cost) / COUNT(*) AS cost, SUM(driver_pay) / SUM(trip_seconds) AS pay
  FROM t GROUP BY ALL
), r AS (
  SELECT b.trip_group, b.n AS w, a.n AS n, CASE WHEN a.speed > 0 AND b.speed > 0 THEN ln(a.speed / b.speed) END AS s,
         CASE WHEN a.cost > 0 AND b.cost > 0 THEN ln(a.cost / b.cost) END AS c,
         CASE WHEN a.pay > 0 AND b.pay > 0 THEN ln(a.pay / b.pay) END AS d
  FROM p b JOIN p a USING (pu_zone, do_zone, block, weekend) WHERE b.y = 2024 AND a.y = 2025
)
SELECT r.trip_group, COUNT(*) AS routes,
       100.0 * SUM(r.n) / (SELECT SUM(p.n) FROM p WHERE p.y = 2025 AND p.trip_group = r.trip_group) AS matched_pct,
       100 * (exp(SUM(s * w) / SUM(w) FILTER (WHERE s IS NOT NULL)) - 1) AS speed_pct,
       100 * (exp(SUM(c * w) / SUM(w) FILTER (WHERE c IS NOT NULL)) - 1) AS cost_pct,
       100 * (exp(SUM(d * w) / SUM(w) FILTER (WHERE d IS NOT NULL)) - 1) AS pay_hr_pct
FROM r GROUP BY r.trip_group
"""

# ---- start dates at which no toll began ----------------------------------------

PLACEBO_STARTS = tuple(dt.date(2023, 7, 2) + dt.timedelta(weeks=i) for i in range(54))


def toll_start_placebos_of(summary: DataFrame, toll_start: dt.date = POLICY_DATE, placebos: tuple[dt.date, ...] = PLACEBO_STARTS,
                           days: int = 182, company: str = "Uber") -> DataFrame:
    """The jump in each treated group's trips relative to outside ones at the toll's start and at each placebo start.

    ``as_large_pct`` is the share of placebo starts with a jump at least as large in size: how often
    chance alone does what the toll did.
    """
    starts = sorted({toll_start, *placebos})
    rows = summary_between(summary, starts[0] - dt.timedelta(days), starts[-1] + dt.timedelta(days - 1))
    groups = [*TREATED_GROUPS, "outside"]
    daily = rows.filter((F.col("company") == company) & F.col("trip_group").isin(groups)).groupBy("trip_date", "trip_group").agg(F.sum("trips").alias("trips"))
    # A day counts for the few starts around it; the days are at most those of the periods.
    listed = F.array(*(F.lit(s) for s in starts))
    near = F.filter(listed, lambda s: F.col("trip_date").between(F.date_sub(s, days), F.date_add(s, days - 1)))
    sums = daily.withColumn("start", F.explode(near)).groupBy("start").agg(
        *(F.sum(F.when((F.col("trip_group") == g) & (after == (F.col("trip_date") >= F.col("start"))), F.col("trips"))).alias(f"{g}_{after}")
          for g in groups for after in (False, True))
    )

    def effect(group: str) -> F.Column:
        ratio = [F.try_divide(F.col(f"{group}_{after}"), F.col(f"outside_{after}")) for after in (False, True)]
        return pct_change(ratio[1], ratio[0])

    frame = summary.sparkSession.createDataFrame([(s,) for s in starts], "start date")
    effects = frame.join(sums, "start", "left").select(
        "start", F.inline(F.array(*(F.struct(F.lit(g).alias("trip_group"), effect(g).alias("effect_pct")) for g in TREATED_GROUPS)))
    ).withColumn("is_toll", F.col("start") == F.lit(toll_start))
    sizes = F.collect_list(F.when(~F.col("is_toll"), F.abs("effect_pct"))).over(Window.partitionBy("trip_group"))  # one for each placebo start
    as_large = F.size(F.filter("sizes", lambda x: x >= F.abs("effect_pct") - 1e-9))
    share = F.when(F.col("effect_pct").isNotNull(), 100 * F.try_divide(as_large, F.size("sizes")))
    return effects.withColumn("sizes", sizes).select("start", "trip_group", "is_toll", "effect_pct", share.alias("as_large_pct"))


def toll_start_placebos(spark: SparkSession, data_dir: str) -> DataFrame:
    return toll_start_placebos_of(Study(spark, data_dir).summary())


TOLL_START_PLACEBOS_SQL = with_summary("""
, s AS (
  SELECT CAST(d AS DATE) AS start FROM generate_series(DATE '2023-07-02', DATE '2024-07-07', INTERVAL 7 DAY) x(d)
  UNION ALL SELECT DATE '2025-01-05'
), g AS (SELECT unnest(['inside', 'entering', 'exiting']) AS trip_group),
d AS (SELECT trip_date, trip_group, SUM(trips) AS trips FROM summary WHERE company = 'Uber' GROUP BY ALL),
p AS (
  SELECT start, d.trip_group, SUM(trips) FILTER (WHERE trip_date < start) AS b, SUM(trips) FILTER (WHERE trip_date >= start) AS a
  FROM s JOIN d ON trip_date >= start - 182 AND trip_date < start + 182 GROUP BY ALL
), e AS (
  SELECT s.start, g.trip_group, s.start = DATE '2025-01-05' AS is_toll, 100 * ((t.a / o.a) / (t.b / o.b) - 1) AS effect_pct
  FROM s CROSS JOIN g LEFT JOIN p t ON t.start = s.start AND t.trip_group = g.trip_group
  LEFT JOIN p o ON o.start = s.start AND o.trip_group = 'outside'
)
SELECT e.*, CASE WHEN effect_pct IS NOT NULL THEN (
  SELECT 100.0 * COUNT(*) FILTER (WHERE abs(q.effect_pct) >= abs(e.effect_pct) - 1e-9) / NULLIF(COUNT(q.effect_pct), 0)
  FROM e q WHERE q.trip_group = e.trip_group AND NOT q.is_toll) END AS as_large_pct
FROM e
""")

# ---- the mix of boroughs that matched before the toll ----------------------------

FIRST_WEEK, LAST_WEEK, FIRST_TOLL_WEEK = dt.date(2023, 1, 9), dt.date(2025, 12, 22), dt.date(2024, 12, 30)


def weekly_series(summary: DataFrame, lookup: DataFrame, first: dt.date = FIRST_WEEK, last: dt.date = LAST_WEEK,
                  toll_week: dt.date = FIRST_TOLL_WEEK, company: str = "Uber") -> DataFrame:
    """week, series, treated, level: weekly trips over their mean before ``toll_week``; a week without trips counts 0.

    A series is a treated group, or the outside trips of one borough. One without trips before the
    toll is left out, as are trips without a borough.
    """
    rows = summary_between(summary, first, last + dt.timedelta(6)).filter(F.col("company") == company)
    group, treated = F.col("trip_group"), F.col("trip_group").isin(list(TREATED_GROUPS))
    rows = rows.filter(treated | (group == "outside")).groupBy(
        F.trunc("trip_date", "week").alias("week"), "trip_group", F.when(~treated, F.col("pu_zone")).alias("pu_zone")
    ).agg(F.sum("trips").alias("trips"))
    boroughs = F.broadcast(lookup.select(F.col("LocationID").alias("pu_zone"), "Borough"))  # one row for each zone
    weekly = (
        rows.join(boroughs, "pu_zone", "left")
        .select("week", treated.alias("treated"), F.when(treated, group).otherwise(F.col("Borough")).alias("series"), "trips")
        .filter(F.col("series").isNotNull())
        .groupBy("week", "treated", "series").agg(F.sum("trips").alias("trips"))
    )
    before = (toll_week - first).days // 7
    means = weekly.groupBy("treated", "series").agg((F.sum(F.when(F.col("week") < F.lit(toll_week), F.col("trips"))) / before).alias("mean"))
    weeks = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))).alias("week")
    frame = means.filter(F.col("mean") > 0).select("treated", "series", "mean", weeks)
    return frame.join(weekly, ["week", "treated", "series"], "left").select(
        "week", "series", "treated", (F.coalesce("trips", F.lit(0)) / F.col("mean")).alias("level")
    )


def donor_weights(series: DataFrame, toll_week: dt.date = FIRST_TOLL_WEEK) -> DataFrame:
    """trip_group, borough, weight: the mix of boroughs closest to each treated group before the toll."""
    # Weeks times boroughs: a few hundred numbers.
    wide = series.filter(F.col("week") < F.lit(toll_week)).toPandas()
    donors = wide[~wide["treated"]].pivot(index="week", columns="series", values="level").sort_index()
    rows = []
    for group, own in wide[wide["treated"]].groupby("series"):
        if len(donors.columns):
            mix = closest_mix(own.sort_values("week")["level"].to_numpy(), donors.to_numpy())
            rows += [(group, borough, float(w)) for borough, w in zip(donors.columns, mix, strict=True)]
    return series.sparkSession.createDataFrame(rows, "trip_group string, borough string, weight double")


def synthetic_gap(series: DataFrame, weights: DataFrame) -> DataFrame:
    """Each treated group's weekly index beside that of its mix of boroughs; both average 100 before the toll.

    Without any borough to compare with, ``synthetic`` and ``gap_pct`` are NULL.
    """
    mixed = (
        series.filter("not treated").join(weights, F.col("series") == F.col("borough"))
        .groupBy("week", "trip_group").agg((100 * F.sum(F.col("weight") * F.col("level"))).alias("synthetic"))
    )
    actual = series.filter("treated").select("week", F.col("series").alias("trip_group"), (100 * F.col("level")).alias("actual"))
    return actual.join(mixed, ["week", "trip_group"], "left").select(
        "week", "trip_group", "actual", "synthetic", pct_change(F.col("actual"), F.col("synthetic")).alias("gap_pct")
    )


def synthetic_control_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treated group with the mix of untolled boroughs that matched it; writes the mix below ``donor_weights``."""
    s = Study(spark, data_dir)
    series = cut_lineage(weekly_series(s.summary(), s.zone_lookup()))
    path = s.output("donor_weights", uuid.uuid4().hex)
    donor_weights(series).coalesce(1).write.parquet(path)
    return synthetic_gap(series, spark.read.parquet(path))
