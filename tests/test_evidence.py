"""The synthetic control and the driver plan against brute force and their own laws."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.operators.synthetic_control import closest_mix
from cordon.operators.transport import cheapest_moves
from cordon.plans import drivers, evidence
from cordon.plans.context import Study
from cordon.plans.riders import zone_centres


def test_closest_mix_equals_the_best_of_all_subsets():
    random = np.random.default_rng(3)
    for _ in range(60):
        weeks, n = 12, int(random.integers(1, 6))
        donors, target = random.normal(1, 0.3, (weeks, n)), random.normal(1, 0.3, weeks)
        best = np.inf
        for size in range(1, n + 1):
            for own in itertools.combinations(range(n), size):
                x = donors[:, own]
                w = np.linalg.lstsq(np.vstack([x - x[:, :1], np.zeros(size)]), np.append(target - x[:, 0], 0), rcond=None)[0]
                w[0] = 1 - w[1:].sum()
                if (w >= 0).all():
                    best = min(best, ((target - x @ w) ** 2).sum())
        mix = closest_mix(target, donors)
        assert (mix >= 0).all() and abs(mix.sum() - 1) < 1e-12
        assert ((target - donors @ mix) ** 2).sum() == pytest.approx(best, abs=1e-9)


def test_repeated_donors_and_a_donor_equal_to_the_target():
    x = np.array([1.0, 2.0, 3.0])
    assert closest_mix(x, np.column_stack([x + 1, x, x])) @ [1, 0, 0] == 0
    assert closest_mix(x, np.column_stack([x + 1, x + 1])).sum() == pytest.approx(1)


def test_moves_equal_the_cheapest_assignment():
    random = np.random.default_rng(4)
    for _ in range(40):
        surplus, lack = random.integers(1, 4, 3), random.integers(1, 3, 2)
        cost = random.integers(0, 20, (3, 2))
        moves = cheapest_moves(surplus, lack, cost)
        assert (moves >= 0).all() and (moves.sum(axis=1) <= surplus).all() and (moves.sum(axis=0) <= lack).all()
        assert moves.sum() == min(surplus.sum(), lack.sum())
        units, places = np.repeat(range(3), surplus), np.repeat(range(2), lack)
        if len(units) >= len(places):
            every = (cost[list(some), places].sum() for some in itertools.permutations(units, len(places)))
        else:
            every = (cost[units, list(some)].sum() for some in itertools.permutations(places, len(units)))
        assert (moves * cost).sum() == min(every)


def test_synthetic_control_follows_its_laws(spark, sf001):
    s = Study(spark, sf001)
    series = evidence.weekly_series(s.summary(), s.zone_lookup()).cache()
    gap = evidence.synthetic_control_study(spark, sf001).toPandas()
    assert len(gap) == 3 * 155 and not gap.duplicated(["week", "trip_group"]).any()
    before = gap[gap["week"] < dt.date(2024, 12, 30)].groupby("trip_group")
    assert np.allclose(before["actual"].mean(), 100) and np.allclose(before["synthetic"].mean(), 100)
    own = {r.series for r in series.filter("not treated").select("series").distinct().collect()}
    assert own <= {"Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR"}
    # Ten times the trips of a borough change nothing.
    zones = [r.LocationID for r in s.zone_lookup().filter("Borough = 'Queens'").collect()]
    more = s.summary().withColumn("trips", F.when((F.col("trip_group") == "outside") & F.col("pu_zone").isin(zones), F.col("trips") * 10).otherwise(F.col("trips")))
    scaled = evidence.weekly_series(more, s.zone_lookup())
    again = evidence.synthetic_gap(scaled, evidence.donor_weights(scaled)).toPandas()
    both = gap.merge(again, on=["week", "trip_group"])
    assert len(both) == len(gap) and np.allclose(both["synthetic_x"], both["synthetic_y"], rtol=1e-6)


def test_no_trips_give_no_comparison(spark, sf001):
    s = Study(spark, sf001)
    none = evidence.weekly_series(s.summary().filter("false"), s.zone_lookup())
    assert evidence.synthetic_gap(none, evidence.donor_weights(none)).count() == 0
    starts = evidence.toll_start_placebos_of(s.summary().filter("false")).collect()
    assert len(starts) == 55 * 3 and all(r.effect_pct is None and r.as_large_pct is None for r in starts)


def test_drivers_move_as_far_as_balances_allow(spark, sf001):
    s = Study(spark, sf001)
    centres = zone_centres(s.shapes())
    balance = drivers.hourly_balance_of(drivers.clean_for_hire(s.raw_for_hire())).join(
        centres, F.col("zone") == F.col("LocationID"), "left_semi").toPandas()
    plan = drivers.driver_reposition_plan(spark, sf001).toPandas()
    assert (plan["moves"] > 0).all() and not plan.duplicated(["hour", "from_zone", "to_zone"]).any()
    for hour, zones in balance.groupby("hour"):
        own, level = plan[plan["hour"] == hour], zones.set_index("zone")["balance"]
        surplus, lack = level[level > 0], -level[level < 0]
        assert own["moves"].sum() == min(surplus.sum(), lack.sum())
        assert (own.groupby("from_zone")["moves"].sum() <= surplus.reindex(own["from_zone"].unique()).sort_index()).all()
        assert (own.groupby("to_zone")["moves"].sum() <= lack.reindex(own["to_zone"].unique()).sort_index()).all()
