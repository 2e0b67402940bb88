"""Where to send free drivers: from zones where rides end to zones where riders wait."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.config import ZONE_WINDOWS, Window
from cordon.operators.transport import cheapest_moves
from cordon.operators.trips import clean_for_hire
from cordon.plans.context import Study
from cordon.plans.riders import EARTH_KM, zone_centres


def hourly_balance_of(trips: DataFrame, window: Window = ZONE_WINDOWS.after, company: str = "Uber") -> DataFrame:
    """hour, zone, balance: trips that end in a zone in an hour of the day minus those that start there, all days together."""
    end = F.hour(F.timestamp_add("SECOND", F.col("trip_seconds"), F.col("pickup_datetime")))
    rows = trips.filter((F.col("company") == company) & F.col("trip_date").between(F.lit(window.start), F.lit(window.end)))
    ends = F.array(
        F.struct("hour", F.col("pu_zone").alias("zone"), F.lit(-1).alias("one")),
        F.struct(end.alias("hour"), F.col("do_zone").alias("zone"), F.lit(1).alias("one")),
    )
    return rows.select(F.inline(ends)).groupBy("hour", "zone").agg(F.sum("one").alias("balance"))


def shortest_moves(balance: DataFrame, centres: DataFrame) -> DataFrame:
    """hour, from_zone, to_zone, moves, distance_km: for each hour as many moves as help, over the least total distance.

    Zones without a centre take no part. An hour is one group of at most as many rows as there are zones.
    """

    def plan(hour: pd.DataFrame) -> pd.DataFrame:
        have, need = hour[hour["balance"] > 0].sort_values("zone"), hour[hour["balance"] < 0].sort_values("zone")
        lon, lat = (np.radians(have[c].to_numpy())[:, None] for c in ("lon", "lat"))
        to_lon, to_lat = (np.radians(need[c].to_numpy())[None, :] for c in ("lon", "lat"))
        half = np.sin((lat - to_lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((lon - to_lon) / 2) ** 2
        km = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))
        moves = cheapest_moves(have["balance"].to_numpy(), -need["balance"].to_numpy(), np.rint(km * 1e6))  # in millimetres
        row, column = np.nonzero(moves)
        return pd.DataFrame(
            {
                "hour": hour["hour"].iloc[0], "from_zone": have["zone"].to_numpy()[row], "to_zone": need["zone"].to_numpy()[column],
                "moves": moves[row, column].astype(float), "distance_km": km[row, column],
            }
        )

    placed = balance.filter("balance <> 0").join(F.broadcast(centres.filter("lon is not null and lat is not null")), F.col("zone") == F.col("LocationID"))
    return placed.select("hour", "zone", "balance", "lon", "lat").groupBy("hour").applyInPandas(
        plan, "hour int, from_zone int, to_zone int, moves double, distance_km double"
    )


def driver_reposition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest moves that even out each hour of the day; writes each zone's hourly balance below ``zone_hour_balance``."""
    s = Study(spark, data_dir)
    path = s.output("zone_hour_balance", uuid.uuid4().hex)
    hourly_balance_of(clean_for_hire(s.raw_for_hire(), s.limits)).coalesce(1).write.parquet(path)
    return shortest_moves(spark.read.parquet(path), zone_centres(s.shapes()))
