"""Zone dimension operators: control zones, area tags and zone flags.

The zone lookup is a fixed dimension (one row per zone id, 265 rows), so joins to
it are broadcast; its size does not grow with the trip data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon.config import DEFAULT_ZONES, ZoneSets



def control_zones(lookup: DataFrame, borough: str = "Manhattan", zones: ZoneSets = DEFAULT_ZONES) -> DataFrame:
    """Zones of ``borough`` outside the treated area, the boundary and the islands.

    The borough must match exactly; a NULL borough never qualifies.
    """
    excluded = list(zones.treated) + list(zones.boundary) + list(zones.islands)
    return lookup.filter((F.col("Borough") == F.lit(borough)) & ~F.col("LocationID").isin(excluded)).select(
        "LocationID", "Zone"
    )


def flag_zones(df: DataFrame, zone_col: str, zone_set: DataFrame, flag: str, set_col: str = "LocationID") -> DataFrame:
    """Add a boolean ``flag``: whether ``zone_col`` is in the zone set (a semi-join as a column)."""
    ids = zone_set.select(F.col(set_col).alias("_zid")).distinct().withColumn(flag, F.lit(True))
    out = df.join(F.broadcast(ids), df[zone_col] == ids["_zid"], "left").drop("_zid")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def area_of(zone: Column, borough: Column, zones: ZoneSets = DEFAULT_ZONES) -> Column:
    """Area label: 'Toll zone' for treated zones, 'Boundary' for boundary zones, else the borough."""
    return (
        F.when(zone.isin(list(zones.treated)), F.lit("Toll zone"))
        .when(zone.isin(list(zones.boundary)), F.lit("Boundary"))
        .otherwise(borough)
    )


def toll_zone_flag(zone: Column, zones: ZoneSets = DEFAULT_ZONES) -> Column:
    return zone.isin(list(zones.treated)).cast("int")


def airport_flag(zone: Column, zones: ZoneSets = DEFAULT_ZONES) -> Column:
    return zone.isin(list(zones.airports)).cast("int")


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a fact table to a small zone dimension by broadcasting the dimension."""
    return fact.join(F.broadcast(dim), on, how)
