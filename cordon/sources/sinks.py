"""Result writers: CSV extracts, GeoJSON layers and the partitioned summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_columns(df: DataFrame, digits: int | dict[str, int] | None) -> DataFrame:
    """Round double columns half away from zero: all to ``digits``, or per column."""
    if digits is None:
        return df
    cols = []
    for f in df.schema.fields:
        d = digits.get(f.name) if isinstance(digits, dict) else digits
        if d is not None and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.round(F.col(f"`{f.name}`"), d).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    digits: int | dict[str, int] | None = None,
    single_file: bool = True,
) -> int:
    """Write a result as CSV with a header and return its row count.

    Values are rounded once, on output. Small results (reports, extracts) go to one
    part file in the given order; large ones keep their partitioning. The row count
    comes from an observation of the write itself, not from a second pass.
    """
    out = round_columns(df, digits)
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    obs = Observation("rows")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    # Blanks at the ends of a text are part of it: without these options a reader gets another value.
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(**exact).csv(path)
    return int(obs.get["rows"])


def geojson_features(df: DataFrame, geometry_col: str = "geometry", keep: Sequence[str] = ()) -> DataFrame:
    """One GeoJSON Feature per row: the geometry as stored, other columns as properties.

    Columns in ``keep`` stay beside the feature instead.
    """
    props = [c for c in df.columns if c != geometry_col and c not in keep]
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.col(geometry_col), F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in props]), {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    return df.select(*keep, feature.alias("value"))


def write_geojson(
    df: DataFrame,
    path: str,
    geometry_col: str = "geometry",
    collection: bool = False,
    order_by: Sequence[str] | None = None,
) -> int:
    """Write a layer as GeoJSON and return its feature count.

    By default one Feature per line (GeoJSON text sequence), written in parallel.
    With ``collection`` the layer becomes a single FeatureCollection document; use
    that only for a layer of bounded size, such as the zone map.
    """
    obs = Observation("features")
    seen = F.count(F.lit(1)).alias("features")
    keys = [F.col(c) for c in order_by or ()]
    if collection:
        parts = geojson_features(df.withColumn("_keys", F.struct(*keys, F.lit(0))), geometry_col, ["_keys"]).observe(obs, seen)
        body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_keys", "value"))), lambda f: f["value"]), ",")
        feats = parts.agg(F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}")).alias("value"))
    else:
        feats = geojson_features(df.orderBy(*keys).coalesce(1) if keys else df, geometry_col).observe(obs, seen)
    feats.write.mode("overwrite").text(path)
    return int(obs.get["features"])
