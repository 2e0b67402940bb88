"""Reading the study's tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of monthly files). Raw trips are read with their declared
schema so that a monthly file lacking an optional column (the toll, before it
existed) reads as NULL there, and ``conform_schema`` then applies the defaults.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.sources import schemas

FOR_HIRE = "fhvhv_trips"
TAXI = "yellow_trips"
ZONES = "taxi_zones"
SHAPES = "zone_shapes"

_DECLARED = {
    FOR_HIRE: schemas.FOR_HIRE_RAW,
    TAXI: schemas.TAXI_RAW,
    ZONES: schemas.ZONE_LOOKUP,
    SHAPES: schemas.ZONE_SHAPES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_parquet(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    month: str | None = None,
) -> DataFrame:
    """Read one file, a glob or a folder of Parquet files.

    With ``schema`` the files are read with that schema (columns a file lacks come
    back NULL; names match case-insensitively). With ``month`` only rows of that
    monthly file (``file_month``) are kept; the filter reaches the scan, so a table
    partitioned by ``file_month`` reads only that month's files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*([paths] if isinstance(paths, str) else paths))
    if month is not None:
        df = df.filter(F.col("file_month") == F.lit(month))
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV with a header: earlier results or a zone lookup.

    A given schema is used as is; otherwise types are inferred.
    """
    reader = spark.read.option("header", True).option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema``.

    Columns are matched case-insensitively and cast to the declared type. A column
    that is absent takes its default (or NULL); a column listed in ``defaults`` also
    takes the default where it is NULL.
    """
    defaults = dict(defaults or {})
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            value = defaults.get(f.name)
            col = F.lit(value).cast(f.dataType)
        else:
            col = F.col(f"`{src}`").cast(f.dataType)
            if f.name in defaults:
                col = F.coalesce(col, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(col.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, month: str | None = None) -> DataFrame:
    """Read one of the study's tables from a data folder with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), _DECLARED.get(name), month)


def read_for_hire(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return read_table(spark, data_dir, FOR_HIRE, month)


def read_taxi(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return read_table(spark, data_dir, TAXI, month)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONES)


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHAPES)


def available_units(raw_for_hire: DataFrame | None, raw_taxi: DataFrame | None) -> DataFrame:
    """Distinct ``(source, month)`` units present in the raw tables."""
    parts = []
    if raw_for_hire is not None:
        parts.append(raw_for_hire.select(F.lit("fhvhv").alias("source"), F.col("file_month").alias("month")))
    if raw_taxi is not None:
        parts.append(raw_taxi.select(F.lit("yellow").alias("source"), F.col("file_month").alias("month")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("month").isNotNull()).distinct()
