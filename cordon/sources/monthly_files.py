"""Raw tables delivered as monthly files: which months there are, from the file names alone.

A table in this layout is a folder whose every file names its month as ``YYYY-MM``, in its own
name or in that of a folder around it (``trips_2025-01.parquet``, ``file_month=2025-01/part-0.parquet``).
Finding new or changed months then takes one listing and opens no file.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.sources.storage import listing

# A year and month that isn't part of a longer number or identifier, such as those in part file names.
MONTH = r"(?<![0-9-])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9A-Za-z-])"


@dataclass(frozen=True)
class MonthFiles:
    """The files of one month of a raw table; ``state`` changes when a file is replaced."""

    month: str
    paths: tuple[str, ...]
    size: int
    state: str


def month_files(spark: SparkSession, path: str) -> dict[str, MonthFiles] | None:
    """The files of each month at ``path``; None if a file there doesn't name its month."""
    found: dict[str, list[tuple[str, int, int]]] = {}
    base = path.rstrip("/").rsplit("/", 1)[-1]
    for file, size, changed in listing(spark, path):
        inner = file.rsplit(f"/{base}/", 1)[-1] if f"/{base}/" in file else ""
        if inner.rsplit("/", 1)[-1].startswith(("_", ".")):
            continue
        months = re.findall(MONTH, inner)
        if not months:
            return None
        found.setdefault(months[-1], []).append((file, size, changed))
    return {
        month: MonthFiles(month, tuple(f[0] for f in files), sum(f[1] for f in files),
                          hashlib.sha1(repr(files).encode()).hexdigest())
        for month, files in sorted(found.items())
    } or None


def read_months(spark: SparkSession, files: Iterable[MonthFiles], schema: T.StructType) -> DataFrame:
    """The rows of these months only; ``file_month`` is the month that the file's name states."""
    paths = [p for f in files for p in f.paths]
    rows = spark.read.schema(schema).parquet(*paths)
    named = F.regexp_extract(F.col("_metadata.file_path"), f".*{MONTH}", 1)
    return rows.withColumn("file_month", named)


def row_digests(rows: DataFrame) -> DataFrame:
    """Per ``file_month``, a digest of its rows that ignores their order but counts repeats."""
    cells = [F.col(f"`{c}`") for c in rows.columns]
    # A hash skips NULLs, so which cells are NULL is hashed too; two sums make 128 bits.
    cells += [F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cells])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    digest = F.concat_ws(":", F.count(F.lit(1)), *sums)
    return rows.groupBy("file_month").agg(digest.alias("content"))
