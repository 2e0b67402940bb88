"""Reshaping and ranking operators: recode, pivot, unpivot, totals, top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def recode(col: str | Column, mapping: Mapping, default=None) -> Column:
    """Dictionary recoding as a map lookup; unmapped values give ``default`` (or NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), c)
    return looked if default is None else F.coalesce(looked, F.lit(default))


def with_total(df: DataFrame, by: str, cols: Sequence[str], total_label: str = "TOTAL") -> DataFrame:
    """Group sums plus one grand-total row labelled ``total_label``.

    The total row is a global aggregate, so it is present (with NULL sums) even when
    there are no rows at all.
    """
    sums = [F.sum(c).alias(c) for c in cols]
    groups = df.groupBy(by).agg(*sums)
    total = df.agg(*sums).select(F.lit(total_label).alias(by), *cols)
    return groups.select(by, *cols).unionByName(total)


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str] | None = None) -> DataFrame:
    """Zero-filled counts of ``row`` by listed ``col`` values; other values are not counted."""
    names = list(names or values)
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(row).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (include a unique tie-break key)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def join_ranked_names(df: DataFrame, group: str, rank_col: str, name_col: str, sep: str = ", ", out: str = "names") -> DataFrame:
    """Join the names of each group's ranked rows in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(name_col).alias("n"))))
    return df.groupBy(group).agg(F.array_join(F.transform(ranked, lambda s: s["n"]), sep).alias(out))
