"""A holiday date dimension generated by rule, and date flags derived from it.

The calendar is the observed US federal holidays: fixed dates move from Saturday
to Friday and from Sunday to Monday (only the observed day counts), floating ones
are the n-th or last given weekday of their month. It is built as a Spark range
of years, so it is a small, bounded table (eleven rows a year) that joins by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date holidays as (month, day, first year observed): New Year's Day,
# Juneteenth (from 2021), Independence Day, Veterans Day, Christmas Day.
FIXED = ((1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0))
# Floating holidays as (month, weekday, n): the n-th such weekday of the month,
# n = -1 for the last one. Martin Luther King Jr. Day, Presidents' Day, Memorial
# Day, Labor Day, Columbus Day, Thanksgiving.
FLOATING = ((1, "Mon", 3), (2, "Mon", 3), (5, "Mon", -1), (9, "Mon", 1), (10, "Mon", 2), (11, "Thu", 4))


def _observed(d: Column) -> Column:
    dow = F.dayofweek(d)  # Sunday 1 .. Saturday 7
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    if n > 0:
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (n - 1))
    last_day = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(F.next_day(last_day, weekday), 7)


def holiday_calendar(spark: SparkSession, first_year: int = 2023, last_year: int = 2026) -> DataFrame:
    """One row per observed holiday date (``holiday``) in the given years."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    dates = [
        F.when(F.col("y") >= F.lit(since), _observed(F.make_date(F.col("y"), F.lit(m), F.lit(d))))
        for m, d, since in FIXED
    ] + [_nth_weekday(F.col("y"), m, wd, n) for m, wd, n in FLOATING]
    out = years.select(F.explode(F.array(*dates)).alias("holiday")).filter(F.col("holiday").isNotNull())
    return out.filter(F.year("holiday").between(first_year, last_year)).distinct()


def flag_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "trip_date", near_days: int = 2) -> DataFrame:
    """Add ``is_holiday`` and ``near_holiday`` (within ``near_days`` of one, inclusive) as 0/1.

    The band join is an equi-join on the holiday dates widened by the band, which
    stays a bounded broadcast (calendar rows x band width).
    """
    band = holidays.select(F.explode(F.sequence(F.date_sub("holiday", near_days), F.date_add("holiday", near_days))).alias("_d"))
    near = band.distinct().withColumn("near_holiday", F.lit(1))
    exact = holidays.select(F.col("holiday").alias("_d")).distinct().withColumn("is_holiday", F.lit(1))
    out = df.join(F.broadcast(exact), df[date_col] == exact["_d"], "left").drop("_d")
    out = out.join(F.broadcast(near), out[date_col] == near["_d"], "left").drop("_d")
    return out.fillna({"is_holiday": 0, "near_holiday": 0})


def holiday_season(d: Column, start=(12, 20), end=(1, 3)) -> Column:
    """1 from December 20 to January 3 inclusive, else 0."""
    m, day = F.month(d), F.dayofmonth(d)
    after_start = (m == start[0]) & (day >= start[1])
    before_end = (m == end[0]) & (day <= end[1])
    return (after_start | before_end).cast("int")
