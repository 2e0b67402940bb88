"""Daily trip forecasts without the toll: features, models and their scoring.

The training table has one row per (date, treated group): its size is set by the
calendar (three rows a day), not by the trip volume, so a model over it trains in
seconds whatever the data size. A fitted model is saved in the study's shared folder and reused, so each model is
fitted once per study.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.config import GROUP_CODES
from cordon.functions.holidays import flag_holidays, holiday_season
from cordon.operators.boosting import BoostedTrees, BoostParams, fit_trees, load_trees
from cordon.operators.reshape import recode
from cordon.sources.storage import path_exists

FEATURES = ("grp_code", "dow", "month", "doy", "week", "is_holiday", "near_holiday", "holiday_season", "t", "log_control")
T_ORIGIN = dt.date(2023, 1, 1)
# Stands for a missing control count in the model input: below ln(1) = 0, so trees
# put days without control trips on their own side of any split.
MISSING_LOG_CONTROL = -1.0


FORECAST_PARAMS = BoostParams()


def forecast_features_of(daily: DataFrame, holidays: DataFrame, t_origin: dt.date = T_ORIGIN) -> DataFrame:
    """Calendar, holiday and control features of a daily (trip_date, grp, trips, control_trips) table."""
    d = F.col("trip_date")
    out = daily.select(
        "trip_date", "grp", F.col("trips").cast("bigint"), F.col("control_trips").cast("bigint"),
        recode("grp", GROUP_CODES).cast("int").alias("grp_code"),
        F.weekday(d).alias("dow"), F.month(d).alias("month"), F.dayofyear(d).alias("doy"), F.weekofyear(d).alias("week"),
    )
    out = flag_holidays(out, holidays, "trip_date")
    return out.select(
        "trip_date", "grp", "trips", "control_trips", "grp_code", "dow", "month", "doy", "week",
        F.col("is_holiday").cast("int"), F.col("near_holiday").cast("int"),
        holiday_season(d).alias("holiday_season"),
        F.datediff(d, F.lit(t_origin)).alias("t"),
        F.log(F.col("control_trips").cast("double")).alias("log_control"),
        F.log(F.col("trips").cast("double")).alias("y"),
    )


def _with_inputs(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The rows with the model's input columns, and the names of those."""
    if "log_control" in features:
        df = df.withColumn("_log_control_in", F.coalesce(F.col("log_control"), F.lit(MISSING_LOG_CONTROL)))
    return df, ["_log_control_in" if f == "log_control" else f for f in features]


def fit_boosted(train: DataFrame, params: BoostParams = FORECAST_PARAMS, features: Sequence[str] = FEATURES,
                label: str = "y") -> DataFrame:
    """Fit one boosted regression-tree ensemble with squared loss; one row per tree node."""
    data, inputs = _with_inputs(train.filter(F.col(label).isNotNull()), features)
    return fit_trees(data, inputs, label, params)


def saved_model(train: DataFrame, path: str, params: BoostParams = FORECAST_PARAMS, features: Sequence[str] = FEATURES,
                label: str = "y", key: str | None = None) -> str:
    """Where below ``path`` the model for these settings and training rows is saved; it is fitted if there is none.

    The folder's name holds a digest of the settings and of ``key``, which says what the training
    rows are made from. Without a key the rows themselves are hashed, whatever their order; their values
    must then be the same at each run, which sums of fractions over many tasks aren't. A save
    counts only if it was finished.
    """
    if key is None:
        key = repr(tuple(train.agg(F.count("*"), F.sum(F.xxhash64(*features, label).cast("decimal(38,0)"))).first()))
    settings = repr(("tree nodes", params, tuple(features), label, key))
    path = f"{path}/{hashlib.sha1(settings.encode()).hexdigest()[:16]}"
    if not path_exists(train.sparkSession, f"{path}/_SUCCESS"):
        fit_boosted(train, params, features, label).write.mode("overwrite").parquet(path)
    return path


def fit_or_load(train: DataFrame, path: str, params: BoostParams = FORECAST_PARAMS, features: Sequence[str] = FEATURES,
                label: str = "y", key: str | None = None) -> BoostedTrees:
    """The model for these settings and training rows, read from its save or fitted and saved."""
    return load_trees(train.sparkSession, saved_model(train, path, params, features, label, key))


def predict_trips(model: BoostedTrees, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``pred = exp(model output)`` for every row (no bias correction)."""
    return predict_log(model, rows, features).withColumn("pred", F.exp("pred"))


def predict_log(model: BoostedTrees, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``pred`` = the model output (on the label's log scale) for every row."""
    return model.predict(*_with_inputs(rows, features), "pred").drop("_log_control_in")


def ratio_forecast(rows: DataFrame, train_end: dt.date) -> DataFrame:
    """A transparent baseline: ``pred = control_trips * r`` with r per (grp, weekday) from training days.

    ``r`` is trips over control trips summed over rows before ``train_end``; it is
    a per-group, per-weekday table of at most 21 rows, joined by broadcast.
    """
    train = rows.filter(F.col("trip_date") < F.lit(train_end))
    r = train.groupBy("grp", "dow").agg(F.try_divide(F.sum("trips"), F.sum("control_trips")).alias("_r"))
    return rows.join(F.broadcast(r), ["grp", "dow"], "left").withColumn("pred", F.col("control_trips") * F.col("_r")).drop("_r")


def placebo_scores(scored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per group over test days: actual and predicted sums, placebo effect and daily MAPE."""
    test = scored.filter(F.col("trip_date").between(F.lit(start), F.lit(end)))
    agg = test.groupBy("grp").agg(
        F.sum(F.col("trips").cast("double")).alias("actual"),
        F.sum("pred").alias("predicted"),
        (F.lit(100.0) * F.avg(F.abs(F.col("trips") - F.col("pred")) / F.col("trips"))).alias("MAPE_daily_pct"),
    )
    return agg.select(
        "grp", "actual", "predicted",
        (F.lit(100.0) * (F.try_divide(F.col("actual"), F.col("predicted")) - F.lit(1.0))).alias("placebo_effect_pct"),
        "MAPE_daily_pct",
    )


def effect_by_year(scored: DataFrame, policy_date: dt.date) -> DataFrame:
    """Per year and group after the policy date: actual and no-toll trips, effect and trips lost a month."""
    after = scored.filter(F.col("trip_date") >= F.lit(policy_date))
    agg = after.groupBy(F.year("trip_date").alias("year"), "grp").agg(
        F.sum("trips").alias("_t"), F.sum("pred").alias("_p"),
        F.count_distinct(F.trunc("trip_date", "MM")).alias("_months"),
    )
    return agg.select(
        F.col("year").cast("int"), "grp",
        (F.col("_t") / F.lit(1e6)).alias("actual_M"),
        (F.col("_p") / F.lit(1e6)).alias("no_toll_M"),
        (F.lit(100.0) * (F.try_divide(F.col("_t"), F.col("_p")) - F.lit(1.0))).alias("effect_pct"),
        ((F.col("_p") - F.col("_t")) / F.col("_months") / F.lit(1e3)).alias("trips_lost_K_per_month"),
    )


def weekly_actual_vs_forecast_of(scored: DataFrame, policy_date: dt.date) -> DataFrame:
    """Weekly actual and forecast trips of all treated groups, forecast only from the policy date.

    Weeks end on Sunday; the first and last week present are dropped; the result is
    long (``Actual`` and ``Forecast without toll``) without NULL rows.
    """
    daily = scored.groupBy("trip_date").agg(F.sum("trips").alias("trips"), F.sum("pred").alias("pred"))
    daily = daily.withColumn("pred", F.when(F.col("trip_date") >= F.lit(policy_date), F.col("pred")))
    weekly = daily.groupBy(F.date_add(F.trunc("trip_date", "week"), 6).alias("week_ending")).agg(
        F.sum(F.col("trips").cast("double")).alias("actual"), F.sum("pred").alias("forecast")
    )
    edges = Window.orderBy("week_ending").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    trimmed = weekly.withColumn("_first", F.min("week_ending").over(edges)).withColumn("_last", F.max("week_ending").over(edges))
    trimmed = trimmed.filter((F.col("week_ending") > F.col("_first")) & (F.col("week_ending") < F.col("_last")))
    long = trimmed.select(
        "week_ending",
        F.explode(F.array(
            F.struct(F.lit("Actual").alias("series"), F.col("actual").alias("weekly_trips")),
            F.struct(F.lit("Forecast without toll").alias("series"), F.col("forecast").alias("weekly_trips")),
        )).alias("s"),
    ).select("week_ending", "s.series", "s.weekly_trips")
    return long.filter(F.col("weekly_trips").isNotNull())
