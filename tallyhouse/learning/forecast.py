"""Forecast daily volume per transaction type as trend x weekday effect x first-of-month effect.

A single payment can exceed a normal day's volume, so effects are estimated with medians. Transactions are
aggregated by day first, so all windows operate on one row per type and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import TRANSACTION_TYPES
from tallyhouse.functions.instants import utc_day
from tallyhouse.functions.numbers import floor_div, money_or_zero
from tallyhouse.storage.scratch import materialize

_LEVEL_DAYS = 28


def backtest(transactions: DataFrame, held_out_days: int = 14) -> DataFrame:
    """Return forecast and actual volumes for the last `held_out_days` days, training on all earlier days."""
    valid_transactions = transactions.where(
        "created_at IS NOT NULL AND amount IS NOT NULL"
    ).where(F.col("run_type").isin(*TRANSACTION_TYPES))
    group_cols = [
        utc_day("created_at").alias("day"),
        F.col("run_type").alias("transaction_type"),
    ]
    daily_volumes = materialize(
        valid_transactions.groupBy(*group_cols).agg(F.sum("amount").alias("volume"))
    )

    # `offset` is the number of days since the start of the holdout. Training starts at the earliest date.
    origin = F.date_sub(F.max("day"), held_out_days - 1)
    first_offset = F.least(F.datediff(F.min("day"), origin), F.lit(0))
    date_spine = (
        daily_volumes.agg(origin.alias("origin"), first_offset.alias("first_offset"))
        .where("origin IS NOT NULL")
        .withColumn(
            "offset", F.explode(F.sequence("first_offset", F.lit(held_out_days - 1)))
        )
        .withColumn("transaction_type", F.explode(F.lit(list(TRANSACTION_TYPES))))
        .withColumn("day", F.date_add("origin", "offset"))
    )
    actual = money_or_zero("volume")
    series = date_spine.join(
        daily_volumes, ["day", "transaction_type"], "left"
    ).withColumns(
        {
            "actual_volume": actual,
            "known": F.when(F.col("offset") < 0, actual.cast("double")),
        }
    )
    forecast = _with_forecast(series).where("offset >= 0")
    return forecast.select(
        "day", "transaction_type", "actual_volume", "forecast_volume"
    )


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add `forecast_volume` to a daily series with no gaps, fitted on its non-null `known` volumes."""
    offset = F.col("offset")
    known = F.col("known")
    adjusted = F.col("adjusted")
    type_window = Window.partitionBy("transaction_type")
    week_window = Window.partitionBy("transaction_type", floor_div(offset, 7))
    weekday_window = Window.partitionBy("transaction_type", F.dayofweek("day"))
    is_month_start = F.dayofmonth("day") == 1

    def one_if_null(effect: Column) -> Column:
        return F.coalesce(effect, F.lit(1.0))

    month_start_effect = F.median(
        F.when(is_month_start, F.try_divide(adjusted, "week_level"))
    ).over(type_window)
    level = F.median(
        F.when(offset >= -_LEVEL_DAYS, adjusted - F.col("slope") * offset)
    ).over(type_window)
    forecast = (
        (level + F.col("slope") * offset)
        * F.col("weekday_effect")
        * one_if_null(F.when(is_month_start, month_start_effect))
    )
    return (
        series.repartition("transaction_type")
        .withColumn("week_mean", F.avg(known).over(week_window))
        .withColumn(
            "weekday_effect",
            one_if_null(
                F.median(F.try_divide(known, "week_mean")).over(weekday_window)
            ),
        )
        .withColumn("adjusted", F.try_divide(known, "weekday_effect"))
        .withColumn("week_level", F.median(adjusted).over(week_window))
        .withColumn(
            "slope", F.zeroifnull(F.regr_slope("week_level", offset).over(type_window))
        )
        .withColumn("forecast_volume", F.greatest(forecast, F.lit(0.0)))
    )
