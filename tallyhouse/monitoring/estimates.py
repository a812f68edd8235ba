"""Approximate metrics computed from mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.instants import utc_day, utc_month

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1 percent and takes about 100 kB.
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_TASKS = 256


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return the exact transaction count and a HyperLogLog sketch of account IDs for each day."""
    return (
        transactions.where("account_id IS NOT NULL")
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("account_id", _REGISTER_BITS).alias("accounts"),
        )
    )


def estimate_active_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of active accounts from `start_date` to `end_date`, inclusive."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
        "active_accounts"
    )
    return sketches.where(F.col("day").between(start_date, end_date)).agg(estimate)


def estimate_trailing_active(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate active accounts over trailing windows of `spans` days, ending on each day with transactions."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("accounts")))
        ).alias(f"active_{days}d")
        for days in spans
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.max(F.when(age == 0, F.col("transactions"))).alias("transactions"),
            *estimates,
        )
        .where("transactions IS NOT NULL")
    )


def amount_quantiles(transactions: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate amount percentiles and the exact count, min and max per month and type.

    Each percentile is an amount that occurs in the data, not an interpolated value.
    """
    # Sketch integer cents, because percentile_approx uses doubles and loses precision on large amounts.
    cents = (F.col("amount") * 100).cast("bigint")
    monthly_stats = (
        transactions.where("amount IS NOT NULL")
        .groupBy(
            utc_month("event_time").alias("month"),
            F.col("run_type").alias("transaction_type"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percent / 100)
        )
        return (
            (quantile_cents.cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias(f"p{percent}")
        )

    metric_columns = [
        "transactions",
        "min_amount",
        *map(estimate_percentile, percents),
        "max_amount",
    ]
    return monthly_stats.select("month", "transaction_type", *metric_columns)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys with more than `min_share` of the rows in a single pass, using frequent-item sketches.

    A sketch with m counters has an error of at most 3.5 / m of the row count, regardless of row order. It
    is sized for an error below a quarter of `min_share`, and the reporting threshold is three quarters of
    `min_share`, so no key above `min_share` is missed and no key below half of it is reported.
    """
    num_counters = math.ceil(16 / min_share)
    # Merge in two stages so that a single task doesn't receive every sketch of a large scan.
    sketches = df.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate({key}, {num_counters}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Spark can't combine zero sketches. Unlike a global aggregate, grouping by a constant yields no group
    # for empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_keys = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    estimates = merged.select(top_keys.alias(key, "estimated_rows"), "total_rows")
    return estimates.where(
        F.col("estimated_rows") > 0.75 * min_share * F.col("total_rows")
    )
