"""Profiling, deduplication and latency metrics for the raw change logs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ARRIVAL_COLUMNS, RawLogs, SourceTable
from tallyhouse.functions.instants import (
    DAY,
    event_time,
    to_millis,
    period_index,
    utc_day,
)
from tallyhouse.operators.frames import literal_rows, union_all
from tallyhouse.operators.ordered import (
    KeyedWindow,
    partition_sum,
    running_max,
    running_sum,
)
from tallyhouse.parallel import run_concurrently
from tallyhouse.storage.scratch import materialize


def profile(logs: RawLogs) -> DataFrame:
    """Return row count, distinct id count and time range per table and op, plus table totals with a null op."""
    return union_all(
        _profile_table(changes, table) for table, changes in logs.by_table()
    )


def _profile_table(changes: DataFrame, table: SourceTable) -> DataFrame:
    # A rollup of empty input has no total row, so add a null row that doesn't affect the aggregates.
    null_row = literal_rows(changes.sparkSession, {"op": "string"}, [[None]])
    return (
        union_all([changes, null_row])
        .rollup("op")
        .agg(
            F.count("ts_ms").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_ids"),
            event_time(F.min("ts_ms")).alias("first_event"),
            event_time(F.max("ts_ms")).alias("last_event"),
            F.max("landed_at").alias("last_landed"),
            (F.grouping("op") == 1).alias("is_total"),
        )
        .where("is_total OR row_count > 0")
        .select(F.lit(table.raw_name).alias("table_name"), "*")
        .drop("is_total")
    )


def deduplicate_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per distinct change, with its `deliveries` count and latest arrival metadata.

    Keeping the latest arrival preserves the tie-break between changes in the same millisecond.
    """
    value_columns = [name for name in (*table.columns, "op") if name != table.key]
    return (
        # Group by ts_ms first: Spark sorts by the first grouping column, and the log is nearly sorted on it.
        changes.groupBy("ts_ms", table.key, *value_columns)
        .agg(
            F.max(F.struct(*ARRIVAL_COLUMNS)).alias("arrival"),
            F.count("*").alias("deliveries"),
        )
        .select(table.key, "arrival.*", *value_columns, "ts_ms", "deliveries")
    )


def compute_landing_delays(logs: RawLogs, late_threshold: timedelta = DAY) -> DataFrame:
    """Compute exact delay percentiles and counts of late and stale-on-arrival rows per table and landing day.

    Percentiles are derived from a cumulative count over distinct delays. Spark's exact percentile
    aggregate would instead collect each day's values in a single task.
    """
    spark = logs.account.sparkSession
    histograms = run_concurrently(
        spark,
        [
            partial(_delay_histogram, changes, table)
            for table, changes in logs.by_table()
        ],
    )
    daily_window = KeyedWindow.of(
        materialize(union_all(histograms)), ["landed_day", "table_name"], ["delay"]
    )
    return (
        daily_window.scan(within=running_sum("rows"), total=partition_sum("rows"))
        .rows()
        .groupBy("table_name", "landed_day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr(
                "min(delay) FILTER (WHERE 100 * within >= 50 * total) AS median_delay_ms"
            ),
            F.expr(
                "min(delay) FILTER (WHERE 100 * within >= 95 * total) AS p95_delay_ms"
            ),
            F.max("delay").alias("max_delay_ms"),
            F.sum(
                F.when(
                    F.col("delay") > to_millis(late_threshold), F.col("rows")
                ).otherwise(0)
            ).alias("late_rows"),
            F.sum("stale").alias("stale_rows"),
        )
    )


def _delay_histogram(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Count total `rows` and `stale` rows per landing day and delay in milliseconds."""
    # Rows with the same landing time are ordered by ts_ms, so only an earlier landing can make a row stale.
    order_by = ["landed_at", "ts_ms", "file_row"]
    arrival_window = KeyedWindow.of(
        changes.select(table.key, *order_by), [table.key], order_by
    ).without_copies()
    delay_ms = period_index("landed_at", timedelta(milliseconds=1)) - F.col("ts_ms")
    return (
        arrival_window.scan(newest=running_max("ts_ms"))
        .rows()
        .groupBy(utc_day("landed_at").alias("landed_day"), delay_ms.alias("delay"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("newest") > F.col("ts_ms")).alias("stale"),
        )
        .withColumn("table_name", F.lit(table.raw_name))
    )
