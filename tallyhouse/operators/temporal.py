"""Temporal joins and aggregations that avoid per-key cross products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.instants import to_micros, period_index
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    KeyedWindow,
    partition_last_non_null,
    forward_fill,
    running_sum,
    scan_in_slices,
)
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.operators.versions import find_changed_keys
from tallyhouse.storage.scratch import materialize


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    order_by: Sequence[str],
    event_id: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, and to its latest state overall.

    Adds the structs `state_then` and `state_now`, which are null if no such state exists. The first column
    of `order_by` is the timestamp, present on both sides; the rest break ties between states.
    Both sides are unioned into one timeline per key, and the state is forward-filled.
    """
    time_col, *tiebreakers = order_by
    value_cols = [
        name for name in states.columns if name != key and name not in order_by
    ]
    # A key with a single state only needs its earliest timestamp. These rows are harmless for other keys:
    # their tiebreakers are null, so they sort before the real rows with the same timestamp.
    first_seen = materialize(
        states.dropna(subset=key)
        .groupBy(key, *value_cols)
        .agg(F.min(time_col).alias(time_col))
    )
    state_rows = union_all(
        [
            lookup_join(states, find_changed_keys(first_seen, key), key, "semi"),
            first_seen,
        ]
    )
    merged = materialize(
        union_all(
            [
                events,
                state_rows.select(
                    key, *order_by, F.struct(*value_cols).alias("_state")
                ),
            ]
        )
    )
    # State rows have a null event id and nulls sort first, so they precede events with the same timestamp.
    timelines = KeyedWindow.of(
        merged, [key], [time_col, event_id, *tiebreakers]
    ).without_hot_copies()
    filled = timelines.scan(
        state_then=forward_fill("_state"), state_now=partition_last_non_null("_state")
    )
    return (
        filled.rows()
        .where("_state IS NULL")
        .select(*events.columns, "state_then", "state_now")
    )


def with_trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    lookback: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add per-key trailing sums of non-null values over the interval [t - `lookback`, t).

    The work is linear in the row count. Spark re-aggregates a sliding range frame for every row, so each
    sum is computed as the difference between two cumulative sums.
    """
    regular_rows, hot_rows = split_hot_keys(materialize(df), [key])
    window = Window.partitionBy(key).orderBy("_at")

    def sum_older_than(value: Column, age: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -age - 1)),
            F.lit(0),
        )

    sums = {
        name: sum_older_than(col, 0) - sum_older_than(col, to_micros(lookback))
        for name, col in values.items()
    }
    summed = (
        regular_rows.withColumn("_at", F.unix_micros(time_col))
        .withColumns(sums)
        .drop("_at")
    )
    if hot_rows is None:
        return summed
    return summed.unionByName(
        _with_bucketed_trailing_sums(hot_rows, key, time_col, row_id, lookback, values)
    )


def _with_bucketed_trailing_sums(
    hot_rows: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    lookback: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add trailing sums for hot keys using a running sum of deltas.

    A window frame can't span buckets, so each value is added at its timestamp and subtracted `lookback` later.
    """
    micros = F.unix_micros(time_col)

    def build_step(step_micros: Column, phase: int, sign: int) -> Column:
        deltas = (
            (value * sign).alias(f"_delta_{name}") for name, value in values.items()
        )
        row = F.when(F.lit(sign == 0), F.struct(*hot_rows.columns)).alias("_row")
        return F.struct(
            step_micros.alias("_at"), F.lit(phase).alias("_phase"), row, *deltas
        )

    # At a given timestamp, every row reads the sum before any value is added or subtracted.
    read = build_step(micros, 0, 0)
    add = build_step(micros, 1, 1)
    evict = build_step(micros + to_micros(lookback), 2, -1)
    steps = hot_rows.select(key, row_id, F.inline(F.array(read, add, evict)))
    sums = {name: running_sum(f"_delta_{name}") for name in values}
    return (
        scan_in_slices(steps, [key], ["_at", "_phase", row_id], sums)
        .where("_phase = 0")
        .select("_row.*", *values)
    )


def sessions(
    intervals: DataFrame, key: str, gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Sessionize each key by merging [`session_start`, `session_end`] intervals that are at most `gap` apart.

    An interval may be a single timestamp or an existing session. Intervals that start in the same period
    of length `gap` always merge, so they are pre-aggregated. The size of each window partition is then
    bounded by the number of periods in the time range rather than by the row count.
    """
    start, end = "session_start", "session_end"
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sums),
    ]
    periods = intervals.groupBy(key, period_index(start, gap).alias("_period")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(key).orderBy("_period")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        periods.withColumn(
            "_breaks",
            F.unix_micros(start) - F.unix_micros(prev_max_end) > to_micros(gap),
        )
        .withColumn("_session", F.count_if("_breaks").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
