"""SCD Type 2 history: row versions with a validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.instants import event_time, timestamp_literal, next_midnight
from tallyhouse.operators.latest import change_order_columns, latest_by_key
from tallyhouse.operators.ordered import (
    KeyedWindow,
    lead_value,
    lag_value,
    running_count,
)

VALIDITY_COLUMNS = {"valid_from": "timestamp", "valid_to": "timestamp"}


def compute_snapshot_changes(
    snapshot: DataFrame,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_at: datetime,
) -> DataFrame:
    """Return the versions that a snapshot run opens or closes, to be merged on `key` and `valid_from`.

    A new key, or one whose tracked columns differ from its open version, opens a version at `run_at`.
    Keys absent from `current` and changes to untracked columns are ignored. To keep runs idempotent,
    a version opened at `run_at` is replaced rather than closed, and one opened later is left unchanged.
    """
    run_ts = timestamp_literal(run_at)
    open_versions = snapshot.where("valid_to IS NULL")
    existing = open_versions.select(
        key, F.struct(*current.columns, *VALIDITY_COLUMNS).alias("_open")
    )
    old = F.col("_open")
    has_changed = ~F.struct(*tracked).eqNullSafe(
        F.struct(*(old[name].alias(name) for name in tracked))
    )
    changed = current.join(existing, key, "left").where(
        old.isNull() | (has_changed & (old["valid_from"] <= run_ts))
    )

    opened = F.struct(
        *current.columns,
        run_ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    closed = old.withField("valid_to", run_ts)
    return changed.select(
        F.inline(
            F.when(old["valid_from"] < run_ts, F.array(closed, opened)).otherwise(
                F.array(opened)
            )
        )
    )


def find_changed_keys(states: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than one state. `states` must already be deduplicated.

    Most keys never change state. Counting needs no sort, so it is a cheap way to filter those keys out.
    """
    return states.groupBy(key).count().where("count > 1").select(key)


def detect_tracked_changes(
    log: DataFrame, key: str, tracked: Sequence[str], keys: DataFrame | None = None
) -> KeyedWindow:
    """Return each key's first row and every row that changes a tracked column, optionally limited to `keys`.

    The struct `before` holds the previous row's tracked columns, and is null for a key's first row.
    """
    order_cols = change_order_columns(log)
    values = F.struct(*tracked)
    timelines = KeyedWindow.of(
        log.select(key, *order_cols, *tracked), [key], order_cols
    )
    filtered = timelines if keys is None else timelines.among(keys)
    return (
        filtered.without_hot_copies()
        .scan(before=lag_value(values))
        .where(~values.eqNullSafe(F.col("before")))
    )


def build_versions_from_log(
    log: DataFrame, key: str, tracked: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Build every version in the change log, valid from its capture time, optionally limited to `keys`."""
    numbered = detect_tracked_changes(log, key, tracked, keys).scan(
        version_no=running_count(), next_ms=lead_value("ts_ms")
    )
    return numbered.rows().select(
        key,
        "version_no",
        *tracked,
        event_time().alias("valid_from"),
        event_time("next_ms").alias("valid_to"),
    )


def build_nightly_versions(
    log: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build the versions that a snapshot run at every UTC midnight would have produced from the log.

    All nights are computed in one pass. The log is first deduplicated to one row per key and night, so
    window partitions are bounded by the number of days, even for hot keys.
    """
    order_cols = change_order_columns(log)
    nightly_latest = latest_by_key(
        log.withColumn("valid_from", next_midnight("landed_at")), [key, "valid_from"]
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    row = F.struct(
        *order_cols,
        *(name for name in log.columns if name != key and name not in order_cols),
    )
    running_latest = nightly_latest.select(
        key, "valid_from", F.max(row).over(window).alias("row")
    )
    values = F.struct(*tracked)
    return (
        running_latest.select(key, "row.*", "valid_from")
        .withColumn("_unchanged", values.eqNullSafe(F.lag(values).over(window)))
        .where("NOT _unchanged")
        .select(
            *log.columns,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )
