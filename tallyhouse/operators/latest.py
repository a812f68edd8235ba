"""Deduplication of a change log to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import ORDER_COLUMNS
from tallyhouse.operators.frames import union_all


def change_order_columns(change_log: DataFrame) -> list[str]:
    """Return the change-ordering columns that are present in the log."""
    existing_columns = change_log.columns
    return [name for name in ORDER_COLUMNS if name in existing_columns]


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, by default its latest change."""
    return _first_per_key(
        df,
        key,
        [F.desc_nulls_last(name) for name in order_by or change_order_columns(df)],
    )


def earliest_by_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key, by default its earliest change."""
    return _first_per_key(
        df,
        key,
        [F.asc_nulls_first(name) for name in order_by or change_order_columns(df)],
    )


def compare_with_stored(
    stored: DataFrame, incoming: DataFrame, key: str, earliest: bool = False
) -> DataFrame:
    """Compare incoming rows with stored rows, returning the structs `old` and `new` for each key.

    `old` is the latest stored row, or the earliest if `earliest` is set. `new` is the incoming row chosen
    the same way if it supersedes `old`, and null otherwise, so an exact duplicate is a no-op.
    """
    order_by = change_order_columns(incoming)
    row_struct = F.struct(
        *order_by, *(name for name in incoming.columns if name not in order_by)
    )
    agg_func = F.min if earliest else F.max
    combined = union_all(
        [
            stored.select(key, row_struct.alias("old")),
            incoming.select(key, row_struct.alias("new")),
        ]
    )
    old, new = agg_func("old"), agg_func("new")
    should_upsert = old.isNull() | (new < old if earliest else new > old)
    return combined.groupBy(key).agg(
        old.alias("old"), F.when(should_upsert, new).alias("new")
    )


def _first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Spark plans a filter on rank 1 as a group limit on both sides of the shuffle, so a hot key shuffles
    # one row per map task. Unlike max_by over a struct, this lets unused columns be pruned from the scan.
    window = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(
        *order_by
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )
