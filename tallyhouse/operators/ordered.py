"""Skew-tolerant window functions, such as running totals, lag and lead.

A standard window sorts all rows of a key in one task. That is fastest for ordinary keys, but a clearing
account can make up a third of a log. Such hot keys are instead range-partitioned by their key and ordering
columns into evenly sized slices. Windows are evaluated within each slice, then combined with values carried
over from the other slices through a small table of per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.skew import build_hot_key_filter, get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class KeyedWindow:
    """Rows partitioned by `key` and sorted by `order` for window computations. Null is a valid key.

    Operations can be chained, and ordinary keys are shuffled only once for the whole chain:

        KeyedWindow.of(legs, ["account_id"], ["ts_ms"]).scan(balance=running_sum("amount")).rows()
    """

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> KeyedWindow:
        """Create a window over `df`, separating hot keys from ordinary keys.

        `df` is read up to three times, so materialize it first if it is expensive to compute.
        """
        is_hot = build_hot_key_filter(df, key)
        if is_hot is None:
            return cls(key, order_by, df)
        return cls(key, order_by, df.where(~is_hot), df.where(is_hot), is_hot)

    def among(self, keys_df: DataFrame) -> KeyedWindow:
        """Filter to the given distinct keys. For ordinary keys, the semi join shares the window's shuffle."""
        return self._map(
            lambda df: df.join(keys_df, list(self.key), "semi"),
            # Safe to broadcast: there is at most one hot key per shuffle partition.
            lambda df: df.join(
                F.broadcast(keys_df.where(self.is_hot)), list(self.key), "semi"
            ),
        )

    def without_copies(self) -> KeyedWindow:
        """Drop duplicate rows. Hot keys are deduplicated map-side before the shuffle."""
        return self._map(
            lambda df: df.repartition(*self.key).distinct(), lambda df: df.distinct()
        )

    def without_hot_copies(self) -> KeyedWindow:
        """Deduplicate hot keys only, since range partitioning can't split identical rows across slices.

        This is a cheaper alternative to `without_copies` when duplicates don't affect the result.
        """
        return self._map(lambda df: df, lambda df: df.distinct())

    def where(self, condition: Column) -> KeyedWindow:
        return self._map(lambda df: df.where(condition), lambda df: df.where(condition))

    def scan(self, **scans: Scan) -> KeyedWindow:
        """Add one column per scan. Ties on the key and ordering columns are broken arbitrarily."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        return self._map(
            lambda df: df.withColumns(
                {name: scan.within(window) for name, scan in scans.items()}
            ),
            lambda df: scan_in_slices(df, self.key, self.order, scans),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _map(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> KeyedWindow:
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )


@dataclass(frozen=True)
class Scan:
    """A window computation that can be evaluated per slice and combined across slices."""

    within: Callable[[WindowSpec], Column]
    """Computes the result within one window partition: an entire key, or one slice of a hot key."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a single summary value, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, using a window over its key's slice summaries."""
    combine: Callable[[Column, Column], Column] = F.coalesce
    """Combines the slice-local result with the carried value, which may be null."""


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum of a non-null value, up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_preceding_frame(window)),
        combine=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def running_count() -> Scan:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum, up to and including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_running_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def partition_sum(value: Column | str) -> Scan:
    """Compute the sum over all rows of the key."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_unbounded_frame(window)),
        combine=lambda _, carried: carried,
    )


def forward_fill(value: Column | str) -> Scan:
    """Get the last non-null value, up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        carry=lambda slice_last, window: F.last(slice_last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def partition_last_non_null(value: Column | str) -> Scan:
    """Get the last non-null value over all rows of the key."""
    return replace(
        forward_fill(value),
        within=lambda window: F.last(value, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        carry=lambda slice_last, window: F.last(slice_last, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        combine=lambda _, carried: carried,
    )


def lag_value(value: Column | str) -> Scan:
    """Get the previous row's value, or null for a key's first row. Wrap nullable values in a struct."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda slice_last, window: F.lag(slice_last).over(window),
    )


def lead_value(value: Column | str) -> Scan:
    """Get the next row's value, or null for a key's last row. Wrap nullable values in a struct."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda slice_first, window: F.lead(slice_first).over(window),
    )


def with_slice_id(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split rows into even slices, adding a `SLICE_COLUMN` ID that is non-decreasing in `key` and `order_by`.

    Spark resamples the range boundaries on every evaluation, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition directly by slice ID. Hashing so few values would put several slices in the same task."""
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), SLICE_COLUMN
    )


def scan_in_slices(
    hot_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add one column per scan to the hot-key rows returned by `split_hot_keys`."""
    sliced_df = with_slice_id(hot_df, key, order_by)
    summaries = sliced_df.groupBy(*key, SLICE_COLUMN).agg(
        *(scan.summary(F.struct(*order_by)).alias(name) for name, scan in scans.items())
    )
    key_window = Window.partitionBy(*key).orderBy(SLICE_COLUMN)
    carried = summaries.select(
        *key,
        SLICE_COLUMN,
        *(
            scan.carry(F.col(name), key_window).alias(f"_inherited_{name}")
            for name, scan in scans.items()
        ),
    )
    slice_window = Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order_by)
    local = repartition_by_slice(sliced_df).withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    results = [
        scan.combine(F.col(name), F.col(f"_inherited_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    # Safe to broadcast: hot keys and slices are each bounded by the shuffle partition count, so there are
    # at most twice that many summaries.
    return join_null_safe(
        local, F.broadcast(carried), [*key, SLICE_COLUMN], "left"
    ).select(*hot_df.columns, *results)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
