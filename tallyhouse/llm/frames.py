"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import get_shuffle_partitions

BROADCAST_ROWS_CONF = "spark.tallyhouse.broadcastRows"
"""Session config key for the maximum number of narrow rows (ids and positions) to broadcast."""

_DEFAULT_BROADCAST_ROWS = 500_000


def pack_row_struct(df: DataFrame, *exclude_cols: str) -> DataFrame:
    """Pack all columns except `exclude_cols` into a `row` struct to avoid name collisions with temporary columns."""
    return df.drop(*exclude_cols).select(F.struct("*").alias("row"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest, keeping the row whose text sorts last.

    If there are no duplicates, only the ids are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if (
        not docs.groupBy("doc_id")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .count()
    ):
        return docs
    sort_key = F.struct("row.text", F.col("row").cast("string"))
    return (
        pack_row_struct(docs)
        .groupBy("row.doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is within the limit; otherwise joins shuffle it."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= max_rows else df


def random_sort_columns(
    spark: SparkSession, *hash_cols: Column | str
) -> dict[str, Column]:
    """Return the columns `draw`, a deterministic pseudorandom sort key, and `stretch`, its equal-width range bucket."""
    sort_key = F.shiftrightunsigned(F.xxhash64(*hash_cols), 2)
    return {
        "draw": sort_key,
        "stretch": F.call_function(
            "div", sort_key, F.lit(2**62 // get_shuffle_partitions(spark) + 1)
        ),
    }


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add the sum of `weight` (by default, the row count) over the preceding rows in each group.

    Groups are ordered by the range bucket `stretch`, then by `order_cols`. Group keys and buckets must not be null.
    Buckets are sorted independently and only their totals are combined, so groups can be arbitrarily large.
    The input is scanned twice and shuffled once.
    """
    weight = F.lit(1).cast("bigint") if weight is None else weight
    bucket_keys = [*group_cols, "stretch"]
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("stretch")
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(weight).alias("total"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        (F.sum("total").over(group_window) - F.col("total")).alias("earlier"),
    )
    local_sums = df.withColumn(output_col, F.sum(weight).over(bucket_window) - weight)
    return (
        local_sums.join(bucket_offsets, bucket_keys)
        .withColumn(output_col, F.col(output_col) + F.col("earlier"))
        .drop("earlier")
    )


def range_join(
    points: DataFrame,
    position_col: str,
    intervals: DataFrame,
    join_keys: Sequence[str],
    bin_size: int,
    max_binned_rows: int,
) -> DataFrame:
    """Join each point to the interval [`first`, `first` + `count`) that contains it and matches on `join_keys`.

    Positions are grouped into bins of width `bin_size`, so each point is compared only with nearby intervals.
    `max_binned_rows` is an upper bound on the number of (interval, bin) pairs.
    """
    overlapping_bins = F.expr(
        f"sequence(first DIV {bin_size}, (first + count - 1) DIV {bin_size})"
    )
    binned_intervals = broadcast_if_small(
        intervals.where("count > 0").withColumn("cell", F.explode(overlapping_bins)),
        max_binned_rows,
    )
    candidates = points.withColumn(
        "cell", F.expr(f"{position_col} DIV {bin_size}")
    ).join(binned_intervals, [*join_keys, "cell"])
    return candidates.where(
        f"{position_col} >= first AND {position_col} < first + count"
    ).drop("cell")
