"""Detection of hot keys, which have too many rows to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.tallyhouse.hotKeyRows"
"""Session config for the row count at which a key is split across multiple tasks."""

_DEFAULT_HOT_KEY_ROWS = 50_000
# Expected number of sampled rows for a key at the threshold. A key twice that size is then almost certain
# to be detected.
_SAMPLE_ROWS_AT_THRESHOLD = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_filter(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate that is true for hot keys and false for all others, or None if no key is hot.

    Key counts come from a sample, which affects only how a row is processed, never the result. The number
    of hot keys is capped at the shuffle partition count, since any further key has fewer rows than an
    average partition.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    sample_rate = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    key_hash_sql = f"xxhash64({', '.join(key)})"
    key_counts = (
        df.select(*key)
        .sample(sample_rate, seed=0)
        .groupBy(F.expr(key_hash_sql).alias("fingerprint"))
        .count()
    )
    hot_keys = key_counts.where(F.col("count") >= threshold * sample_rate).orderBy(
        F.desc("count")
    )
    hash_literals = [
        f"{row.fingerprint}L" for row in hot_keys.head(get_shuffle_partitions(spark))
    ]
    return (
        F.expr(f"{key_hash_sql} IN ({', '.join(hash_literals)})")
        if hash_literals
        else None
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into ordinary-key rows and hot-key rows. The latter is None if no key is hot.

    `df` is read once for sampling and once per output, so it should be a direct file scan.
    """
    is_hot = build_hot_key_filter(df, key)
    return (df, None) if is_hot is None else (df.where(~is_hot), df.where(is_hot))
