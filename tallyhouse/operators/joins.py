"""Joins for skewed foreign keys and nullable join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a dimension that is unique on `key`, splitting hot keys across tasks.

    Spark broadcasts the dimension only if it is small enough. Otherwise adaptive query execution splits skewed
    partitions of `df`, but only if both sides come directly from a shuffle and no downstream operator depends
    on the join's partitioning. A dimension that was just aggregated by the same key breaks the first condition,
    and a subsequent aggregation breaks the second. Adding the key's hash to the join keys restores both.
    One bit of the hash is enough, and unlike the full hash it adds almost nothing to a compressed shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    left_types = dict(df.dtypes)
    right_types = dict(dimension.dtypes)
    if any(left_types[name] != right_types[name] for name in join_keys):
        raise TypeError(
            f"{join_keys} must have the same types on both sides of a lookup"
        )
    hash_bit = F.xxhash64(*join_keys).bitwiseAND(1)
    left = df.withColumn(_KEY_HASH, hash_bit)
    right = dimension.withColumn(_KEY_HASH, hash_bit)
    return left.join(right, [*join_keys, _KEY_HASH], how).drop(_KEY_HASH)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
