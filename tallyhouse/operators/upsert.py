"""Upsert and diff operators for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import cast_to


def join_old_and_new(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join into one row per key, with structs `old` and `new` that are null for a missing side.

    Both sides must be unique on the join key. The comparison is null-safe.
    """
    left = old.select(F.struct(*old.columns).alias("old"))
    right = new.select(F.struct(*new.columns).alias("new"))
    return left.join(
        right,
        F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in key)),
        "full",
    )


def upsert(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    new_only: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys, overwrite matched rows in full and retain rows that are absent from `new`.

    `insert_only` columns, such as the run that first wrote a row, keep their existing values. `new_only`
    columns are set to null in rows absent from `new`. Keys must not be null. The join uses the types of
    `new`, so `new` is not shuffled if it is already partitioned by key.
    """
    row = F.struct(*new.columns)
    existing = cast_to(old, dict(new.dtypes)).select(*key, row.alias("old"))
    joined = existing.join(new.select(*key, row.alias("new")), list(key), "full")
    overrides = dict.fromkeys(insert_only, F.coalesce("old", "new")) | dict.fromkeys(
        new_only, F.col("new")
    )
    return joined.select(
        *(
            overrides.get(name, F.coalesce("new", "old"))[name].alias(name)
            for name in new.columns
        )
    )


def diff_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Return the inserted, updated and deleted rows. Column `flag` is true for rows found only in `old`."""
    changed = join_old_and_new(old, new.select(*old.columns), key).where(
        "NOT old <=> new"
    )
    flagged = changed.select(
        F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias(flag)
    )
    return flagged.select("row.*", flag)
