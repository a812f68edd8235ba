"""Data-skipping filters for looking up a small batch of values in a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 64


def build_range_filter(
    values_df: DataFrame,
    name: str,
    margin: int = 0,
    spanned_by: tuple[str, str] | None = None,
) -> Column:
    """Build a predicate on column `name` that matches all its values in `values_df` with few false positives.

    Values are split into equal-width buckets, and each non-empty bucket yields one min/max range. A single
    very late row therefore adds its own range instead of widening one across all history. Parquet checks the
    ranges against row group and page statistics. Numeric and temporal ranges are padded by `margin` on both
    sides (in microseconds for timestamps); string values should be mostly numeric. With `spanned_by`, the
    predicate instead checks whether the interval between those two columns overlaps a range.
    """
    column = F.col(name)
    sql_type = dict(values_df.dtypes)[name]
    conversions = {
        "timestamp": (F.unix_micros, F.timestamp_micros),
        "date": (F.unix_date, F.date_from_unix_date),
    }
    to_primitive, from_primitive = conversions.get(sql_type, (lambda value: value,) * 2)
    primitive = to_primitive(column)
    positions_df = values_df.select(
        primitive.alias("value"),
        primitive.try_cast("bigint").cast("double").alias("place"),
    )
    min_position, max_position = positions_df.agg(
        F.zeroifnull(F.min("place")), F.zeroifnull(F.max("place"))
    ).first()
    bucket = F.floor(
        (F.col("place") - min_position)
        * _NUM_BUCKETS
        / (max_position - min_position + 1)
    )
    ranges = (
        positions_df.groupBy(bucket, F.isnull("value"))
        .agg(F.min("value"), F.max("value"))
        .collect()
    )

    def build_predicate(lower, upper) -> Column:
        if lower is None:
            return column.isNull()
        if margin:
            lower, upper = max(lower - margin, -(2**63)), min(upper + margin, 2**63 - 1)
        start, end = (from_primitive(F.lit(bound)) for bound in (lower, upper))
        if spanned_by:
            return (F.col(spanned_by[0]) <= end) & (F.col(spanned_by[1]) >= start)
        return column == start if lower == upper else column.between(start, end)

    return _any_of([build_predicate(lower, upper) for *_, lower, upper in ranges])


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
