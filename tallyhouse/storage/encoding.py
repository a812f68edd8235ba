"""Parquet encoding and row group settings for tables of IDs, monetary amounts and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame

_ROW_GROUP_BYTES = 8 * 2**20
_HIGH_CARDINALITY_TYPES = ("bigint", "decimal", "timestamp")


def get_write_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options tuned for fast writes and evenly parallelized reads.

    Dictionary encoding is slow and saves little space on high-cardinality columns. Row groups are kept small
    because a task reads whole row groups, so a few single-row-group files would leave most of a cluster idle.
    """
    high_cardinality_columns = (
        name
        for name, sql_type in df.dtypes
        if sql_type.startswith(_HIGH_CARDINALITY_TYPES)
    )
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }
    return options | {
        "parquet.block.size": str(_ROW_GROUP_BYTES),
        "parquet.size.statistics.enabled": "false",
    }
