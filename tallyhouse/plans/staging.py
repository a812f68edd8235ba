"""Staging layer: the latest row per key, with ids cast to strings and the capture time as `event_time`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.bank import CHANGE_COLUMNS, SourceTable
from tallyhouse.functions.instants import event_time
from tallyhouse.operators.frames import cast_to
from tallyhouse.operators.latest import latest_by_key

_COLUMN_RENAMES = {"run_type": "transaction_type"}


def staging_name(table: SourceTable) -> str:
    return f"stg_{table.name}"


def staged_columns(table: SourceTable) -> dict[str, str]:
    return {
        _COLUMN_RENAMES.get(name, name): "string" if name.endswith("_id") else sql_type
        for name, sql_type in {**table.columns, **CHANGE_COLUMNS}.items()
    }


def get_current_rows(change_log: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest row per key, keeping the change log's column names and types.

    The raw event_time comes from the consumer's local clock, so it is recomputed from ts_ms.
    """
    return latest_by_key(change_log, table.key).withColumn("event_time", event_time())


def with_model_names(df: DataFrame) -> DataFrame:
    """Rename source columns to the names used by the models."""
    return df.withColumnsRenamed(_COLUMN_RENAMES)


def to_staging_schema(
    current_rows: DataFrame, table: SourceTable, key_type: str = "string"
) -> DataFrame:
    """Conform the output of `get_current_rows` to the staging schema, casting the primary key to `key_type`."""
    return cast_to(
        with_model_names(current_rows), staged_columns(table) | {table.key: key_type}
    )


def build_staging_model(change_log: DataFrame, table: SourceTable) -> DataFrame:
    """Build a table's staging model. Values come from the latest row, even if they are null or invalid."""
    return to_staging_schema(get_current_rows(change_log, table), table)


def publish_staging_view(change_log: DataFrame, table: SourceTable) -> DataFrame:
    """Register the staging model as the temp view `stg_<table>` and return it."""
    staging_df = build_staging_model(change_log, table)
    staging_df.createOrReplaceTempView(staging_name(table))
    return staging_df
