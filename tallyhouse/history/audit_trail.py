"""A column-level audit trail of customers and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ARRIVAL_COLUMNS, SourceTable
from tallyhouse.functions.instants import event_time
from tallyhouse.operators.versions import find_changed_keys, detect_tracked_changes
from tallyhouse.storage.scratch import materialize


def column_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per event and tracked column that differs from the key's previous row, with values as strings."""
    diff_structs = [
        F.expr(
            f"struct('{name}' AS column_name, string(before.{name}) AS old_value, string({name}) AS new_value)"
        )
        for name in table.tracked
    ]
    changed_keys = materialize(
        find_changed_keys(
            changes.select(table.key, *table.tracked).distinct(), table.key
        )
    )
    return (
        detect_tracked_changes(changes, table.key, table.tracked, changed_keys)
        .rows()
        .where("before IS NOT NULL")
        .select(
            F.lit(table.raw_name).alias("table_name"),
            F.col(table.key).cast("string").alias("row_id"),
            *ARRIVAL_COLUMNS,
            F.inline(F.array(*diff_structs)),
            event_time().alias("changed_at"),
        )
        .where("NOT old_value <=> new_value")
    )
