"""Change feed audits: offset gaps, field drift, batch manifests and row states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import DELETE_OP, OFFSET_COLUMNS, ORDER_COLUMNS, TABLES
from tallyhouse.functions.instants import file_stamp
from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.ordered import KeyedWindow, running_count
from tallyhouse.sources.messages import (
    POSITION_COLUMNS,
    changes,
    flatten,
    extract_image_fields,
    per_table,
)
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.scratch import materialize

EVENT_COLUMNS = {
    "table_name": "string",
    "row_id": "bigint",
    "parent_id": "bigint",
    "op": "string",
    **ORDER_COLUMNS,
}
"""Columns of a change or delete event needed to determine whether its row still exists."""

_OFFSETS_PER_BLOCK = 2**14


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report duplicate deliveries and offset gaps for each topic partition.

    Offsets are aggregated within blocks first and then across blocks, so that no single task has to
    process all the offsets of a partition.
    """
    partition_keys = ["topic", "partition_no"]
    offset = F.col("log_offset")
    offsets = (
        messages.groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
        .withColumns(
            {
                "first_offset": offset,
                "last_offset": offset,
                "block": floor_div(offset, _OFFSETS_PER_BLOCK),
            }
        )
        .withColumns({"messages": F.lit(1), "gaps": F.lit(0), "longest_gap": F.lit(0)})
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(offsets, [*partition_keys, "block"]), partition_keys
    ).selectExpr(
        *partition_keys,
        "deliveries",
        "messages",
        "deliveries - messages AS repeats",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - messages AS missing_offsets",
        "gaps",
        "longest_gap",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge the statistics of each group's disjoint offset ranges, adding the gaps between ranges."""
    previous_offset = F.lag("last_offset").over(
        Window.partitionBy(*group_keys).orderBy("first_offset")
    )
    return (
        offset_ranges.withColumn("skipped", F.col("first_offset") - previous_offset - 1)
        .groupBy(*group_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("skipped") > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", "skipped")).alias("longest_gap"),
        )
    )


def detect_field_drift(decoded: DataFrame) -> DataFrame:
    """Report present, null and absent counts and first and last seen times per table and `after` field."""
    message_fields = changes(decoded).select(
        "table_name",
        *OFFSET_COLUMNS,
        "broker_time",
        extract_image_fields(F.col("message_value")).alias("members"),
    )
    field_stats = (
        message_fields.distinct()
        .select(
            "table_name",
            "broker_time",
            F.inline("members").alias("field_name", "is_null"),
        )
        .groupBy("table_name", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if("is_null").alias("null_values"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    # Every change includes its table's primary key, so the highest field count equals the number of changes.
    change_count = F.max("present").over(Window.partitionBy("table_name"))
    return field_stats.select(
        "table_name",
        "field_name",
        per_table(lambda table: F.col("field_name").isin(*table.columns)).alias(
            "is_declared"
        ),
        "present",
        "null_values",
        (change_count - F.col("present")).alias("absent"),
        "first_seen",
        "last_seen",
    )


def build_batch_manifest(decoded: DataFrame, batch_size: int) -> DataFrame:
    """Group each table's changes, in broker order, into batches of `batch_size` with paths named by flush time."""
    order_by = ["broker_time", *OFFSET_COLUMNS]
    window = KeyedWindow.of(
        materialize(changes(decoded).select("table_name", *order_by)),
        ["table_name"],
        order_by,
    )
    batches = (
        window.without_copies()
        .scan(row_no=running_count())
        .rows()
        .groupBy(
            "table_name",
            (floor_div(F.col("row_no") - 1, batch_size) + 1).alias("batch_no"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("broker_time").alias("opened_at"),
            F.max("broker_time").alias("flushed_at"),
        )
    )
    path = F.format_string(
        "%s/%s_%s_%d.parquet",
        "table_name",
        "table_name",
        file_stamp("flushed_at"),
        "batch_no",
    )
    return batches.withColumns(
        {"is_remainder": F.col("row_count") < batch_size, "object_path": path}
    )


def classify_row_states(decoded: DataFrame) -> DataFrame:
    """Classify each row in the feed as live, deleted, or cascade-deleted with its customer or account."""
    parent_id = per_table(lambda table: F.expr(table.parent_key or "NULL"))
    events = pad_to(
        flatten(decoded.where("reason IS NULL")).withColumn("parent_id", parent_id),
        EVENT_COLUMNS,
    )
    return get_last_events_with_state(events).select(
        "table_name", "row_id", "state", F.col("ts_ms").alias("last_ts_ms")
    )


def get_last_events_with_state(events: DataFrame) -> DataFrame:
    """Return the latest event for each row, with the row's resulting `state`.

    The source cascades deletes from customers to accounts to transactions, but the cascaded delete
    events may be missing from the feed. A change that follows a delete re-creates the row.
    """
    # Put row_id first, since sorting is only fast when the leading column has high cardinality.
    latest = latest_by_key(events.where("row_id IS NOT NULL"), ["row_id", "table_name"])
    last_events = materialize(latest, **get_write_options(latest))

    state = (
        F.when(F.col("op") == DELETE_OP, "deleted")
        .when(F.col("parent_gone"), "cascaded")
        .otherwise("live")
    )
    table_states: list[DataFrame] = []
    deleted_rows = last_events.limit(0)
    for table in TABLES:
        deleted_parents = deleted_rows.select(
            F.col("row_id").alias("parent_id"), F.lit(True).alias("parent_gone")
        )
        rows = lookup_join(
            last_events.where(F.col("table_name") == table.name),
            deleted_parents,
            "parent_id",
        )
        table_states.append(rows.withColumn("state", state))
        deleted_rows = table_states[-1].where("state <> 'live'")
    return union_all(table_states)
