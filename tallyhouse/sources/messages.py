"""Decode CDC messages and route each to exactly one output: a table's changes, deletes or quarantine.

A message's envelope is its JSON `payload` field or, for converters that omit it, the top-level object.
It holds the operation (`op`), the capture time (`ts_ms`) and the `before` and `after` row images.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import (
    DELETE_OP,
    OFFSET_COLUMNS,
    SOURCE_COLUMNS,
    TABLES,
    SourceTable,
)
from tallyhouse.functions.instants import event_time
from tallyhouse.functions.json_values import (
    from_json_value,
    is_rounded_number,
    build_object_schema,
    with_parsed_object,
)
from tallyhouse.operators.frames import with_pushdown_barrier

TOPIC_PREFIX = "banking.public."
TOPICS = tuple(TOPIC_PREFIX + table.name for table in TABLES)
POSITION_COLUMNS = ("topic", "partition_no", "log_offset")

DELETE_COLUMNS = {
    "table_name": "string",
    **OFFSET_COLUMNS,
    "row_id": "bigint",
    "ts_ms": "bigint",
    "event_time": "timestamp",
}
QUARANTINE_COLUMNS = {
    "topic": "string",
    **OFFSET_COLUMNS,
    "reason": "string",
    "message_key": "string",
    "message_value": "string",
    "broker_time": "timestamp",
}

_KEYS_TYPE = build_object_schema({table.key: "bigint" for table in TABLES})
_ENVELOPE_FIELDS = {
    "op": "string",
    "ts_ms": "bigint",
    "before": _KEYS_TYPE,
    "after": build_object_schema(SOURCE_COLUMNS),
}


def decode(messages: DataFrame) -> DataFrame:
    """Add table_name, op, ts_ms, row_id, the parsed `after` and, for invalid messages, a quarantine `reason`.

    Never fails on malformed content. There is no shuffle, so it works on streams and keeps duplicates.
    """
    document_fields = {
        "payload": build_object_schema(_ENVELOPE_FIELDS),
        **_ENVELOPE_FIELDS,
    }
    decoded = (
        with_parsed_object(
            messages, "document", F.col("message_value"), document_fields
        )
        .withColumn("envelope", _extract_envelope())
        .withColumns(_extract_envelope_fields())
        .withColumn("row_id", _extract_row_id())
        .withColumn("reason", _quarantine_reason())
        .drop("document", "envelope")
    )
    return with_pushdown_barrier(decoded, "op", "ts_ms", "after", "row_id", "reason")


def changes(decoded: DataFrame) -> DataFrame:
    """Return the valid messages that have a row image: inserts, updates and initial snapshot rows."""
    return decoded.where(F.col("reason").isNull() & (F.col("op") != DELETE_OP))


def deletes(decoded: DataFrame) -> DataFrame:
    """Return the delete events. row_id comes from `before`, then the message key, and is null if neither has it."""
    delete_events = decoded.where(F.col("reason").isNull() & (F.col("op") == DELETE_OP))
    return delete_events.withColumn("event_time", event_time()).select(*DELETE_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their reason and full content, so that they can be replayed."""
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def flatten(decoded: DataFrame) -> DataFrame:
    """Replace `after` with typed columns and add event_time.

    Columns of other tables, missing fields and values that can't be cast are null. Unknown fields
    are ignored.
    """
    return decoded.withColumns(_image_columns()).drop("after")


def extract_image_fields(message_value: Column) -> Column:
    """Return the top-level fields of a valid message's `after`, declared or not, as (name, is null) pairs."""
    image_schema = "after map<string, string>"
    document = F.from_json(
        message_value, f"payload struct<{image_schema}>, {image_schema}"
    )
    # Binding the document to a lambda variable keeps it from being parsed once per use.
    fields = F.transform(
        F.array(document),
        lambda parsed: F.coalesce(parsed["payload"]["after"], parsed["after"]),
    )
    return F.array_distinct(
        F.map_entries(F.transform_values(fields[0], lambda _, value: value.isNull()))
    )


def may_be_delete(message_value: Column) -> Column:
    """Return a cheap prefilter that matches every delete, since JSON has only two ways to encode the delete op."""
    return message_value.contains(f'"{DELETE_OP}"') | message_value.contains(
        f"\\u{ord(DELETE_OP):04x}"
    )


def per_table(build_expr: Callable[[SourceTable], Column]) -> Column:
    """Build one expression per table and select the one matching each row's table_name."""
    return F.coalesce(
        *(
            F.when(F.col("table_name") == table.name, build_expr(table))
            for table in TABLES
        )
    )


# Building these expressions takes thousands of calls into the JVM, which a stream would repeat every batch.
@cache
def _extract_envelope() -> Column:
    message_value = F.col("message_value")
    document = F.col("document")
    # A non-object payload parses as null, just like a missing one, but must still be treated as the envelope.
    is_payload_missing = (
        ~message_value.contains('"payload"')
        | F.get_json_object(message_value, "$.payload").isNull()
    )
    top_level_envelope = F.struct(
        *(document[name].alias(name) for name in _ENVELOPE_FIELDS)
    )
    return F.coalesce(
        document["payload"], F.when(is_payload_missing, top_level_envelope)
    )


@cache
def _extract_envelope_fields() -> dict[str, Column]:
    return {
        "table_name": F.when(
            F.col("topic").isin(*TOPICS), F.substring_index("topic", ".", -1)
        ),
        "op": from_json_value(F.col("envelope.op"), "string"),
        "ts_ms": F.col("envelope.ts_ms"),
        "after": F.col("envelope.after"),
    }


@cache
def _extract_row_id() -> Column:
    def extract_key(image: Column) -> Column:
        return per_table(lambda table: image[table.key])

    deleted_id = F.coalesce(
        extract_key(F.col("envelope.before")),
        extract_key(F.from_json("message_key", _KEYS_TYPE)),
    )
    return F.when(F.col("op") == DELETE_OP, deleted_id).otherwise(
        extract_key(F.col("after"))
    )


@cache
def _quarantine_reason() -> Column:
    needs_image = F.col("op") != DELETE_OP
    return (
        F.when(F.isnull("table_name"), "other_topic")
        .when(F.coalesce("message_value", F.lit("")) == "", "empty")
        .when(F.isnull("document"), "not_json")
        .when(F.isnull("op") | F.isnull("ts_ms"), "bad_envelope")
        .when(needs_image & F.isnull("after"), "no_image")
        .when(needs_image & F.isnull("row_id"), "no_key")
    )


@cache
def _image_columns() -> dict[str, Column]:
    fields = {
        name: F.when(
            F.col("table_name").isin(
                [table.name for table in TABLES if name in table.columns]
            ),
            _extract_image_value(name, sql_type),
        )
        for name, sql_type in SOURCE_COLUMNS.items()
    }
    return {**fields, "event_time": event_time()}


def _extract_image_value(name: str, sql_type: str) -> Column:
    json_value = F.col("after")[name]
    if not sql_type.startswith("decimal"):
        return from_json_value(json_value, sql_type)
    image_schema = f"after struct<{name}: {sql_type}>"
    reparsed = F.array(
        F.from_json("message_value", f"payload struct<{image_schema}>, {image_schema}")
    )
    exact_value = F.transform(
        reparsed,
        lambda parsed: F.coalesce(parsed["payload"]["after"], parsed["after"])[name],
    )[0]
    return F.when(is_rounded_number(json_value), exact_value).otherwise(
        from_json_value(json_value, sql_type)
    )
