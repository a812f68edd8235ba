"""Tests for decoding and routing CDC messages. The malformed messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.sources import messages, queries
from tallyhouse.sources.dataset import MESSAGE_COLUMNS, read_messages
from tallyhouse.sources.kafka import as_messages
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import START, write_data_folder, make_df, make_message, naive

INSERT_EVENT = {"op": "c", "ts_ms": 1000, "after": {"account_id": 7}}
REJECTION_CASES = [
    (INSERT_EVENT, None),
    ({"schema": {}, "payload": INSERT_EVENT}, None),
    ({"payload": None, **INSERT_EVENT}, None),
    (json.dumps(INSERT_EVENT, indent=2) + "\n", None),
    ({"op": "d", "ts_ms": 1000}, None),
    (None, "empty"),
    ("", "empty"),
    (" ", "not_json"),
    ("restarting", "not_json"),
    ("null", "not_json"),
    (f"[{json.dumps(INSERT_EVENT)}]", "not_json"),
    (json.dumps(INSERT_EVENT)[:-1], "not_json"),
    (json.dumps(INSERT_EVENT) + "}", "not_json"),
    (json.dumps(INSERT_EVENT) + "," + json.dumps(INSERT_EVENT), "not_json"),
    (str(INSERT_EVENT), "not_json"),
    ({}, "bad_envelope"),
    ({**INSERT_EVENT, "op": 1}, "bad_envelope"),
    ({**INSERT_EVENT, "ts_ms": "1000"}, "bad_envelope"),
    ({**INSERT_EVENT, "ts_ms": 1000.5}, "bad_envelope"),
    ({**INSERT_EVENT, "ts_ms": None, "source": {"ts_ms": 1000}}, "bad_envelope"),
    ({**INSERT_EVENT, "payload": {"after": INSERT_EVENT["after"]}}, "bad_envelope"),
    ({**INSERT_EVENT, "payload": 3}, "bad_envelope"),
    ({**INSERT_EVENT, "after": None}, "no_image"),
    ({**INSERT_EVENT, "after": [7]}, "no_image"),
    ({**INSERT_EVENT, "after": {}}, "no_key"),
    ({**INSERT_EVENT, "after": {"account_id": "7"}}, "no_key"),
    ({**INSERT_EVENT, "after": {"account_id": 2**63}}, "no_key"),
    ({**INSERT_EVENT, "after": {"customer_id": 7, "Account_Id": 7}}, "no_key"),
]


def decode_feed(spark, feed):
    return messages.decode(make_df(spark, MESSAGE_COLUMNS, feed))


def test_decode_assigns_first_matching_rejection_reason(spark):
    feed = [
        make_message(value, offset) for offset, (value, _) in enumerate(REJECTION_CASES)
    ]
    feed.append(make_message("", len(feed), topic="other.banking.public.account"))
    expected = [reason for _, reason in REJECTION_CASES] + ["other_topic"]
    assert rows_of(decode_feed(spark, feed), "log_offset", "reason") == list(
        enumerate(expected)
    )


def test_each_message_is_routed_to_exactly_one_output(spark, awkward_data):
    feed_df = read_messages(spark, awkward_data)
    routes = (messages.changes, messages.deletes, messages.quarantined)
    routed = [
        row
        for route in routes
        for row in rows_of(
            route(messages.decode(feed_df)), "partition_no", "log_offset"
        )
    ]
    assert_same_rows(routed, feed_df.select("partition_no", "log_offset"))


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "balance",
            {
                "1.005": Decimal("1.01"),
                "1.25E7": 12_500_000,
                "3": 3,
                "1e9": None,
                '"1.5"': None,
                "true": None,
            },
        ),
        ("customer_id", {"12": 12, "12.5": None, '"12"': None, "[12]": None}),
        (
            "currency",
            {
                '" ü\\n"': " ü\n",
                '""': "",
                "840": None,
                '{"code": "USD"}': None,
                "null": None,
            },
        ),
        (
            "created_at",
            {
                '"2025-01-01T01:00:00+01:00"': naive(START),
                '"unknown"': None,
                "2025": None,
            },
        ),
        ("amount", {"1.5": None}),
    ],
)
def test_invalid_value_becomes_null_without_affecting_other_columns(
    spark, field, cases
):
    template = '{"after": {"%s": %s, "account_id": 7}, "op": "u", "ts_ms": 1}'
    feed = [
        make_message(template % (field, value), offset)
        for offset, value in enumerate(cases)
    ]
    flattened_df = messages.flatten(messages.changes(decode_feed(spark, feed)))
    assert rows_of(flattened_df, "log_offset", field, "account_id") == [
        (*case, 7) for case in enumerate(cases.values())
    ]


def test_amount_in_scientific_notation_preserves_precision(spark):
    cases = {
        "1.23456789012345678E15": Decimal("1234567890123456.78"),
        "9.99999999999999999E15": Decimal("9999999999999999.99"),
        "9.999999999999999995E15": None,
        "-1.005e0": Decimal("-1.01"),
        "4.99999999999999999999e-3": 0,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    envelope = '{"after": {"amount": %s, "transaction_id": 7}, "op": "u", "ts_ms": 1}'
    for template in (envelope, f'{{"payload": {envelope}}}'):
        feed = [
            make_message(template % value, offset, "transactions")
            for offset, value in enumerate(cases)
        ]
        assert rows_of(
            messages.flatten(decode_feed(spark, feed)), "log_offset", "amount"
        ) == [*enumerate(cases.values())]


def test_deleted_id_uses_before_image_and_falls_back_to_message_key(spark, tmp_path):
    delete_event = {"op": "d", "ts_ms": 1000}
    key = '{"account_id": 2}'
    feed = [
        make_message({**delete_event, "before": {"account_id": 1}}, 0, message_key=key),
        make_message(
            {**delete_event, "before": {"account_id": None}}, 1, message_key=key
        ),
        make_message('{"op": "\\u0064", "ts_ms": 1000}', 2, message_key="junk"),
    ]
    deletes_df = queries.change_deletes(
        spark, write_data_folder(tmp_path, messages=feed + feed)
    )
    assert rows_of(deletes_df, "log_offset", "row_id") == [(0, 1), (1, 2), (2, None)]


def test_gap_spanning_offset_blocks_is_counted_once(spark, tmp_path):
    feed = [
        make_message("", offset)
        for offset in (16_382, 16_383, 16_384, 16_384, 100_000, 100_002)
    ]
    audit_df = queries.change_offset_audit(
        spark, write_data_folder(tmp_path, messages=feed)
    )
    assert rows_of(
        audit_df, "messages", "repeats", "missing_offsets", "gaps", "longest_gap"
    ) == [(5, 1, 83616, 2, 83615)]


def test_kafka_records_decode_like_archived_messages(spark):
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    record = (
        None,
        json.dumps(INSERT_EVENT).encode(),
        "banking.public.account",
        2,
        5,
        START,
    )
    kafka_df = make_df(spark, {**kafka_schema, "timestamp": "timestamp"}, [record])
    flattened_df = messages.flatten(messages.decode(as_messages(kafka_df)))
    columns = ("table_name", "partition_no", "log_offset", "account_id", "event_time")
    assert rows_of(flattened_df, *columns) == [
        ("account", 2, 5, 7, datetime(1970, 1, 1, 0, 0, 1))
    ]
