"""Tests for type conversions and time arithmetic, using a session time zone with a large UTC offset."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import instants
from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.text_values import from_text
from tests.comparing import rows_of
from tests.made_up import make_df

VALID_CONVERSIONS = {
    "bigint": {"7": 7, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.5e3": 1500,
        ".5": Decimal(".5"),
    },
    "timestamp": {
        "2025-02-03T14:05:09.007Z": datetime(2025, 2, 3, 14, 5, 9, 7000),
        "2025-02-03T14:05:09+02:00": datetime(2025, 2, 3, 12, 5, 9),
        "2025-02-03 14:05:09": datetime(2025, 2, 3, 14, 5, 9),
        "2025-02-03T14:05-01:00": datetime(2025, 2, 3, 15, 5),
        "2025-02-03": datetime(2025, 2, 3),
    },
}
INVALID_INPUTS = {
    "bigint": ["", " 7", "7\n", "7.5", "1e3", "n/a", str(2**63)],
    "decimal(10,2)": ["", "1,5", "NaN", "inf", "99999999.995", "1e9"],
    "timestamp": ["", "2025", "now", "14:05:09", "2025-02-30", "2025-02-03T25:00:00Z"],
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("sql_type", VALID_CONVERSIONS)
def test_from_text_casts_strictly_or_returns_null(spark, configure, sql_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = VALID_CONVERSIONS[sql_type] | dict.fromkeys(INVALID_INPUTS[sql_type])
    df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert (
        dict(rows_of(df.select("text", from_text(F.col("text"), sql_type)))) == expected
    )


@pytest.mark.parametrize(
    ("moment", "day", "stamp"),
    [
        ("2025-01-31T23:59:59.999999Z", date(2025, 1, 31), "20250131_235959_999999"),
        ("2025-02-01T00:00:00Z", date(2025, 2, 1), "20250201_000000_000000"),
        ("1969-12-31T23:05:09.007Z", date(1969, 12, 31), "19691231_230509_007000"),
    ],
)
def test_calendar_functions_use_utc(spark, moment, day, stamp):
    timestamp = instants.timestamp_literal(datetime.fromisoformat(moment))
    funcs = (
        instants.utc_day,
        instants.utc_month,
        instants.next_midnight,
        instants.file_stamp,
    )
    next_midnight = datetime(day.year, day.month, day.day) + instants.DAY
    result_df = spark.range(1).select(*(func(timestamp) for func in funcs))
    assert rows_of(result_df) == [(day, day.replace(day=1), next_midnight, stamp)]


def test_event_time_preserves_millis_and_returns_null_on_overflow(spark):
    df = make_df(spark, {"ts_ms": "bigint"}, [(1001,), (2**62,)])
    assert rows_of(df.select(instants.event_time())) == [
        (None,),
        (datetime(1970, 1, 1, 0, 0, 1, 1000),),
    ]


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        instants.timestamp_literal(datetime(2025, 1, 1))


def test_ceil_epoch_millis_rounds_up():
    timestamps = [
        instants.EPOCH + timedelta(microseconds=micros) for micros in (-1, 0, 1, 1000)
    ]
    assert [instants.ceil_epoch_millis(timestamp) for timestamp in timestamps] == [
        0,
        0,
        1,
        1,
    ]


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    values = [-(2**62) - 1, -7, -1, 0, 6, 2**62 + 1]
    df = make_df(spark, {"value": "bigint"}, [(value,) for value in values])
    assert rows_of(df.select(floor_div(F.col("value"), 7))) == [
        (value // 7,) for value in values
    ]
