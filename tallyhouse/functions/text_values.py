"""Strict casts from strings to SQL types. Malformed or out-of-range values become null.

Spark's built-in casts are too lenient for ingestion: they accept '2025' as a timestamp and trim
whitespace. The format is therefore validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
_DATE = r"\d{4}-\d\d-\d\d"
_TO_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_SECONDS = r":\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime as a timestamp, assuming UTC if it has no time zone."""
    normalized = (
        F.when(text.rlike(rf"\A{_TO_MINUTE}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_TO_MINUTE}{_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"\A{_TO_MINUTE}{_ZONE}\z"),
            F.regexp_replace(text, rf"\A{_TO_MINUTE}", "$0:00"),
        )
        .when(text.rlike(rf"\A{_TO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def from_text(text: Column, sql_type: str) -> Column:
    """Cast text to a string, timestamp, decimal (rounded half-up) or integer type."""
    if sql_type == "string":
        return F.try_validate_utf8(text)
    if sql_type == "timestamp":
        return parse_iso_timestamp(text)
    pattern = _NUMBER if sql_type.startswith("decimal") else _INTEGER
    return F.when(text.rlike(pattern), text).try_cast(sql_type)
