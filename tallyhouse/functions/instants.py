"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

# Maximum epoch milliseconds that fit in a timestamp, which is stored as 64-bit microseconds.
_MAX_MILLIS = (2**63 - 1) // 1000


def utc_midnight(iso_date: str) -> datetime:
    """Return midnight UTC at the start of an ISO date."""
    return datetime.fromisoformat(iso_date).replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def ceil_epoch_millis(dt: datetime) -> int:
    """Convert to epoch milliseconds, rounding up to the smallest ts_ms at or after `dt`."""
    return -to_millis(EPOCH - dt)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because their meaning varies between machines."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return F.timestamp_micros(F.lit(to_micros(dt - EPOCH)))


def event_time(ts_ms: Column | str = "ts_ms") -> Column:
    """Convert the CDC capture time to a timestamp with millisecond precision, or null if out of range."""
    millis = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.timestamp_millis(F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of `duration` between the Unix epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(period_index(timestamp, duration) * to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_year_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a yyyyMM integer, such as 202503, which sorts chronologically."""
    day = utc_day(timestamp)
    return F.year(day) * 100 + F.month(day)


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), 24)


def next_midnight(timestamp: Column | str) -> Column:
    """Return the first UTC midnight strictly after the timestamp."""
    return F.timestamp_micros((period_index(timestamp, DAY) + 1) * to_micros(DAY))


def file_stamp(timestamp: Column | str) -> Column:
    """Format the UTC date, time and microseconds for landed file names, e.g. 20250203_140509_007000."""
    return F.format_string(
        "%s_%02d%02d%02d_%06d",
        F.date_format(utc_day(timestamp), "yyyyMMdd"),
        utc_hour(timestamp),
        F.pmod(period_index(timestamp, timedelta(minutes=1)), 60),
        F.pmod(period_index(timestamp, timedelta(seconds=1)), 60),
        F.pmod(F.unix_micros(timestamp), 1_000_000),
    )
