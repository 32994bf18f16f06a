"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_SECONDS_PER_DAY = 86_400


def to_utc(value: datetime | date) -> datetime:
    """Convert to a UTC datetime. Dates become midnight UTC; naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: datetime | date) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit((to_utc(value) - _EPOCH) // _MICROSECOND))


def is_within(column: str, start: datetime | date, end: datetime | date) -> Column:
    """Check whether a timestamp is in the half-open interval `[start, end)`."""
    return (col(column) >= timestamp_literal(start)) & (
        col(column) < timestamp_literal(end)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration // _MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count UTC calendar days between two timestamps, so 23:59 to 00:01 is one day."""
    return datediff(utc_date(end), utc_date(start))


def months_between(start_month: Column | str, end_month: Column | str) -> Column:
    """Count calendar months between two month-start dates."""
    return F.months_between(end_month, start_month).cast("int")
