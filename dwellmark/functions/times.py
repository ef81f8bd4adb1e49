"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, least, lit

# Lengths of the reporting periods, in days.
DAYS_PER_WEEK = 7
MONTH = 30


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for timestamping rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Using ``lit`` directly would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. Adjacent buckets have consecutive indices."""
    seconds = (timestamp - time_literal(datetime.min)).cast("long")
    return floor(seconds / width.total_seconds())


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since year 1, for code that cannot represent the full timestamp range."""
    return (
        (timestamp - time_literal(datetime.min)).cast("decimal(18, 6)") * 1_000_000
    ).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since year 1 to a timestamp. Inverse of ``to_micros``."""
    return time_literal(datetime.min) + lit(timedelta.resolution) * micros


def to_clamped_date(timestamp: Column) -> Column:
    """Cast a computed timestamp to a date, clamped to years 1 to 9999 (the valid range for events and Python)."""
    min_date, max_date = (
        lit(bound.isoformat()).cast("date") for bound in (date.min, date.max)
    )
    return least(greatest(timestamp.cast("date"), min_date), max_date)


def lookback_start(as_of: date, days: int) -> date:
    """Return the start date of the ``days``-day window ending on ``as_of``, inclusive."""
    return as_of - timedelta(days=days - 1)


def in_lookback_window(as_of: date, days: int) -> Column:
    """Check whether event_date is on or after ``lookback_start``. Dates after ``as_of`` also match."""
    return col("event_date") >= lookback_start(as_of, days)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
