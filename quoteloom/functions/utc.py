"""UTC date and time helpers, based on epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# JSON writer options for ISO 8601 timestamps in UTC with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    timestamp = expr(timestamp) if isinstance(timestamp, str) else timestamp
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def day_start(date: str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return expr(f"timestamp_seconds(unix_date({date}) * {DAY_SECONDS}L)")


def subtract_hours(timestamp: str, hours: int) -> Column:
    """Subtract elapsed hours from a timestamp. Intervals would follow daylight saving time."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) - {hours * HOUR_SECONDS * 10**6}L)"
    )


def day_text(timestamp: str) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``, or return an empty string for a null timestamp."""
    return coalesce(utc_day(timestamp).cast("string"), lit(""))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)
