"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return expr(f"floor(unix_seconds({column}) / {bucket_seconds})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(column, DAY_SECONDS))


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(time_bucket(column, HOUR_SECONDS) * HOUR_SECONDS)


def midnight(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of `day`."""
    return expr(f"TIMESTAMP_LTZ'{day} 00:00:00Z'")
