"""Helpers for date ranges, date filters and day-over-day comparisons."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, sequence

from adoptgauge.days import DayRange
from adoptgauge.errors import InvalidSettingError, MissingInputError


def collect_distinct_days(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect the distinct dates in ascending order. With one entry per day, the list stays small for any row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def get_latest_day(df: DataFrame, column: str = "dt") -> date | None:
    """Return the latest date, or None if `df` is empty."""
    return df.agg(F.max(column)).collect()[0][0]


def get_day_range(df: DataFrame, column: str = "dt") -> DayRange | None:
    """Return the range from the earliest to the latest date, or None if `df` is empty."""
    first_day, last_day = df.agg(F.min(column), F.max(column)).collect()[0]
    return None if first_day is None else DayRange(first_day, last_day)


def filter_latest_day(df: DataFrame, column: str = "dt") -> DataFrame:
    """Filter to the latest date. The date is collected first so the filter can be pushed down to the scan."""
    return df.filter(col(column) == lit(get_latest_day(df, column)))


def get_trailing_day_range(
    available_days: Iterable[date], as_of: date, n_days: int
) -> DayRange:
    """Return the range covering the latest `n_days` available dates on or before `as_of`. Missing dates do not count."""
    if n_days < 1:
        raise InvalidSettingError(f"a window needs at least one day, not {n_days}")
    days = sorted(day for day in available_days if day <= as_of)[-n_days:]
    if not days:
        raise MissingInputError(f"there is no day on or before {as_of}")
    return DayRange(days[0], days[-1])


def build_date_spine(df: DataFrame, column: str = "dt") -> DataFrame:
    """Generate one row per day from the earliest to the latest date in `df`, including missing dates."""
    date_sequence = df.agg(sequence(F.min(column), F.max(column)).alias("days"))
    return date_sequence.select(explode("days").alias(column))


def with_day_before(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Add the previous calendar day's `columns` as `previous_<column>`, dropping rows where that day is missing.

    Expects one row per customer and day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("dt")
    lagged_df = daily_df.withColumns(
        {
            f"previous_{name}": lag(name).over(customer_window)
            for name in ("dt", *columns)
        }
    )
    return lagged_df.filter("datediff(dt, previous_dt) = 1").drop("previous_dt")


def explode_with_baseline(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own `dt`, and once for the next day with `is_baseline` set.

    A day-over-day comparison then needs one scan and one aggregation instead of a self-join.
    """
    exploded_df = df.withColumn("is_baseline", expr("explode(array(false, true))"))
    return exploded_df.withColumn("dt", expr("date_add(dt, int(is_baseline))"))


def spread_over_days(spans: DataFrame, column: str = "dt") -> DataFrame:
    """Explode each interval into one row per day from `first_day` through `last_day`.

    Repartitions by customer first, so grouping the result by customer and day needs no further shuffle.
    Expects one row per customer and interval, so the date range bounds the number of rows per customer.
    """
    return spans.repartition("customer_id").withColumn(
        column, explode(sequence("first_day", "last_day"))
    )
