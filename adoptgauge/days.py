"""Date parsing and date ranges for job parameters. All dates are in UTC."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from adoptgauge.errors import InvalidSettingError

ONE_DAY = timedelta(days=1)

Day = date | str


def parse_day(day: Day | None = None) -> date:
    """Parse a date or a YYYY-MM-DD string. Defaults to today in UTC."""
    if day is None:
        return datetime.now(UTC).date()
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", str(day), re.ASCII):
        raise InvalidSettingError(f"{day!r} is not a day written as YYYY-MM-DD")
    try:
        return date.fromisoformat(str(day))
    except ValueError as error:
        raise InvalidSettingError(f"{day!r} is not a real day: {error}") from error


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of consecutive days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise InvalidSettingError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def of(cls, first: Day | None = None, last: Day | None = None) -> DayRange:
        """Create a range from `first` (default: today) to `last` (default: `first`)."""
        start = parse_day(first)
        return cls(start, start if last is None else parse_day(last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __str__(self) -> str:
        return str(self.first) if len(self) == 1 else f"{self.first} to {self.last}"

    def with_day_before(self) -> DayRange:
        """Return this range extended back by one day, for day-over-day comparisons."""
        return DayRange(self.first - ONE_DAY, self.last)

    def chunks(self, size: int) -> list[DayRange]:
        """Split the range into consecutive chunks of at most `size` days."""
        if size < 1:
            raise InvalidSettingError(f"a chunk needs at least one day, not {size}")
        return [
            DayRange(start, min(start + (size - 1) * ONE_DAY, self.last))
            for start in list(self)[::size]
        ]

    def covers(self, column: str = "dt") -> Column:
        """Build a filter for this range, using date literals so Spark can prune partitions and row groups."""
        return expr(f"{column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}'")


def build_days_filter(days: Iterable[date], column: str = "dt") -> Column:
    """Build a filter like `DayRange.covers` for days that need not be contiguous."""
    return reduce(
        operator.or_,
        (day_range.covers(column) for day_range in find_contiguous_ranges(days)),
        lit(False),
    )


def find_contiguous_ranges(days: Iterable[date]) -> list[DayRange]:
    """Group `days` into maximal contiguous ranges, in chronological order."""
    unique_days = set(days)
    starts = sorted(day for day in unique_days if day - ONE_DAY not in unique_days)
    ends = sorted(day for day in unique_days if day + ONE_DAY not in unique_days)
    return [DayRange(start, end) for start, end in zip(starts, ends, strict=True)]
