"""Tests for parsing timestamps, numbers and dates from strings. Malformed inputs are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime

import pytest

from adoptgauge.days import DayRange, parse_day, find_contiguous_ranges
from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import create_small_df
from adoptgauge.functions.text import parse_number, parse_time
from adoptgauge.functions.times import utc_date, utc_hour
from adoptgauge.schemas import TEXT, build_schema
from adoptgauge.session import session_settings
from tests.compare import collect_sorted_rows
from tests.rows import march

VALID_TIMESTAMPS = {
    "2024-03-01": datetime(2024, 3, 1),
    "  2024-02-29 23:59:59  ": datetime(2024, 2, 29, 23, 59, 59),
    "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 10),
    "2024-07-01T10:00:00Z": datetime(2024, 7, 1, 10),
    "2024-03-01T10:00:00.5": datetime(2024, 3, 1, 10, 0, 0, 500_000),
    "2024-03-01T10:00:00.000001Z": datetime(2024, 3, 1, 10, 0, 0, 1),
    "2024-03-01T00:15:00+05:30": datetime(2024, 2, 29, 18, 45),
    "2024-03-01 20:00:00.25-04:30": datetime(2024, 3, 2, 0, 30, 0, 250_000),
    "2024-03-01T00:00:00-00:30": datetime(2024, 3, 1, 0, 30),
    "2024-09-29T03:00:00": datetime(2024, 9, 29, 3),
    "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    *(
        "",
        " ",
        "2024",
        "2024-03",
        "2024-3-1",
        "20240301",
        "now",
        "0000-01-01",
        "２０２４-03-01",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        "2024-03-01T24:00:00",
        "2024-03-01T10:60:00",
        "2024-03-01T23:59:60",
    ),
    *(
        "2023-02-29T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T23:59:60Z",
        "2024-03-01T10:00:00Z\n",
    ),
    *(
        "2024-03-01T",
        "2024-03-01Z",
        "2024-03-01T10:00",
        "2024-03-01t10:00:00",
        "2024-03-01T10:00:00.",
    ),
    *(
        "2024-03-01T10:00:00.1234567",
        "2024-03-01T10:00:00+0530",
        "2024-03-01T10:00:00 UTC",
        "2024-03-01T10:00:00z",
    ),
    *(
        "2024-03-01T10:00:00+05:60",
        "2024-03-01T10:00:00+25:00",
        "\t2024-03-01",
        "2024-03-01\n",
        "2024-03-01 ",
    ),
]
VALID_NUMBERS = {
    "1": 1.0,
    " -2.50 ": -2.5,
    "+.5": 0.5,
    "7.": 7.0,
    "1e3": 1000.0,
    "1E-2": 0.01,
    "007": 7.0,
    "1e308": 1e308,
}
INVALID_NUMBERS = ["", ".", "-", "e3", "1e", "NaN", "Infinity", "1e999", "-1e999"]
INVALID_NUMBERS += ["1,000", "1 000", "0x1p3", "5d", "５", "\t1", "1\n"]


def parse_texts(spark, texts, parser) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], build_schema(text=TEXT))
    return dict(collect_sorted_rows(df.select("text", parser("text"))))


@pytest.fixture(params=["UTC", "Europe/London", "Pacific/Chatham"])
def any_zone(spark, request) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_time_converts_valid_timestamps_to_utc(spark, any_zone):
    assert parse_texts(spark, VALID_TIMESTAMPS, parse_time) == VALID_TIMESTAMPS


def test_parse_time_returns_null_for_invalid_timestamps(spark, any_zone):
    assert parse_texts(spark, [*INVALID_TIMESTAMPS, None], parse_time) == dict.fromkeys(
        [*INVALID_TIMESTAMPS, None]
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    assert parse_texts(
        spark, [*VALID_NUMBERS, *INVALID_NUMBERS], parse_number
    ) == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_timestamps_truncate_to_utc_date_and_hour_even_before_epoch(spark):
    df = create_small_df(
        spark, [(text,) for text in VALID_TIMESTAMPS], build_schema(text=TEXT)
    ).select(parse_time("text").alias("ts"))
    for ts, day, hour in collect_sorted_rows(
        df.select("ts", utc_date("ts"), utc_hour("ts"))
    ):
        assert (day, hour) == (ts.date(), ts.replace(minute=0, second=0, microsecond=0))


def test_parse_day_defaults_to_today():
    assert parse_day() == datetime.now(UTC).date()


@pytest.mark.parametrize(
    "text", ["", "20240301", "2024-3-1", "2023-02-29", "2024-03-01T00:00", "${date}"]
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(InvalidSettingError):
        parse_day(text)


def test_day_range_includes_leap_day():
    days = DayRange.of("2024-03-01", "2024-03-03").with_day_before()
    assert list(days)[0] == date(2024, 2, 29)
    assert [len(chunk) for chunk in days.chunks(3)] == [3, 1]
    with pytest.raises(InvalidSettingError):
        DayRange.of("2024-03-02", "2024-03-01")


def test_find_contiguous_ranges_splits_on_gaps():
    ranges = find_contiguous_ranges(march(day) for day in (9, 1, 2, 5, 2, 8))
    assert [(days.first.day, days.last.day) for days in ranges] == [
        (1, 2),
        (5, 5),
        (8, 9),
    ]
