"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC datetimes."""
    columns = [
        [_normalise_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same columns and rows as the result of running `query` on the dataset."""
    with connect(data_dir) as connection:
        result = connection.execute(query)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _flatten_row(row) -> list:
    return [
        item
        for value in row
        for item in (
            _flatten_row(value) if isinstance(value, list | tuple) else [value]
        )
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error does not affect the order."""
    values = _flatten_row(row)
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.6e}") for value in values if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
