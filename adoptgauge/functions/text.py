"""Strict parsers for raw string columns.

Spark's casts are too permissive ('2024', 'NaN', '1d', a tab) and depend on the session time zone.
Each parser accepts a single grammar and returns null for any other input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

TIMESTAMP_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)? *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# About 90% of source timestamps have the format 2024-03-01T08:15:00Z.
COMMON_TIMESTAMP_PATTERN = r"\A2\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def is_present(column: str) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return expr(f"{column} IS NOT NULL AND {column} != ''")


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"CASE WHEN {column} != '' THEN {column} END")


def parse_time(column: str) -> Column:
    """Parse `YYYY-MM-DD[(T| )HH:MM:SS[.ffffff][Z|(+|-)HH:MM]]`. The zone defaults to UTC and the time to midnight.

    Time zone lookup is the most expensive part of the cast, so UTC sessions skip it for the common format.
    """
    use_fast_path = f"current_timezone() IN ('UTC', 'Etc/UTC') AND {column} RLIKE r'{COMMON_TIMESTAMP_PATTERN}'"
    trimmed = f"trim({column})"
    with_zone = f"""
        CASE WHEN contains({column}, 'Z') THEN {column}
             WHEN length({trimmed}) = 10 THEN concat({trimmed}, 'T00:00:00Z')
             WHEN substr({trimmed}, -6, 1) IN ('+', '-') THEN {column}
             ELSE concat({trimmed}, 'Z') END"""
    return expr(
        f"""CASE WHEN {use_fast_path} THEN try_cast(left({column}, 19) AS TIMESTAMP_LTZ)
                 WHEN {column} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({with_zone} AS TIMESTAMP_LTZ) END"""
    )


def parse_number(column: str) -> Column:
    """Parse an ASCII decimal string with optional sign, decimal point and exponent into a finite double."""
    number = f"try_cast({column} AS DOUBLE)"
    is_valid = (
        f"{column} RLIKE r'{NUMBER_PATTERN}' AND abs({number}) < double('Infinity')"
    )
    return expr(f"CASE WHEN {is_valid} THEN {number} END")
