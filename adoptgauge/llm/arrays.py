"""Column expressions for word tokenization and array operations. All of them run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

Combine = Callable[[Column, Column], Column]

# Matches a run of ASCII letters, digits and non-ASCII characters. Excluded characters are listed individually because
# Java uses a lookup table for single characters but tests ranges sequentially, which is several times slower.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by `tokenize_words`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def sliding_reduce(values: Column, window_size: int, combine: Combine) -> Column:
    """Reduce each sliding window to one value in log2(window_size) passes. The combined subwindows may overlap."""

    def extend_windows(windows: Column, step: int) -> Column:
        return let(
            windows,
            lambda arr: zip_with(
                arr, F.slice(arr, step + 1, size(arr)), lambda a, b: combine(a, b)
            ),
        )

    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = extend_windows(values, step)
        current_size += step
    return let(
        values,
        lambda windows: F.slice(
            windows, 1, greatest(size(windows) - (window_size - 1), lit(0))
        ),
    )


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Compute an inclusive prefix scan in log2(size) passes; appending element by element would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        step = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i >= step, combine(acc[i - step], x)).otherwise(x)
        )

    def build_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(
        values, lambda array: aggregate(build_exponents(array), array, scan_step)
    )


def match_spans(
    gaps: Column, matches: Column, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the `start` and exclusive `end` offsets of each regex match, given the unmatched `gaps` from `split`."""
    ends = prefix_scan(
        transform(matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)),
        lambda a, b: a + b,
    )
    return zip_with(
        matches,
        ends,
        lambda match, end: struct(
            (end - length_fn(match)).alias("start"), end.alias("end")
        ),
    )
