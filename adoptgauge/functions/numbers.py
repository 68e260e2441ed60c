"""SQL fragments for arithmetic on doubles.

Long formulas are built as SQL strings and parsed once, which is far cheaper than one JVM call per
operation. Every constant is a double literal, because SQL would parse 0.4 as a decimal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

Term = float | str
"""A constant, or a SQL expression that evaluates to a double."""


def sql(term: Term) -> str:
    """Render a term as SQL, preserving the full precision of constants."""
    if isinstance(term, str):
        return term
    return f"{float(term)!r}D" if math.isfinite(term) else f"double('{term}')"


def finite_or_zero(column: str) -> str:
    """Return SQL that casts the column to double, replacing null, NaN and infinity with 0."""
    return f"coalesce(CASE WHEN abs(double({column})) < double('Infinity') THEN double({column}) END, 0D)"


def min_max_scale(column: str, low: float, high: float) -> str:
    """Return SQL that scales the column from [`low`, `high`] to [0, 1] with clamping, or 0 if `high <= low`."""
    if high <= low:
        return sql(0.0)
    return f"greatest(0D, least(1D, ({finite_or_zero(column)} - {sql(low)}) / {sql(high - low)}))"


def weighted_sum(weights: Iterable[Term], terms: Iterable[Term]) -> str:
    """Return SQL for the weighted sum of `terms`, evaluated left to right."""
    return (
        "("
        + " + ".join(
            f"{sql(weight)} * {sql(term)}"
            for weight, term in zip(weights, terms, strict=True)
        )
        + ")"
    )


def squared_distance(point: Iterable[Term], other: Iterable[Term]) -> str:
    """Return SQL for the squared Euclidean distance between two points."""
    diffs = [f"({sql(a)} - {sql(b)})" for a, b in zip(point, other, strict=True)]
    return weighted_sum(diffs, diffs)


def select_by_index(index_col: str, terms: Iterable[Term]) -> str:
    """Return SQL that selects the term at the zero-based position in `index_col`, or 0 if there is none."""
    when_clauses = " ".join(
        f"WHEN {position} THEN {sql(term)}" for position, term in enumerate(terms)
    )
    return f"CASE {index_col} {when_clauses} ELSE 0D END"
