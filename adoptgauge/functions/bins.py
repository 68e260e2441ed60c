"""SQL fragments for ten equal-width bins over a baseline's range.

Values are compared directly with the bin edges. Dividing by the bin width, as `width_bucket` does, assigns
some values that lie exactly on an edge to the adjacent bin.
"""

from __future__ import annotations

N_BINS = 10
OUT_OF_RANGE_BIN = -1


def bin_range(min_value: str, max_value: str) -> tuple[str, str]:
    """Return SQL for the outer edges from a baseline's min and max, padded by 0.5 on each side if they are equal."""
    margin = f"if({min_value} = {max_value}, 0.5D, 0D)"
    return f"({min_value} - {margin})", f"({max_value} + {margin})"


def bin_edge(index: int | str, low: str, high: str) -> str:
    """Return SQL for the bin edge at `index`, from 0 (`low`) to 10 (exactly `high`)."""
    return f"if({index} = {N_BINS}, {high}, {low} + ({index}) * (({high} - {low}) / {N_BINS}D))"


def bin_index(value: str, low: str, high: str) -> str:
    """Return SQL for a value's bin, or `OUT_OF_RANGE_BIN`. Bins are left-closed; the last also includes `high`."""
    when_clauses = " ".join(
        f"WHEN {value} < {bin_edge(index + 1, low, high)} THEN {index}"
        for index in range(N_BINS - 1)
    )
    return f"CASE WHEN {value} < {low} OR {value} > {high} THEN {OUT_OF_RANGE_BIN} {when_clauses} ELSE {N_BINS - 1} END"
