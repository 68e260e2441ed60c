"""Compute the ranges, means and scatter matrix of the model features in two passes over any number of days.

The first pass finds a scale factor and a centre for each feature, and the second sums the scaled deviations from
that centre. This avoids overflow when squaring and loss of precision when the mean is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from adoptgauge.errors import MissingInputError
from adoptgauge.functions.numbers import Term, sql
from adoptgauge.model.geometry import STANDARDISED_COLUMNS, join_parameters
from adoptgauge.schemas import DATE, MODEL_FEATURES, build_schema

# Dividing finite doubles by this before summing them prevents overflow.
COUNT_UPPER_BOUND = 2.0**64
NO_ROWS_MESSAGE = "there are no feature rows to fit on"


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting the scaler and the principal components.

    `means` and `scatter` (the summed products of deviations from the means) are expressed in `units`.
    """

    n_rows: int
    least: np.ndarray
    greatest: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @property
    def units(self) -> np.ndarray:
        """The scale factor of each feature: a power of two close to its maximum absolute value."""
        return _compute_scale_factors(self.least, self.greatest)


def compute_moments(inputs: DataFrame) -> Moments:
    """Compute the moments over all rows of the model inputs."""
    (stats,) = _collect_feature_ranges(inputs)
    if not stats.n_rows:
        raise MissingInputError(NO_ROWS_MESSAGE)
    (sums,) = _collect_deviation_sums(inputs, *_compute_scale_and_centre(stats))
    return _build_moments(stats, sums)


def compute_daily_moments(inputs: DataFrame) -> dict[date, Moments]:
    """Compute the moments of each `dt` that has rows. Overlapping windows merge these instead of rescanning."""
    daily_stats = {stats.dt: stats for stats in _collect_feature_ranges(inputs, "dt")}
    scale_cols, centre_cols = (
        [f"{prefix}_{z}" for z in STANDARDISED_COLUMNS] for prefix in ("unit", "centre")
    )
    rows = [
        (day, *np.concatenate(_compute_scale_and_centre(stats)).tolist())
        for day, stats in daily_stats.items()
    ]
    joined = join_parameters(
        inputs, build_schema(dt=DATE), scale_cols + centre_cols, rows
    )
    return {
        sums.dt: _build_moments(daily_stats[sums.dt], sums)
        for sums in sorted(
            _collect_deviation_sums(joined, scale_cols, centre_cols, "dt")
        )
    }


def merge_moments(parts: Sequence[Moments]) -> Moments:
    """Merge the moments of several sets of rows (Chan, Golub and LeVeque, 1979)."""
    if not parts:
        raise MissingInputError(NO_ROWS_MESSAGE)
    mins = np.min([part.least for part in parts], 0)
    maxs = np.max([part.greatest for part in parts], 0)
    scales = _compute_scale_factors(mins, maxs)
    counts = np.array([part.n_rows for part in parts])
    # A part's scale can exceed the merged scale only if the feature is all zeros there, where any scale is valid.
    ratios = [np.minimum(part.units, scales) / scales for part in parts]
    means = np.array(
        [part.means * ratio for part, ratio in zip(parts, ratios, strict=True)]
    )
    pooled_mean = means[0] + counts @ (means - means[0]) / counts.sum()
    within_scatter = sum(
        part.scatter * np.outer(ratio, ratio)
        for part, ratio in zip(parts, ratios, strict=True)
    )
    between_scatter = (counts * (means - pooled_mean).T) @ (means - pooled_mean)
    return Moments(
        int(counts.sum()), mins, maxs, pooled_mean, within_scatter + between_scatter
    )


def _collect_feature_ranges(inputs: DataFrame, *keys: str) -> list[Row]:
    agg_templates = {
        "least": "min({})",
        "greatest": "max({})",
        "shrunk_mean": f"avg({{}} / {sql(COUNT_UPPER_BOUND)})",
    }
    agg_exprs = [
        f"array({', '.join(map(template.format, MODEL_FEATURES))}) AS {name}"
        for name, template in agg_templates.items()
    ]
    return (
        inputs.groupBy(*keys)
        .agg(expr("count(*) AS n_rows"), *map(expr, agg_exprs))
        .collect()
    )


def _compute_scale_and_centre(stats: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's scale factor and scaled centre. A constant feature equals its centre exactly."""
    mins = np.array(stats.least)
    maxs = np.array(stats.greatest)
    scales = _compute_scale_factors(mins, maxs)
    return scales, np.clip(
        np.array(stats.shrunk_mean) / scales * COUNT_UPPER_BOUND,
        mins / scales,
        maxs / scales,
    )


def _collect_deviation_sums(
    inputs: DataFrame, scales: Sequence[Term], centres: Sequence[Term], *keys: str
) -> list[Row]:
    terms = zip(MODEL_FEATURES, scales, centres, STANDARDISED_COLUMNS, strict=True)
    deviations = [
        f"{name} / {sql(scale)} - {sql(centre)} AS {z}"
        for name, scale, centre, z in terms
    ]
    deviation_sums = ", ".join(f"sum({z})" for z in STANDARDISED_COLUMNS)
    product_sums = ", ".join(
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement(STANDARDISED_COLUMNS, 2)
    )
    agg_exprs = expr(f"array({deviation_sums}) AS deviations"), expr(
        f"array({product_sums}) AS products"
    )
    return (
        inputs.selectExpr(*keys, *deviations).groupBy(*keys).agg(*agg_exprs).collect()
    )


def _build_moments(stats: Row, sums: Row) -> Moments:
    upper = np.zeros((len(MODEL_FEATURES), len(MODEL_FEATURES)))
    upper[np.triu_indices_from(upper)] = sums.products
    mean_offset = np.array(sums.deviations) / stats.n_rows
    scatter = (
        upper + np.triu(upper, 1).T - stats.n_rows * np.outer(mean_offset, mean_offset)
    )
    means = _compute_scale_and_centre(stats)[1] + mean_offset
    return Moments(
        stats.n_rows, np.array(stats.least), np.array(stats.greatest), means, scatter
    )


def _compute_scale_factors(mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    return np.ldexp(0.5, np.frexp(np.maximum(-mins, maxs))[1])
