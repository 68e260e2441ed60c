"""Aggregate all points into a bounded number of grid cells.

Points are binned by direction and distance from a centre: the signs of the six offsets, and a radial
shell whose radius grows by a factor of sqrt(2). Cells are small in the dense region near the centre and
large far from it, so outliers get their own cells. Regardless of the number of points, there are at most
64 * 81 cells per centre, or six times as many when each is also split by its dominant axis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adoptgauge.functions.numbers import select_by_index, weighted_sum
from adoptgauge.model.geometry import POINT_COLUMNS

MAX_SHELL = 40


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: point count, mean offset from the centre, and total variance over all axes."""

    counts: np.ndarray
    offsets: np.ndarray
    variances: np.ndarray

    def merged(self, max_cells: int) -> Cells:
        """Merge into at most `max_cells` cells with exact moments, keeping dense and distant cells separate."""
        min_distances = np.full(len(self.counts), np.inf)
        assignments = np.zeros(len(self.counts), int)
        seed_idx = self.counts.argmax()
        for group_id in range(max_cells):
            distances = np.linalg.norm(self.offsets - self.offsets[seed_idx], axis=1)
            assignments[distances < min_distances] = group_id
            min_distances = np.minimum(min_distances, distances)
            if not min_distances.any():
                break
            seed_idx = (self.counts * min_distances).argmax()
        counts = np.bincount(assignments, self.counts)
        offsets = np.column_stack(
            [
                np.bincount(assignments, self.counts * axis) / counts
                for axis in self.offsets.T
            ]
        )
        scatter = self.variances + ((self.offsets - offsets[assignments]) ** 2).sum(
            axis=1
        )
        return Cells(
            counts, offsets, np.bincount(assignments, self.counts * scatter) / counts
        )


def summarise_cells(
    labelled: DataFrame, centres: Sequence[Sequence[float]], split_by_axis: bool = False
) -> dict[int, Cells]:
    """Compute the non-empty cells around `centres[label]` for every `label` present, in a single pass."""
    offsets = [
        f"{p} - {select_by_index('label', coords)} AS {p}"
        for p, coords in zip(POINT_COLUMNS, zip(*centres))
    ]
    centred = labelled.selectExpr("label", *offsets).selectExpr(
        "*", f"{weighted_sum(POINT_COLUMNS, POINT_COLUMNS)} AS sq_radius"
    )
    magnitudes = [f"abs({p})" for p in POINT_COLUMNS]
    when_clauses = " ".join(
        f"WHEN {magnitude} THEN {j}" for j, magnitude in enumerate(magnitudes[:-1])
    )
    sign_bits = " + ".join(
        f"if({p} > 0, {2**j}, 0)" for j, p in enumerate(POINT_COLUMNS)
    )
    shell = f"int(least(greatest(floor(ln(sq_radius) / ln(2D)), -{MAX_SHELL}), {MAX_SHELL}))"
    axis = (
        f"CASE largest {when_clauses} ELSE {len(POINT_COLUMNS) - 1} END"
        if split_by_axis
        else "0"
    )
    # Pack the three keys into one small integer, which is faster to group by and preserves their sort order.
    cell_key = f"(({sign_bits}) * {2 * MAX_SHELL + 1} + {shell}) * {len(POINT_COLUMNS)} + {axis} AS cell"
    summary = (
        centred.selectExpr("*", f"greatest({', '.join(magnitudes)}) AS largest")
        .groupBy("label", expr(cell_key))
        .agg(
            expr("count(*) AS n"),
            *[expr(f"sum({name}) AS {name}") for name in (*POINT_COLUMNS, "sq_radius")],
        )
        .toArrow()
        .to_pandas()
        .sort_values("cell")
    )
    cells = {}
    for label, rows in summary.groupby("label"):
        means = rows[list(POINT_COLUMNS)].div(rows["n"], axis=0).to_numpy()
        variances = np.maximum(
            (rows["sq_radius"] / rows["n"]).to_numpy() - (means**2).sum(axis=1), 0.0
        )
        cells[int(label)] = Cells(rows["n"].to_numpy(float), means, variances)
    return cells
