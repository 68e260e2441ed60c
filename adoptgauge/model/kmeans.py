"""K-means over the full dataset, with each Lloyd iteration run as a Spark aggregation.

Spark ML's estimator cannot warm-start from given centroids, which a model refresh needs, and it runs a
single initialisation at a cost of about twenty passes. Here one pass aggregates the points into weighted cells,
the best of many restarts on those cells gives the initial centroids, and a few full passes finish the fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from adoptgauge.errors import InvalidSettingError, ConvergenceError
from adoptgauge.frames import union_by_name
from adoptgauge.model.cells import Cells, summarise_cells
from adoptgauge.model.geometry import POINT_COLUMNS, assign_nearest_centroid

DEFAULT_SEED = 42
N_STARTS = 24
MAX_PASSES = 100

# Convergence tolerance: the maximum distance from any centroid to its cluster mean, in standard deviations.
SETTLED_SHIFT = 0.05


@dataclass(frozen=True)
class Clustering:
    """Centroids with the count, mean and within-cluster sum of squares of their assigned points.

    The mean of an empty cluster is its centroid.
    """

    centroids: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    within_ss: np.ndarray

    @property
    def shift(self) -> float:
        """The maximum distance any centroid would move in the next iteration."""
        return float(np.linalg.norm(self.means - self.centroids, axis=1).max())

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance from each cluster's points to the cluster mean."""
        mean_sq_distances = self.within_ss / np.maximum(self.counts, 1)
        return np.maximum(
            mean_sq_distances - ((self.means - self.centroids) ** 2).sum(axis=1), 0.0
        )


def evaluate_centroids(
    points: DataFrame, candidates: Mapping[int, np.ndarray]
) -> dict[int, Clustering]:
    """Assign all points and compute cluster statistics for each candidate set of centroids, in one job."""
    sums = [expr(f"sum({name})") for name in ("sq_distance", *POINT_COLUMNS)]
    assigned = union_by_name(
        assign_nearest_centroid(points, centroids).selectExpr("*", f"{k} AS k")
        for k, centroids in candidates.items()
    )
    cluster_stats = assigned.groupBy("k", "label").agg(F.count("*"), *sums).collect()
    clusterings = {
        k: Clustering(
            centroids,
            np.zeros(len(centroids), np.int64),
            centroids.copy(),
            np.zeros(len(centroids)),
        )
        for k, centroids in candidates.items()
    }
    for k, label, count, within_ss, *coord_sums in cluster_stats:
        clusterings[k].counts[label] = count
        clusterings[k].means[label] = np.array(coord_sums) / count
        clusterings[k].within_ss[label] = within_ss
    return clusterings


def refine_centroids(
    points: DataFrame, centroids: Sequence[Sequence[float]], iterations: int
) -> Clustering:
    """Run up to `iterations` Lloyd iterations from the given centroids, stopping early on convergence."""
    k = len(centroids)
    clustering = evaluate_centroids(points, {k: np.array(centroids, float)})[k]
    for _ in range(iterations):
        if np.allclose(clustering.means, clustering.centroids, rtol=1e-13, atol=1e-15):
            break
        clustering = evaluate_centroids(points, {k: clustering.means})[k]
    return clustering


def fit(
    points: DataFrame, k_values: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, Clustering]:
    """Fit k-means on centred points for each of `k_values`. The fits share their Spark jobs.

    The result depends on the points and the seed, not on how the points are ordered or partitioned.
    """
    if min(k_values) < 2:
        raise InvalidSettingError("clustering needs at least two clusters")
    cells = summarise_cells(
        points.selectExpr("*", "0 AS label"),
        [[0.0] * len(POINT_COLUMNS)],
        split_by_axis=True,
    )[0]
    unconverged = {
        k: _initialise_centroids(cells, k, np.random.default_rng(seed))
        for k in k_values
    }
    fits: dict[int, Clustering] = {}
    for _ in range(MAX_PASSES):
        clusterings = evaluate_centroids(points, unconverged)
        fits |= clusterings
        updates = {
            k: _next_centroids(points, clustering)
            for k, clustering in clusterings.items()
        }
        unconverged = {
            k: centroids for k, centroids in updates.items() if centroids is not None
        }
        if not unconverged:
            return fits
    raise ConvergenceError(
        f"{min(unconverged)} clusters did not settle in {MAX_PASSES} passes; try another seed"
    )


def _next_centroids(points: DataFrame, clustering: Clustering) -> np.ndarray | None:
    """Return the centroids for the next iteration, or None if converged.

    An empty cluster is reinitialised at the point furthest from its assigned centroid.
    """
    empty_clusters = np.flatnonzero(clustering.counts == 0)
    all_points_on_centroids = np.isclose(
        clustering.within_ss.sum() / clustering.counts.sum(), 0, atol=1e-26
    )
    if len(empty_clusters) and not all_points_on_centroids:
        furthest = (
            assign_nearest_centroid(points, clustering.centroids)
            .agg(F.max(struct("sq_distance", *POINT_COLUMNS)))
            .collect()[0][0]
        )
        new_centroids = clustering.centroids.copy()
        new_centroids[empty_clusters[0]] = tuple(furthest)[1:]
        return new_centroids
    return clustering.means if clustering.shift > SETTLED_SHIFT else None


def _initialise_centroids(cells: Cells, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return the lowest-cost centroids from `N_STARTS` k-means++ restarts on the weighted cells."""
    candidates = [
        _run_lloyd_on_cells(cells, _seed_kmeans_plus_plus(cells, k, rng))
        for _ in range(N_STARTS)
    ]
    best = min(
        candidates,
        key=lambda centroids: cells.counts
        @ _sq_distances(cells, centroids).min(axis=1),
    )
    return best[np.lexsort(best.round(9).T[::-1])]


def _seed_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    seed_indices: list[int] = []
    weights = cells.counts
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(weights), p=weights / weights.sum())
            if weights.any()
            else seed_indices[0]
        )
        weights = cells.counts * _sq_distances(cells, cells.offsets[seed_indices]).min(
            axis=1
        )
    return cells.offsets[seed_indices]


def _run_lloyd_on_cells(cells: Cells, centroids: np.ndarray) -> np.ndarray:
    for _ in range(MAX_PASSES):
        weights = (
            np.eye(len(centroids))[:, _sq_distances(cells, centroids).argmin(axis=1)]
            * cells.counts
        )
        totals = weights.sum(axis=1, keepdims=True)
        new_centroids = np.where(
            totals > 0, weights @ cells.offsets / np.maximum(totals, 1), centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _sq_distances(cells: Cells, centroids: np.ndarray) -> np.ndarray:
    diffs = cells.offsets[:, None, :] - centroids
    return np.einsum("ijk,ijk->ij", diffs, diffs)
