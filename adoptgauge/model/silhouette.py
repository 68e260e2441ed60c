"""Silhouette scores, computed in time linear in the number of points.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the other points in its
cluster and b is its minimum mean distance to the points of another cluster. It is 0 for a singleton
cluster. With only one cluster the score is undefined, and the mean is reported as -1.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from adoptgauge.days import DayRange
from adoptgauge.frames import union_by_name
from adoptgauge.functions.numbers import Term, select_by_index, sql, squared_distance
from adoptgauge.model.cells import Cells, summarise_cells
from adoptgauge.model.geometry import (
    POINT_COLUMNS,
    assign_nearest_centroid,
    join_parameters,
)
from adoptgauge.model.kmeans import Clustering
from adoptgauge.model.segment_model import SegmentModel
from adoptgauge.schemas import DATE, MODEL_FEATURES, build_schema

ALL_SEGMENTS = -1
SINGLE_LABEL_SILHOUETTE = -1.0

CELLS_PER_LABEL = 96
TASKS_PER_CORE = 2

# Only variance orthogonal to the point-to-cell direction increases the mean distance: five of the six axes.
ORTHOGONAL_VARIANCE_RATIO = 1 - 1 / len(POINT_COLUMNS)


class ClusterStats(NamedTuple):
    """A cluster's point count, variance summed over all axes, and mean."""

    size: Term
    variance: Term
    mean: Sequence[Term]


# Infinite variance ensures that an empty cluster is never selected as the nearest.
EMPTY_CLUSTER_STATS = ClusterStats(0.0, math.inf, [0.0] * len(POINT_COLUMNS))


class QuantisedCluster(NamedTuple):
    """A cluster's points, quantised into cells around a centre."""

    centre: np.ndarray
    cells: Cells


class LabelledWindow(NamedTuple):
    """A date range, the model that labels its rows, and the `quantise_clusters` output for those rows."""

    days: DayRange
    model: SegmentModel
    labels: Mapping[int, QuantisedCluster]


def quantise_clusters(
    labelled: DataFrame, label_means: Sequence[Sequence[float]]
) -> dict[int, QuantisedCluster]:
    """Quantise each non-empty cluster into cells for approximate distance calculations, in one pass."""
    summary = summarise_cells(labelled, label_means)
    return {
        i: QuantisedCluster(np.asarray(label_means[i]), cells.merged(CELLS_PER_LABEL))
        for i, cells in summary.items()
    }


def compute_euclidean_silhouette(
    labelled: DataFrame, label_means: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute the approximate mean silhouette per `segment`, with the overall mean as segment -1.

    Uses neither sampling nor pairwise distances. Each cluster is quantised into cells, and every point
    is compared with the cells of its own and the nearest other cluster, correcting for within-cell
    variance. The means are within about 0.005 of the exact pairwise values.
    """
    clusters = quantise_clusters(labelled, label_means)
    sums = labelled.select("label", *POINT_COLUMNS).mapInArrow(
        _make_label_sum_mapper(clusters), "label int, n long, total double"
    )
    mean = (
        F.sum("total") / F.sum("n")
        if len(clusters) > 1
        else lit(SINGLE_LABEL_SILHOUETTE)
    )
    return (
        sums.rollup("label")
        .agg(F.sum("n").alias("n_rows"), mean.alias("silhouette"))
        .selectExpr(
            f"coalesce(label, {ALL_SEGMENTS}) AS segment", "n_rows", "silhouette"
        )
    )


def compute_window_silhouettes(
    inputs: DataFrame, windows: Sequence[LabelledWindow]
) -> list[float]:
    """Return the overall `compute_euclidean_silhouette` score for each window, in one pass.

    `inputs` must contain `dt` and the model features. Transferring a row to Python costs more than
    scoring it, so each row is transferred once and scored for every window that contains it.
    """
    df = inputs.select("dt", *MODEL_FEATURES)
    if len(windows) > 1:
        # Repartition to avoid skew: some days fall in many more windows than others.
        df = df.repartition(
            TASKS_PER_CORE * inputs.sparkSession.sparkContext.defaultParallelism
        )
    sums = df.mapInArrow(
        _make_window_sum_mapper(windows), "number int, n long, total double"
    )
    means = dict(sums.groupBy("number").agg(F.sum("total") / F.sum("n")).collect())
    return [
        means[i] if len(window.labels) > 1 else SINGLE_LABEL_SILHOUETTE
        for i, window in enumerate(windows)
    ]


# The next three factories return closures that do not reference this package, so workers do not need it installed.
def _make_label_sum_mapper(clusters: Mapping[int, QuantisedCluster]):
    scorer = _make_silhouette_scorer(clusters)

    def sum_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            point_labels, *coordinates = (column.to_numpy() for column in batch.columns)
            totals = np.bincount(
                point_labels, scorer(np.array(coordinates), point_labels)
            )
            unique_labels, n = np.unique(point_labels, return_counts=True)
            yield pa.record_batch(
                {"label": unique_labels, "n": n, "total": totals[unique_labels]}
            )

    return sum_by_label


def _make_window_sum_mapper(windows: Sequence[LabelledWindow]):
    date_ranges = [
        (np.datetime64(window.days.first), np.datetime64(window.days.last))
        for window in windows
    ]
    models = [
        (model.means, model.scales, model.components, model.centroids)
        for _, model, _ in windows
    ]
    scorers = [_make_silhouette_scorer(window.labels) for window in windows]

    def project_and_label(
        features: np.ndarray, means, scales, components, centroids
    ) -> tuple[np.ndarray, np.ndarray]:
        # Match the operation order of `geometry.assign_clusters` so that boundary points get the same label.
        standardised = [
            (values - mean) / scale
            for values, mean, scale in zip(features, means, scales)
        ]
        coordinates = [
            sum(weight * z for weight, z in zip(loadings, standardised))
            for loadings in components
        ]
        distances = [
            sum((p - c) ** 2 for p, c in zip(coordinates, centroid))
            for centroid in centroids
        ]
        return np.array(coordinates), np.argmin(distances, axis=0)

    def sum_by_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Allocate and free a large block so that the C allocator reuses memory instead of requesting new pages each time.
        np.empty(16 << 20, np.uint8)
        counts = np.zeros(len(date_ranges), np.int64)
        totals = np.zeros(len(date_ranges))
        for batch in batches:
            days = batch.column(0).to_numpy(zero_copy_only=False)
            features = np.array([column.to_numpy() for column in batch.columns[1:]])
            for i, (first, last) in enumerate(date_ranges):
                if len(indices := np.flatnonzero((days >= first) & (days <= last))):
                    counts[i] += len(indices)
                    totals[i] += scorers[i](
                        *project_and_label(features.take(indices, axis=1), *models[i])
                    ).sum()
        yield pa.record_batch(
            {
                "number": np.arange(len(date_ranges), dtype=np.int32),
                "n": counts,
                "total": totals,
            }
        )

    return sum_by_window


def _make_silhouette_scorer(clusters: Mapping[int, QuantisedCluster]):
    """Build a function that returns per-point silhouettes, given points of shape (n_dims, n_points) and their labels."""
    labels = np.array(list(clusters))
    sizes = np.array([cells.counts.sum() for _, cells in clusters.values()])
    summaries = [
        (centre, _build_distance_coefficients(cells), cells.counts)
        for centre, cells in clusters.values()
    ]
    bound_params = [
        _compute_distance_lower_bound(*cluster) for cluster in clusters.values()
    ]
    block_size = 512

    def sum_distances(
        points: np.ndarray,
        centre: np.ndarray,
        coefficients: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        offsets = points - centre[:, None]
        sums = np.empty(points.shape[1])
        augmented = np.vstack(
            [offsets, np.einsum("ij,ij->j", offsets, offsets), np.ones(len(sums))]
        )
        for start in range(0, len(sums), block_size):
            sq_distances = coefficients @ augmented[:, start : start + block_size]
            sums[start : start + block_size] = counts @ np.sqrt(
                np.abs(sq_distances, out=sq_distances), out=sq_distances
            )
        return sums

    def score_points(points: np.ndarray, point_labels: np.ndarray) -> np.ndarray:
        def min_mean_distance(masks: np.ndarray, divisors: np.ndarray) -> np.ndarray:
            min_means = np.full(len(point_labels), np.inf)
            for indices, summary, divisor in zip(
                map(np.flatnonzero, masks), summaries, divisors
            ):
                means = sum_distances(points.take(indices, axis=1), *summary) / divisor
                min_means[indices] = np.minimum(min_means[indices], means)
            return min_means

        is_member = labels[:, None] == point_labels
        a = min_mean_distance(is_member, np.maximum(sizes - 1, 1))
        lower_bounds = np.sqrt(
            [
                sum((p - m) ** 2 for p, m in zip(points, mean)) + residual
                for mean, residual in bound_params
            ]
        )
        lower_bounds = np.where(is_member, np.inf, lower_bounds)
        is_best_candidate = ~is_member & (lower_bounds == lower_bounds.min(axis=0))
        b = min_mean_distance(is_best_candidate, sizes)
        b = np.minimum(
            b, min_mean_distance(~is_best_candidate & (lower_bounds < b), sizes)
        )
        denominator = np.maximum(a, b)
        is_defined = (
            is_member[sizes > 1].any(axis=0) & (denominator > 0) & np.isfinite(b)
        )
        return np.divide(b - a, denominator, out=np.zeros(len(a)), where=is_defined)

    return score_points


def _build_distance_coefficients(cells: Cells) -> np.ndarray:
    """Build the matrix that maps (x, |x|^2, 1) to the variance-corrected squared distance from x to each cell."""
    intercepts = (cells.offsets**2).sum(
        axis=1
    ) + ORTHOGONAL_VARIANCE_RATIO * cells.variances
    return np.column_stack([-2 * cells.offsets, np.ones(len(intercepts)), intercepts])


def _compute_distance_lower_bound(
    centre: np.ndarray, cells: Cells
) -> tuple[np.ndarray, float]:
    """Return m and r such that sqrt(|x - m|^2 + r) is a lower bound on the mean distance from any x to the cells.

    The mean of norms is at least the norm of the mean. A cluster whose lower bound is not below the distance
    to another cluster cannot be the nearest, so it can be pruned.
    """
    weights = cells.counts / cells.counts.sum()
    return (
        centre + weights @ cells.offsets,
        (weights @ np.sqrt(ORTHOGONAL_VARIANCE_RATIO * cells.variances)) ** 2,
    )


def compute_daily_squared_silhouette(labelled: DataFrame, n_labels: int) -> DataFrame:
    """Compute the exact mean squared-Euclidean silhouette for each `dt`.

    The first pass computes daily cluster statistics, and the second scores each point against those of its day.
    """
    labels = range(n_labels)
    variance_expr = " + ".join(f"var_pop({p})" for p in POINT_COLUMNS)
    moments = [
        expr(moment)
        for moment in (
            "double(count(*))",
            variance_expr,
            *(f"avg({p})" for p in POINT_COLUMNS),
        )
    ]
    stats_by_day = defaultdict(lambda: [EMPTY_CLUSTER_STATS] * n_labels)
    for day, label, size, variance, *mean in (
        labelled.groupBy("dt", "label").agg(*moments).collect()
    ):
        stats_by_day[day][label] = ClusterStats(size, variance, mean)

    stat_columns = [
        ClusterStats(
            f"size_{i}", f"variance_{i}", [f"mean_{i}_{p}" for p in POINT_COLUMNS]
        )
        for i in labels
    ]
    values = [
        (day, *_flatten_cluster_stats(clusters))
        for day, clusters in stats_by_day.items()
    ]
    joined = join_parameters(
        labelled, build_schema(dt=DATE), _flatten_cluster_stats(stat_columns), values
    )
    n_present = " + ".join(f"int({cluster.size} > 0)" for cluster in stat_columns)
    return (
        _compute_point_squared_silhouettes(
            joined, stat_columns, "dt", "sq_distance", f"{n_present} AS n_labels"
        )
        .groupBy("dt")
        .agg(
            count("*").alias("n_rows"),
            F.max("n_labels").alias("n_labels"),
            avg("silhouette").alias("silhouette"),
            avg("sq_distance").alias("mean_sq_distance"),
        )
    )


def compute_squared_silhouette_per_fit(
    points: DataFrame, fits: Mapping[int, Clustering]
) -> dict[int, float]:
    """Compute each fit's exact mean squared-Euclidean silhouette in one job, reusing its cluster statistics."""
    scored = []
    for k, fit in fits.items():
        clusters = [
            ClusterStats(n, *moments) if n else EMPTY_CLUSTER_STATS
            for n, *moments in zip(fit.counts, fit.variances, fit.means)
        ]
        scored.append(
            _compute_point_squared_silhouettes(
                assign_nearest_centroid(points, fit.centroids), clusters, f"{k} AS k"
            )
        )
    return dict(union_by_name(scored).groupBy("k").avg("silhouette").collect())


def _compute_point_squared_silhouettes(
    labelled: DataFrame, clusters: Sequence[ClusterStats], *passthrough: str
) -> DataFrame:
    """Compute each point's `silhouette` from cluster statistics, retaining the `passthrough` columns.

    The mean squared distance from a point to a cluster is its squared distance to the cluster mean plus
    the cluster variance. The `reach_<label>` columns hold these distances.
    """
    distance_cols = [f"reach_{label}" for label in range(len(clusters))]
    distances = labelled.selectExpr(
        *passthrough,
        "label",
        f"{select_by_index('label', [cluster.size for cluster in clusters])} AS own_size",
        *[
            f"{squared_distance(POINT_COLUMNS, c.mean)} + {sql(c.variance)} AS {name}"
            for c, name in zip(clusters, distance_cols)
        ],
    )
    a = f"try_divide({select_by_index('label', distance_cols)} * own_size, own_size - 1)"
    b = (
        "least("
        + ", ".join(
            f"if(label = {i}, {sql(math.inf)}, {name})"
            for i, name in enumerate(distance_cols)
        )
        + ")"
    )
    silhouette = f"""CASE WHEN b = {sql(math.inf)} THEN {sql(SINGLE_LABEL_SILHOUETTE)}
                          ELSE coalesce(try_divide(b - a, greatest(a, b)), 0D) END"""
    return distances.selectExpr("*", f"{a} AS a", f"{b} AS b").selectExpr(
        "*", f"{silhouette} AS silhouette"
    )


def _flatten_cluster_stats(clusters: Sequence[ClusterStats]) -> list[Term]:
    return [
        value
        for cluster in clusters
        for value in (cluster.size, cluster.variance, *cluster.mean)
    ]
