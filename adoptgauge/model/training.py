"""Model training, centroid refresh and segment count selection on a window of feature rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from adoptgauge.days import DayRange
from adoptgauge.errors import MissingInputError
from adoptgauge.frames import cached, run_in_parallel, create_small_df
from adoptgauge.model import kmeans, moments
from adoptgauge.model.geometry import (
    POINT_COLUMNS,
    select_model_inputs,
    assign_nearest_centroid,
    project,
)
from adoptgauge.model.scaling import Scaler, fit_scaler, compute_principal_components
from adoptgauge.model.segment_model import N_COMPONENTS, N_SEGMENTS, SegmentModel
from adoptgauge.model.silhouette import (
    ALL_SEGMENTS,
    LabelledWindow,
    quantise_clusters,
    compute_euclidean_silhouette,
    compute_window_silhouettes,
    compute_squared_silhouette_per_fit,
)
from adoptgauge.schemas import BOOLEAN, DOUBLE, INT, LONG, MATRIX, VECTOR, build_schema

DEFAULT_TRAINING_DAYS = 90

REFRESH_REPORT_SCHEMA = build_schema(
    segment=INT, centroid=VECTOR, n_rows=LONG, within_ss=DOUBLE, shift=DOUBLE
)
SEGMENT_COUNTS_SCHEMA = build_schema(
    k=INT, centroids=MATRIX, within_ss=DOUBLE, silhouette=DOUBLE, chosen=BOOLEAN
)


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training metrics. Lists are indexed by segment."""

    model: SegmentModel
    n_rows: list[int]
    within_ss: list[float]
    silhouette: float

    @classmethod
    def of(
        cls, model: SegmentModel, clusters: kmeans.Clustering, silhouette: float
    ) -> FitResult:
        """Build a result from a model, its clusters and its silhouette score."""
        return cls(
            model, clusters.counts.tolist(), clusters.within_ss.tolist(), silhouette
        )

    def renumbered(self, new_labels: Sequence[int]) -> FitResult:
        """Return a copy with segment i relabelled as `new_labels[i]`."""
        order = np.argsort(new_labels)
        model = replace(self.model, centroids=[self.model.centroids[i] for i in order])
        return FitResult(
            model,
            [self.n_rows[i] for i in order],
            [self.within_ss[i] for i in order],
            self.silhouette,
        )

    def records(self) -> list[tuple]:
        """Return one row per segment for the training record table."""
        segments = enumerate(zip(self.model.centroids, self.n_rows, self.within_ss))
        return [
            (self.model.as_of, segment, *stats, N_SEGMENTS, self.silhouette)
            for segment, stats in segments
        ]


def fit_model(
    features: DataFrame, as_of: date, seed: int = kmeans.DEFAULT_SEED
) -> FitResult:
    """Fit the scaler, principal components and centroids on all given feature rows."""
    with cached(select_model_inputs(features)) as inputs:
        model, clusters, labelled = _fit_clusters(
            inputs, fit_scaler(inputs), as_of, seed
        )
        silhouettes = compute_euclidean_silhouette(labelled, clusters.means).collect()
    return FitResult.of(
        model,
        clusters,
        next(row.silhouette for row in silhouettes if row.segment == ALL_SEGMENTS),
    )


def fit_models(
    features: DataFrame,
    windows: Mapping[date, DayRange],
    seed: int = kmeans.DEFAULT_SEED,
) -> list[FitResult]:
    """Fit one model per date on its training window, as `fit_model` would.

    The windows overlap, so they share one cached input, daily moments are computed once, and all silhouettes
    are computed in a single pass.
    """
    # Cache the date as an integer: Spark uses vectorised cache reads only if all columns are primitive numeric types.
    with cached(select_model_inputs(features, "unix_date(dt) AS day")) as cached_inputs:
        inputs = cached_inputs.withColumn("dt", date_from_unix_date("day"))
        moments_by_day = moments.compute_daily_moments(inputs)

        def fit_window(
            as_of: date, days: DayRange
        ) -> tuple[LabelledWindow, kmeans.Clustering]:
            scaler = Scaler.of(
                moments.merge_moments(
                    [moments_by_day[day] for day in days if day in moments_by_day]
                )
            )
            in_window = col("day").between(
                unix_date(lit(days.first)), unix_date(lit(days.last))
            )
            model, clusters, labelled = _fit_clusters(
                cached_inputs.filter(in_window), scaler, as_of, seed
            )
            return (
                LabelledWindow(
                    days, model, quantise_clusters(labelled, clusters.means)
                ),
                clusters,
            )

        fits = run_in_parallel(
            features.sparkSession,
            [partial(fit_window, *window) for window in windows.items()],
        )
        silhouettes = compute_window_silhouettes(inputs, [window for window, _ in fits])
    return [
        FitResult.of(window.model, clusters, score)
        for (window, clusters), score in zip(fits, silhouettes)
    ]


def refresh_centroids(
    features: DataFrame, model: SegmentModel, as_of: date, iterations: int
) -> tuple[SegmentModel, DataFrame]:
    """Refine a model's centroids on the given rows, keeping its scaling, components and segment labels.

    Returns the refreshed model and a report with one row per segment.
    """
    with cached(
        project(select_model_inputs(features), model).select(*POINT_COLUMNS)
    ) as points:
        clusters = kmeans.refine_centroids(points, model.centroids, iterations)
    shifts = np.linalg.norm(clusters.centroids - np.array(model.centroids), axis=1)
    stats = (
        values.tolist()
        for values in (clusters.centroids, clusters.counts, clusters.within_ss, shifts)
    )
    report = create_small_df(
        features.sparkSession, zip(range(len(shifts)), *stats), REFRESH_REPORT_SCHEMA
    )
    return replace(model, as_of=as_of, centroids=clusters.centroids.tolist()), report


def compare_segment_counts(
    features: DataFrame, k_values: Sequence[int], seed: int = kmeans.DEFAULT_SEED
) -> DataFrame:
    """Fit k-means for each candidate k and flag the one with the highest squared-Euclidean silhouette."""
    with cached(select_model_inputs(features)) as inputs:
        points = project(inputs, _build_projection_model(fit_scaler(inputs))).select(
            *POINT_COLUMNS
        )
        fits = kmeans.fit(points, k_values, seed)
        silhouettes = compute_squared_silhouette_per_fit(points, fits)
    best_k = max(sorted(k_values), key=silhouettes.get)
    rows = [
        (
            k,
            fits[k].centroids.tolist(),
            float(fits[k].within_ss.sum()),
            silhouettes[k],
            k == best_k,
        )
        for k in k_values
    ]
    return create_small_df(features.sparkSession, rows, SEGMENT_COUNTS_SCHEMA)


def _fit_clusters(
    inputs: DataFrame, scaler: Scaler, as_of: date, seed: int
) -> tuple[SegmentModel, kmeans.Clustering, DataFrame]:
    """Fit k-means on the projected inputs and return the model, its clusters and the labelled points."""
    projection = _build_projection_model(scaler)
    points = project(inputs, projection).select(*POINT_COLUMNS)
    clusters = kmeans.fit(points, [N_SEGMENTS], seed)[N_SEGMENTS]
    model = replace(projection, as_of=as_of, centroids=clusters.centroids.tolist())
    return model, clusters, assign_nearest_centroid(points, clusters.centroids)


def _build_projection_model(scaler: Scaler) -> SegmentModel:
    """Build a model with scaling and PCA parameters only, leaving `as_of` and the centroids unset."""
    if scaler.n_rows < N_COMPONENTS:
        raise MissingInputError(
            f"training needs at least {N_COMPONENTS} feature rows, not {scaler.n_rows}"
        )
    components = compute_principal_components(scaler.covariance)
    return SegmentModel(
        None, scaler.means, scaler.scales, components.loadings, centroids=[]
    )
