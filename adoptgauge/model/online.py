"""Mini-batch k-means that treats each day's points as one mini-batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from adoptgauge.model.kmeans import refine_centroids


@dataclass(frozen=True)
class Centroids:
    """Centroid positions and the cumulative number of points assigned to each."""

    positions: np.ndarray
    weights: np.ndarray

    def after(self, points: DataFrame) -> Centroids:
        """Return new centroids with each running mean updated by its nearest points. Runs a single aggregation."""
        batch = refine_centroids(points, self.positions, iterations=0)
        weights = self.weights + batch.counts
        learning_rates = batch.counts / np.maximum(weights, 1)
        return Centroids(
            self.positions + learning_rates[:, None] * (batch.means - self.positions),
            weights,
        )
