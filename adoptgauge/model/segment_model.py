"""Fitted segment model parameters, stored as one table row per day."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from adoptgauge.errors import InvalidSettingError, MissingInputError
from adoptgauge.frames import create_small_df
from adoptgauge.functions.numbers import Term
from adoptgauge.schemas import MODELS

N_COMPONENTS = 6
N_SEGMENTS = 4

# Limit on models collected to the driver at once: 100 years of daily models, with 80 parameters each.
MAX_MODELS = 36_600


@dataclass(frozen=True)
class SegmentModel:
    """Feature means and scales, PCA loadings, and one centroid per segment."""

    as_of: date | None
    means: Sequence[Term]
    scales: Sequence[Term]
    components: Sequence[Sequence[Term]]
    centroids: Sequence[Sequence[Term]]

    def decision_rule(self) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and intercepts such that the label of feature vector x is argmin(x @ weights + intercepts).

        The point's squared norm is common to all squared centroid distances, and the remaining terms are linear in x.
        """
        centroids = np.array(self.centroids)
        weights = -2 * (centroids @ np.array(self.components) / np.array(self.scales)).T
        return weights, (centroids**2).sum(axis=1) - np.array(self.means) @ weights


def models_to_dataframe(
    spark: SparkSession, models: Iterable[SegmentModel]
) -> DataFrame:
    """Convert models to a DataFrame with the model table schema."""
    return create_small_df(spark, [astuple(model) for model in models], MODELS)


def load_models(models_df: DataFrame) -> list[SegmentModel]:
    """Load models from model table rows, oldest first."""
    rows = (
        models_df.selectExpr(*MODELS.names)
        .orderBy("as_of")
        .limit(MAX_MODELS + 1)
        .collect()
    )
    if len(rows) > MAX_MODELS:
        raise InvalidSettingError(
            f"more than {MAX_MODELS} models were asked for; choose a range of days"
        )
    return [SegmentModel(*row) for row in rows]


def load_latest_model(models_df: DataFrame) -> SegmentModel:
    """Load the model with the latest `as_of` date."""
    return _load_first_model(models_df.orderBy("as_of", ascending=False))


def load_earliest_model(models_df: DataFrame) -> SegmentModel:
    """Load the model with the earliest `as_of` date."""
    return _load_first_model(models_df.orderBy("as_of"))


def get_effective_models(
    models: Sequence[SegmentModel], days: Iterable[date]
) -> dict[date, SegmentModel]:
    """Map each day to the latest model dated on or before it.

    `models` must be sorted oldest first. Days before the first model are omitted.
    """
    effective_dates = [model.as_of for model in models]
    return {
        day: models[count - 1]
        for day in days
        if (count := bisect_right(effective_dates, day))
    }


def _load_first_model(models_df: DataFrame) -> SegmentModel:
    row = models_df.selectExpr(*MODELS.names).first()
    if row is None:
        raise MissingInputError("there is no stored segment model")
    return SegmentModel(*row)
