"""Feature standardisation, covariance and principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from adoptgauge.model.moments import Moments, compute_moments
from adoptgauge.model.segment_model import N_COMPONENTS

# Loadings whose magnitudes agree to this many decimals are treated as tied when choosing a component's sign.
SIGN_DECIMALS = 12


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation per model feature. Constant features have a scale of 1.

    `covariance` is the covariance of the standardised features, i.e. their correlation, with 0 for constant features.
    """

    n_rows: int
    means: list[float]
    scales: list[float]
    constant: list[bool]
    covariance: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Scaler:
        """Build a scaler from precomputed moments. A feature is constant when its minimum equals its maximum."""
        is_constant = moments.least == moments.greatest
        stddevs = np.sqrt(np.maximum(np.diag(moments.scatter), 0) / moments.n_rows)
        has_variance = ~is_constant & (stddevs * moments.units > 0)
        inv_stddevs = np.divide(
            1, stddevs, out=np.zeros(len(stddevs)), where=has_variance
        )
        upper = np.clip(
            np.triu(
                moments.scatter / moments.n_rows * np.outer(inv_stddevs, inv_stddevs), 1
            ),
            -1,
            1,
        )
        covariance = upper + upper.T + np.diag(has_variance)
        means = np.where(is_constant, moments.least, moments.means * moments.units)
        scales = np.where(has_variance, stddevs * moments.units, 1.0)
        return cls(
            moments.n_rows,
            means.tolist(),
            scales.tolist(),
            is_constant.tolist(),
            covariance,
        )


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors in descending eigenvalue order, with their variances and the total variance."""

    loadings: list[list[float]]
    variances: list[float]
    total_variance: float


def fit_scaler(inputs: DataFrame) -> Scaler:
    """Fit the scaler on all model input rows."""
    return Scaler.of(compute_moments(inputs))


def compute_principal_components(covariance: np.ndarray) -> Components:
    """Compute the leading principal components, each oriented so that its largest-magnitude loading is positive."""
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:N_COMPONENTS]
    signs = [np.sign(axis[np.abs(axis).round(SIGN_DECIMALS).argmax()]) for axis in axes]
    return Components(
        loadings=[(sign * axis).tolist() for sign, axis in zip(signs, axes)],
        variances=np.maximum(variances[::-1][:N_COMPONENTS], 0.0).tolist(),
        total_variance=float(np.trace(covariance)),
    )
