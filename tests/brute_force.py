"""Brute-force reference implementations of the model's algorithms, using in-memory NumPy arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd

from adoptgauge.schemas import MODEL_FEATURES


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_training_window(data_dir: str) -> pd.DataFrame:
    history_pdf = table(data_dir, "feature_history")
    return history_pdf[history_pdf.dt.isin(sorted(set(history_pdf.dt))[-90:])]


def filter_latest_day(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.dt == pdf.dt.max()]


def to_feature_matrix(features_pdf: pd.DataFrame) -> np.ndarray:
    return np.nan_to_num(
        features_pdf[list(MODEL_FEATURES)].to_numpy(float), nan=0, posinf=0, neginf=0
    )


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def compute_principal_axes(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run PCA via SVD and return the explained variance of every axis and the top six axes."""
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    return singular_values**2 / len(z), np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:6]]
    )


def project_onto_principal_axes(features_pdf: pd.DataFrame) -> np.ndarray:
    z = standardise(to_feature_matrix(features_pdf))
    return z @ compute_principal_axes(z)[1].T


def project_with_model(
    features_pdf: pd.DataFrame, model: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features projected onto a stored model's components, along with the model's centroids."""
    return (to_feature_matrix(features_pdf) - model.means) / model.scales @ np.stack(
        model.components
    ).T, np.stack(model.centroids)


def load_model(data_dir: str, index: int = -1) -> pd.Series:
    return table(data_dir, "segment_models").sort_values("as_of").iloc[index]


def sq_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points) ** 2).sum(axis=2)


def assign_labels(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sq_distances(points, centroids).argmin(axis=1)


def run_lloyd(points: np.ndarray, centroids: np.ndarray, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        labels = assign_labels(points, centroids)
        centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
    return centroids


def best_within_ss(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest within-cluster sum of squares across `n_init` independent k-means++ fits."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(n_init):
        init_centroids = points[rng.choice(len(points), 1)]
        while len(init_centroids) < k:
            weights = sq_distances(points, init_centroids).min(axis=1)
            init_centroids = np.vstack(
                [
                    init_centroids,
                    points[rng.choice(len(points), p=weights / weights.sum())],
                ]
            )
        inertias.append(
            sq_distances(points, run_lloyd(points, init_centroids, 30))
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = False
) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    membership = labels[:, None] == np.unique(labels)
    sq_norms = (points**2).sum(axis=1)
    distance_sums = []
    for block in np.array_split(np.arange(len(points)), len(points) // 500 + 1):
        sq_dists = np.maximum(
            sq_norms[block, None] + sq_norms - 2 * points[block] @ points.T, 0
        )
        distance_sums.append((sq_dists if squared else np.sqrt(sq_dists)) @ membership)
    distance_sums = np.vstack(distance_sums)
    cluster_sizes = membership.sum(axis=0)
    own_cluster_size = membership @ cluster_sizes
    a = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    b = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        own_cluster_size > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def count_correct_by_greedy_tree(
    features: np.ndarray, labels: np.ndarray, depth: int
) -> int:
    """Count the rows classified correctly by a greedy Gini decision tree that tries every threshold."""

    def weighted_purity(mask: np.ndarray) -> float:
        return (np.bincount(labels[mask]) ** 2).sum() / mask.sum()

    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth == 0 or not splits or len(set(labels)) == 1:
        return np.bincount(labels).max()
    left = max(splits, key=lambda mask: weighted_purity(mask) + weighted_purity(~mask))
    return sum(
        count_correct_by_greedy_tree(features[mask], labels[mask], depth - 1)
        for mask in (left, ~left)
    )


def cross_validated_log_odds(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return out-of-fold log odds from five-fold logistic regression, fitted with Newton's method."""
    design = np.column_stack([np.ones(len(features)), standardise(features)])
    folds = np.random.default_rng(1).permutation(len(features)) % 5
    log_odds = np.zeros(len(features))
    for fold in range(5):
        x = design[folds != fold]
        y = labels[folds != fold]
        weights = np.zeros(design.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve(
                (x.T * p * (1 - p)) @ x + 1e-6 * np.eye(len(weights)), x.T @ (y - p)
            )
        log_odds[folds == fold] = design[folds == fold] @ weights
    return log_odds


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    score_diffs = scores[labels][:, None] - scores[~labels]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2
