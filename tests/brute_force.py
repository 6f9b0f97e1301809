"""Brute-force NumPy reference implementations of the library's algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import to_matrix


def zero_filled_matrix(alerts: pd.DataFrame) -> np.ndarray:
    return np.nan_to_num(to_matrix(alerts.features))


def min_max_scale(vectors: np.ndarray, fit_rows=slice(None)) -> np.ndarray:
    mins = vectors[fit_rows].min(axis=0)
    ranges = np.ptp(vectors[fit_rows], axis=0)
    return (vectors - mins) / np.where(ranges > 0, ranges, 1)


def components(
    vectors: np.ndarray, variance_threshold: float, fit_rows=slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA projection and explained variance ratios, computed by SVD."""
    centred = vectors - vectors[fit_rows].mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred[fit_rows], full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = np.argmax(np.cumsum(variance_ratios) > variance_threshold) + 1
    oriented_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]
    ]
    return centred @ np.transpose(oriented_axes), variance_ratios[:n_components]


def nearest_neighbours(
    vectors: np.ndarray, query_indices, corpus_indices, k: int, power: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbours, excluding itself; ties keep corpus order."""
    indices = []
    distances = []
    corpus_indices = np.asarray(corpus_indices)
    candidates = vectors[corpus_indices]
    for query_index in query_indices:
        distance = (
            np.square(candidates - vectors[query_index]).sum(axis=1) ** power
        ).round(9)
        order = np.argsort(distance, kind="stable")[: k + 1]
        order = order[corpus_indices[order] != query_index][:k]
        indices.append(corpus_indices[order])
        distances.append(distance[order])
    return np.array(indices), np.array(distances)


def neighbour_preservation(
    vectors: np.ndarray, embedding: np.ndarray, step: int = 1
) -> float:
    """Return the fraction of embedding neighbours also among the ten nearest in the input, sampling every ``step``-th row."""
    all_indices = np.arange(len(vectors))
    kth_distances = nearest_neighbours(vectors, all_indices[::step], all_indices, 10)[
        1
    ][:, -1:]
    embedding_neighbours = nearest_neighbours(
        embedding, all_indices[::step], all_indices, 10
    )[0]
    return np.mean(
        np.linalg.norm(vectors[embedding_neighbours] - vectors[::step, None], axis=2)
        <= kth_distances + 1e-9
    )


def dbscan(
    keys: np.ndarray, points: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's role (core, border or noise) and cluster label, expanding from core points in key order."""
    neighbourhoods = [
        np.flatnonzero(np.square(points - point).sum(axis=1) <= eps * eps)
        for point in points
    ]
    is_core = np.array(
        [len(neighbours) >= min_samples for neighbours in neighbourhoods]
    )
    labels = np.full(len(keys), -1)
    visited = np.zeros(len(keys), bool)
    for start in np.argsort(keys):
        frontier = [start] if is_core[start] and not visited[start] else []
        while frontier:
            neighbours = neighbourhoods[frontier.pop()]
            unvisited = neighbours[~visited[neighbours]]
            labels[unvisited], visited[unvisited] = keys[start], True
            frontier.extend(unvisited[is_core[unvisited]])
    return np.where(is_core, "core", np.where(visited, "border", "noise")), labels


def auc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def review_cutoff(
    df: pd.DataFrame, score_col: str = "sar_prob", label_col: str = "sar_flag"
) -> tuple[int, int]:
    """Return the number of positives and the zero-based rank of the second-to-last one, by descending score."""
    ranked_df = df.sort_values([score_col, "alert_key"], ascending=[False, True])
    positive_ranks = np.flatnonzero(ranked_df[label_col] == 1)
    return len(positive_ranks), positive_ranks[-2]


def precision(
    df: pd.DataFrame, score_col: str = "sar_prob", label_col: str = "sar_flag"
) -> float:
    n_positives, cutoff_rank = review_cutoff(df, score_col, label_col)
    return (n_positives - 1) / cutoff_rank


def log_loss(probabilities, labels) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities).clip(1e-15)
    ).mean()


def logistic_probabilities(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit logistic regression (summed log loss plus half the squared L2 norm) and return probabilities for ``x_test``."""
    design = np.column_stack([x_train, np.ones(len(x_train))])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * x_train.shape[1] + [0.0])
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (fitted - y_train) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (fitted * (1 - fitted)) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-8
    return 1 / (1 + np.exp(-x_test @ weights[:-1] - weights[-1]))
