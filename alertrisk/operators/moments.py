"""Compute the count, range, mean and scatter matrix of vectors in one pass, for scalers, PCA and Gaussian models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    partition_by_column,
    aggregate_batches,
    to_matrix,
    with_default_space,
)


class Moments(NamedTuple):
    """Summary statistics of vectors. ``scatter`` is the sum of the outer products of deviations from ``mean``."""

    rows: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def variance(self) -> np.ndarray:
        """The population variance of each feature."""
        return np.diag(self.scatter) / self.rows

    def of_features(self, positions: Sequence[int]) -> Moments:
        """Return the moments of the features at ``positions``."""
        indices = list(positions)
        return Moments(
            self.rows,
            self.low[indices],
            self.high[indices],
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def merged(self, other: Moments) -> Moments:
        """Merge with ``other`` using the numerically stable update of Chan, Golub and LeVeque (1979)."""
        total_rows = self.rows + other.rows
        delta = other.mean - self.mean
        return Moments(
            total_rows,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + delta * (other.rows / total_rows),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other.rows / total_rows),
        )


def compute_moments(df: DataFrame, by: str = "space") -> dict[int, Moments]:
    """Compute the moments of ``features`` for each value of the low-cardinality column ``by``."""

    def compute_batch_moments(batch: pa.Table) -> Iterator[tuple[int, tuple]]:
        for group, group_rows in partition_by_column(batch, by):
            vectors = to_matrix(group_rows["features"])
            low = vectors.min(axis=0)
            high = vectors.max(axis=0)
            # Clipping makes the mean of a constant feature exact, so its scatter is exactly 0.
            mean = vectors.mean(axis=0).clip(low, high)
            deviations = vectors - mean
            yield group, (len(vectors), low, high, mean, deviations.T @ deviations)

    def merge_moments(left: tuple, right: tuple) -> tuple:
        return tuple(Moments(*left).merged(Moments(*right)))

    stats_by_group = aggregate_batches(
        with_default_space(df).select(by, "features"),
        compute_batch_moments,
        merge_moments,
    )
    return {group: Moments(*stats) for group, stats in stats_by_group.items()}
