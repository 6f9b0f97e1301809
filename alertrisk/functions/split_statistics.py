"""Mergeable statistics for splitting a tree node whose rows span many partitions.

Each has a bounded size, and the merged result is independent of merge order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Maximum number of candidate thresholds per feature.
MAX_THRESHOLDS = 255
# A sample of this many rows with the smallest random keys covers most of a feature's frequent values.
_PREFILTER_ROWS = 4096
# Indices of the histogram statistics: row count, total weight, and weight of the positive (reported) rows.
ROWS, WEIGHT, REPORTS = range(3)


class Split(NamedTuple):
    """A split's feature index (``choice``), threshold index (``cut``), and left and right totals (``sides``)."""

    choice: int
    cut: int
    sides: np.ndarray


def sample_distinct_values(
    values: np.ndarray, random_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the ``MAX_THRESHOLDS`` distinct values with the smallest random keys from each row of ``values``.

    Returns the values in ascending order and their keys. Frequent values are the most likely to be sampled, but
    each takes only one slot, so a mostly-zero feature keeps all other slots for the rest of its range. Unused
    value slots are padded with infinity.
    """
    sampled_values = np.full((len(values), MAX_THRESHOLDS), np.inf)
    sampled_keys = np.full((len(values), MAX_THRESHOLDS), np.iinfo(np.int64).max)
    for feature, (feature_values, feature_keys) in enumerate(
        zip(values, np.broadcast_to(random_keys, values.shape))
    ):
        if len(feature_values) > _PREFILTER_ROWS:
            is_candidate = _prefilter_sample_rows(feature_values, feature_keys)
            feature_values = feature_values[is_candidate]
            feature_keys = feature_keys[is_candidate]
        order = np.lexsort((feature_values, feature_keys))
        distinct_values, first_idx = np.unique(feature_values[order], return_index=True)
        sampled_idx = np.sort(np.argsort(first_idx)[:MAX_THRESHOLDS])
        sampled_values[feature, : len(sampled_idx)] = distinct_values[sampled_idx]
        sampled_keys[feature, : len(sampled_idx)] = feature_keys[
            order[first_idx[sampled_idx]]
        ]
    return sampled_values, sampled_keys


def _prefilter_sample_rows(values: np.ndarray, random_keys: np.ndarray) -> np.ndarray:
    """Select the rows with the smallest keys and, if those have too few distinct values, all rows with unseen values."""
    in_sample = (
        random_keys <= np.partition(random_keys, _PREFILTER_ROWS)[_PREFILTER_ROWS]
    )
    seen = np.unique(values[in_sample])
    return (
        in_sample
        if len(seen) >= MAX_THRESHOLDS
        else in_sample
        | (seen.take(np.searchsorted(seen, values), mode="clip") != values)
    )


def to_bins(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return bin indices by feature and row: the index of the first threshold in ``cuts`` that is >= the value."""
    bins = np.empty(vectors.shape[::-1], np.uint8)
    for feature, thresholds in enumerate(cuts):
        bins[feature] = np.searchsorted(thresholds, vectors[:, feature])
    return bins


def histogram(bins: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Build a histogram of the rows, indexed by statistic, feature and bin."""
    # Count the rows once per (weight, label) pair, then derive all three statistics from those counts.
    weight, label = np.divmod(np.arange(2.0 * weights.max(initial=0) + 2), 2)
    offsets = (2 * weights.astype(np.intp) + labels) * (MAX_THRESHOLDS + 1)
    counts = np.empty((len(bins), len(weight), MAX_THRESHOLDS + 1))
    for feature_bins, feature_counts in zip(bins, counts):
        feature_counts[:] = np.bincount(
            offsets + feature_bins, minlength=feature_counts.size
        ).reshape(feature_counts.shape)
    return (
        (np.array([np.ones_like(weight), weight, weight * label]) @ counts)
        .swapaxes(0, 1)
        .astype(np.int32, "C")
    )


def tally(bins: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> bytes:
    """Serialize a partial histogram as a dense ``histogram``, or as raw bins, weights and labels if that is smaller.

    This keeps a task's output proportional to its row count when it has only a few rows in each of many leaves.
    """
    if len(weights) * (len(bins) + 2) >= _histogram_bytes(len(bins)):
        return histogram(bins, weights, labels).tobytes()
    return np.vstack([bins, weights.astype(np.uint8), labels.astype(np.uint8)]).tobytes(
        "F"
    )


def merge_partial_histograms(partials: Iterable[bytes], features: int) -> bytes:
    """Merge partial histograms from ``tally`` into one in the same serialized format."""
    partials = list(partials)
    if sum(map(len, partials)) < _histogram_bytes(features):
        return b"".join(partials)
    return sum_partial_histograms(partials, features).tobytes()


def sum_partial_histograms(partials: Iterable[bytes], features: int) -> np.ndarray:
    """Sum partial histograms from ``tally`` into a dense ``histogram``."""
    totals = np.zeros((3, features, MAX_THRESHOLDS + 1), np.int32)
    raw_partials = []
    for partial in partials:
        if len(partial) == totals.nbytes:
            totals += np.frombuffer(partial, np.int32).reshape(totals.shape)
        else:
            raw_partials.append(partial)
    raw_columns = (
        np.frombuffer(b"".join(raw_partials), np.uint8).reshape(-1, features + 2).T
    )
    return totals + histogram(raw_columns[:-2], *raw_columns[-2:])


def _histogram_bytes(features: int) -> int:
    return 3 * features * (MAX_THRESHOLDS + 1) * np.dtype(np.int32).itemsize


def find_best_split(totals: np.ndarray) -> Split | None:
    """Return the split of a ``histogram`` that minimizes Gini impurity, or ``None`` if no threshold separates its rows."""
    left_totals = np.cumsum(totals, axis=2, dtype=np.int64)
    child_totals = np.array([left_totals, left_totals[:, :, -1:] - left_totals])
    scores = (
        child_totals[:, REPORTS] ** 2.0 / np.maximum(child_totals[:, WEIGHT], 1)
    ).sum(axis=0)
    is_valid = (child_totals[:, ROWS] > 0).all(axis=0)
    if not is_valid.any():
        return None
    feature_idx, threshold_idx = np.unravel_index(
        np.where(is_valid, scores, -1).argmax(), scores.shape
    )
    return Split(
        feature_idx, threshold_idx, child_totals[:, :, feature_idx, threshold_idx]
    )
