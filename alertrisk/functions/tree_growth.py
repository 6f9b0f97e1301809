"""Train and apply decision trees with exact Gini splits on data that fits in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# A node routes a row to ``left`` if its ``feature`` is at most ``threshold``, otherwise to ``left + 1``.
# Leaves have ``left`` set to -1. ``share`` is the weighted fraction of positive (reported) training rows in the node.
NODE_DTYPE = np.dtype(
    [("left", "i4"), ("feature", "i4"), ("threshold", "f8"), ("share", "f8")]
)

_FEATURES_PER_SORT = 12
# Each row is bit-packed into one integer sort key: node, value rank, weight and, in the lowest bit, label.
_NODE_SHIFT, _RANK_SHIFT = 38, 10
# Lookup table by weight and label: the weight in the low 32 bits and, for positive rows, also in the high 32 bits.
_PACKED_WEIGHTS = np.array(
    [
        weight + (weight * label << 32)
        for weight in range(1 << _RANK_SHIFT - 1)
        for label in (0, 1)
    ]
)


class TreeBuilder:
    """Build trees from labelled vectors, ranked once per feature. Most values are 0, so only non-zeros are sorted."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self._labels = labels
        self._values = np.empty((vectors.shape[1], len(vectors) + 1), vectors.dtype)
        self._ranks = np.empty(vectors.shape[::-1], np.int32)
        for feature, nonzero_idx in enumerate(
            map(np.flatnonzero, np.ascontiguousarray((vectors != 0).T))
        ):
            values, ranks = np.unique(
                np.append(vectors[nonzero_idx, feature], 0), return_inverse=True
            )
            self._values[feature, : len(values)], self._ranks[feature] = (
                values,
                ranks[-1],
            )
            self._ranks[feature, nonzero_idx] = ranks[:-1]

    def grow(
        self,
        weights: np.ndarray,
        rng: np.random.Generator,
        per_split: int,
        max_depth: np.ndarray | float = math.inf,
        roots: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Grow a tree level by level, with ``weights`` as sample counts, until no impure leaf can be split.

        Each split is the best among ``per_split`` random features; more are sampled only if all of those are constant.
        To grow several trees at once, assign each row a 0-based root index in ``roots``. The roots are then the
        first nodes of the result, and each may have its own ``max_depth``.
        """
        rows = np.flatnonzero(weights)
        num_features = len(self._values)
        node_ids = np.broadcast_to(roots, len(weights))[rows]
        remaining_depth = np.atleast_1d(max_depth)
        levels = []
        num_nodes = 0
        while len(rows):
            node_weights = np.bincount(node_ids, weights[rows])
            level = np.zeros(len(node_weights), NODE_DTYPE)
            level["share"] = (
                np.bincount(node_ids, weights[rows] * self._labels[rows]) / node_weights
            )
            is_splittable = (
                (level["share"] > 0) & (level["share"] < 1) & (remaining_depth > 0)
            )
            feature_order = rng.permuted(
                np.tile(np.arange(num_features), (len(level), 1)), axis=1
            )
            best_scores = np.zeros(len(level))
            starts = [
                *range(0, per_split, _FEATURES_PER_SORT),
                *range(per_split, num_features, _FEATURES_PER_SORT),
            ]
            for start, end in zip(starts, [*starts[1:], num_features]):
                is_active = (
                    is_splittable & ((best_scores == 0) | (start < per_split))
                )[node_ids]
                if not is_active.any():
                    break
                self._improve(
                    level,
                    best_scores,
                    feature_order[:, start:end],
                    rows[is_active],
                    node_ids[is_active],
                    weights,
                )
            has_split = best_scores > 0
            num_nodes = num_nodes + len(level)
            level["left"] = np.where(
                has_split, num_nodes + 2 * (np.cumsum(has_split) - 1), -1
            )
            levels.append(level)
            remaining_depth = np.repeat(remaining_depth[has_split] - 1, 2)
            rows = rows[has_split[node_ids]]
            parents = level[node_ids[has_split[node_ids]]]
            values = self._values[
                parents["feature"], self._ranks[parents["feature"], rows]
            ]
            node_ids = (
                parents["left"].astype(np.int64)
                - num_nodes
                + (values > parents["threshold"])
            )
        return np.concatenate(levels)

    def _improve(
        self,
        level: np.ndarray,
        best_scores: np.ndarray,
        features: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Update each node in place with the best split on its row of ``features``, if that improves its score."""
        flat_idx = (features.T * self._ranks.shape[1]).take(node_ids, axis=1) + rows
        keys = self._ranks.take(flat_idx).astype(np.int64) << _RANK_SHIFT
        keys |= node_ids << _NODE_SHIFT | weights[rows] << 1 | self._labels[rows]
        keys.sort(axis=1)
        cum_weights = np.cumsum(
            _PACKED_WEIGHTS.take(keys & (1 << _RANK_SHIFT) - 1), axis=1
        )
        node_offsets = np.append(0, cum_weights[0])[
            np.searchsorted(keys[0], np.arange(len(level) + 1) << _NODE_SHIFT)
        ]

        # A split after a row is valid if the next row is in the same node and has a greater value.
        keys >>= _RANK_SHIFT
        rank_bits = _NODE_SHIFT - _RANK_SHIFT
        is_candidate = np.zeros(keys.shape, bool)
        is_candidate[:, :-1] = (keys[:, :-1] != keys[:, 1:]) & (
            np.diff(keys[0] >> rank_bits) == 0
        )
        candidates = np.flatnonzero(is_candidate)
        candidate_nodes = keys.take(candidates) >> rank_bits
        prefix_sums = cum_weights.take(candidates)
        # A higher score means a lower weighted Gini impurity of the two children.
        child_weights = (
            prefix_sums - node_offsets.take(candidate_nodes),
            node_offsets.take(candidate_nodes + 1) - prefix_sums,
        )
        scores = sum(
            np.square(packed >> 32) / (packed & 0xFFFFFFFF) for packed in child_weights
        )

        previous_scores = best_scores.take(candidate_nodes)
        np.maximum.at(best_scores, candidate_nodes, scores)
        best_idx = np.flatnonzero(
            (scores == best_scores.take(candidate_nodes)) & (scores > previous_scores)
        )
        improved_nodes, first_idx = np.unique(
            candidate_nodes[best_idx], return_index=True
        )
        split_idx = candidates[best_idx[first_idx]]
        level["feature"][improved_nodes] = feature = features[
            improved_nodes, split_idx // len(rows)
        ]
        low, high = (
            self._values[feature, keys.take(split_idx + offset) & (1 << rank_bits) - 1]
            for offset in (0, 1)
        )
        level["threshold"][improved_nodes] = np.where(
            (low + high) / 2 < high, (low + high) / 2, low
        )


def attach_subtrees(
    base_nodes: np.ndarray, subtrees: Iterable[tuple[Sequence[int], np.ndarray]]
) -> np.ndarray:
    """Replace leaves of ``base_nodes`` with ``subtrees``: pairs of leaf indices and nodes starting with one root per leaf."""
    parts = [base_nodes.copy()]
    num_nodes = len(base_nodes)
    for leaves, nodes in subtrees:
        nodes = nodes.copy()
        nodes["left"][nodes["left"] >= 0] += num_nodes - len(leaves)
        parts[0][leaves] = nodes[: len(leaves)]
        parts.append(nodes[len(leaves) :])
        num_nodes += len(parts[-1])
    return np.concatenate(parts)


def traverse_levels(
    nodes: np.ndarray, root: int, vectors: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, yield the ``rows`` not yet at a leaf, their current nodes and the children they are routed to."""
    left = nodes["left"]
    feature = nodes["feature"]
    threshold = nodes["threshold"]
    node_ids = np.full(len(rows), root)
    while (is_internal := left[node_ids] >= 0).any():
        rows = rows[is_internal]
        parents = node_ids[is_internal]
        node_ids = left[parents] + (
            vectors[rows, feature[parents]] > threshold[parents]
        )
        yield rows, parents, node_ids


def find_leaves(
    nodes: np.ndarray, roots: np.ndarray | int, vectors: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each vector reaches from its root."""
    left = nodes["left"]
    feature = nodes["feature"]
    threshold = nodes["threshold"]
    node_ids = np.broadcast_to(roots, len(vectors)).astype(np.int64)
    active_rows = np.arange(len(vectors))
    while len(active_rows := active_rows[left[node_ids[active_rows]] >= 0]):
        parents = node_ids[active_rows]
        node_ids[active_rows] = left[parents] + (
            vectors[active_rows, feature[parents]] > threshold[parents]
        )
    return node_ids
