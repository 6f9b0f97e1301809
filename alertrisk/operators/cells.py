"""Partition vector spaces into cells of bounded size, so that nearby rows can be shuffled to the same task.

The cells are the leaves of a k-d tree. The tree is built from samples on the executors, with a fan-out of a
few hundred per pass, and stores only the splits. Its size is capped; a leaf that remains oversized is
hash-partitioned into several cells that share its region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    map_batches,
    map_groups,
    partition_by_column,
    to_matrix,
)
from alertrisk.functions.draws import DEFAULT_SEED, uniform
from alertrisk.session import get_task_count

MAX_LEAVES = 1 << 16
SAMPLE_ROWS_PER_LEAF = 64
SAMPLE_ROWS_PER_TASK = 16_384
_PAIRS_PER_STEP = 4096

# A node routes a vector to ``left`` if its value on ``axis`` is at most ``cut``, else to ``left + 1``.
# A leaf has ``left`` -1. ``rows`` is the estimated row count, and ``spread`` the RMS distance from the centroid.
_NODE = np.dtype(
    [("left", "i4"), ("axis", "i4"), ("cut", "f8"), ("rows", "f8"), ("spread", "f8")]
)


class CellTree:
    """A k-d tree that finds the cell containing a vector, and all cells within a radius of it."""

    def __init__(self, roots: Mapping[int, int], nodes: np.ndarray, cell_rows: int):
        self.roots, self.nodes = dict(roots), nodes
        is_leaf = nodes["left"] < 0
        self._cells = np.where(
            is_leaf, np.ceil(nodes["rows"] / cell_rows).clip(min=1), 0
        ).astype(np.int64)
        self._first_cell = np.cumsum(self._cells) - self._cells
        self._floor, self._ceiling = self._extents()

    @classmethod
    def over(cls, vectors: np.ndarray, cell_rows: int) -> CellTree:
        """Build a tree for space 0 from a single task's in-memory vectors."""
        return cls({0: 0}, _partition_sample(vectors, 1.0, cell_rows), cell_rows)

    def __len__(self) -> int:
        return int(self._cells.sum())

    def leaf(self, space: int, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each vector."""
        node_ids = np.full(len(vectors), self.roots[space])
        while len(active := np.flatnonzero(self.nodes["left"][node_ids] >= 0)):
            node = self.nodes[node_ids[active]]
            node_ids[active] = node["left"] + (
                vectors[active, node["axis"]] > node["cut"]
            )
        return node_ids

    def home(self, space: int, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's home cell, the single cell it is assigned to."""
        leaf_ids = self.leaf(space, vectors)
        bits = np.ascontiguousarray(vectors).view(np.uint64).sum(axis=1)
        hashes = (bits ^ (bits >> np.uint64(32))) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        return (
            self._first_cell[leaf_ids] + hashes.astype(np.int64) % self._cells[leaf_ids]
        )

    def nearby(
        self, space: int, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, cell) pairs for the cells within each vector's radius ``reach``, excluding its home cell.

        The squared distance to a region is updated incrementally at each split (Arya and Mount, 1993).
        """
        lower, upper = self._floor, self._ceiling
        row_idx = np.arange(len(vectors))
        sq_dist = np.zeros(len(vectors))
        node_ids = np.full(len(vectors), self.roots[space])
        matched_rows, matched_leaves = [], []
        while len(row_idx):
            is_leaf = self.nodes["left"][node_ids] < 0
            matched_rows.append(row_idx[is_leaf])
            matched_leaves.append(node_ids[is_leaf])
            row_idx = row_idx[~is_leaf]
            node_ids = node_ids[~is_leaf]
            sq_dist = sq_dist[~is_leaf]
            node = self.nodes[node_ids]
            value = vectors[row_idx, node["axis"]]
            far_sq_dist = (
                sq_dist
                + (value - node["cut"]) ** 2
                - (value - value.clip(lower[node_ids], upper[node_ids])) ** 2
            )
            visit_far = far_sq_dist <= reach[row_idx] ** 2
            goes_right = value > node["cut"]
            row_idx = np.concatenate([row_idx, row_idx[visit_far]])
            node_ids = np.concatenate(
                [node["left"] + goes_right, (node["left"] + ~goes_right)[visit_far]]
            )
            sq_dist = np.concatenate([sq_dist, far_sq_dist[visit_far]])

        leaf_ids = np.concatenate(matched_leaves)
        cell_counts = self._cells[leaf_ids]
        row_idx = np.repeat(np.concatenate(matched_rows), cell_counts)
        cell_ids = np.repeat(
            self._first_cell[leaf_ids] - (np.cumsum(cell_counts) - cell_counts),
            cell_counts,
        ) + np.arange(len(row_idx))
        is_other_cell = cell_ids != self.home(space, vectors)[row_idx]
        return row_idx[is_other_cell], cell_ids[is_other_cell]

    def leaf_of(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return the leaf that each cell belongs to."""
        return np.searchsorted(self._first_cell, cell_ids, "right") - 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's home ``cell``. Rows whose space is not in the tree are dropped."""

        def add_cell(batch: pa.Table) -> Iterator[Columns]:
            for space, group in partition_by_column(batch):
                if space in self.roots:
                    yield get_arrow_columns(group) | {
                        "cell": self.home(space, to_matrix(group["features"]))
                    }

        return map_batches(rows, add_cell, f"{to_schema_ddl(rows)}, cell bigint")

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds that each node's ancestors impose on its split axis."""
        nodes = self.nodes
        internal = np.flatnonzero(nodes["left"] >= 0)
        parent = np.full(len(nodes), -1)
        parent[nodes["left"][internal]] = parent[nodes["left"][internal] + 1] = internal
        lower = np.full(len(nodes), -np.inf)
        upper = np.full(len(nodes), np.inf)
        node = child = internal
        while (has_parent := parent[child] >= 0).any():
            node, child = node[has_parent], child[has_parent]
            ancestor = nodes[parent[child]]
            same_axis = ancestor["axis"] == nodes["axis"][node]
            is_left_child = ancestor["left"] == child
            lower[node] = np.maximum(
                lower[node],
                np.where(same_axis & ~is_left_child, ancestor["cut"], -np.inf),
            )
            upper[node] = np.minimum(
                upper[node],
                np.where(same_axis & is_left_child, ancestor["cut"], np.inf),
            )
            child = parent[child]
        return lower, upper


class BoundingBoxes(NamedTuple):
    """Bounding boxes of the rows in some ``leaves`` of one space, sorted by leaf. A leaf may have several boxes.

    A split bounds a leaf on one axis only. Its rows also span narrow ranges on most other axes, so the
    box prunes far more searches than the splits do.
    """

    leaves: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray, leaves: np.ndarray) -> BoundingBoxes:
        """Compute one box per leaf from a single task's vectors, given the leaf of each vector."""
        unique_leaves = np.unique(leaves)
        groups = (vectors[leaves == leaf] for leaf in unique_leaves)
        return cls(
            unique_leaves,
            *map(
                np.array,
                zip(*((group.min(axis=0), group.max(axis=0)) for group in groups)),
            ),
        )

    @classmethod
    def of_parts(cls, vectors: np.ndarray, parts: int) -> BoundingBoxes:
        """Cover a single task's vectors with up to ``parts`` boxes, which fit more tightly than one box would."""
        leaves = CellTree.over(vectors, math.ceil(len(vectors) / parts)).leaf(
            0, vectors
        )
        _, part_idx, sizes = np.unique(leaves, return_inverse=True, return_counts=True)
        # Unbalanced splits can produce more than ``parts`` leaves. The smallest then share a box.
        return cls.around(
            vectors,
            np.argsort(np.argsort(-sizes, kind="stable"))[part_idx].clip(max=parts - 1),
        )

    def reached(
        self,
        vectors: np.ndarray,
        reach: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (vector index, leaf) pairs where the leaf has a box within the vector's radius ``reach``."""
        box_idx, box_end = (
            np.searchsorted(self.leaves, leaves, side) for side in ("left", "right")
        )
        in_range = np.zeros(len(rows), bool)
        while len(pending := np.flatnonzero(~in_range & (box_idx < box_end))):
            for start in range(0, len(pending), _PAIRS_PER_STEP):
                chunk = pending[start : start + _PAIRS_PER_STEP]
                points = vectors[rows[chunk]]
                deltas = points - points.clip(
                    self.lows[box_idx[chunk]], self.highs[box_idx[chunk]]
                )
                in_range[chunk] = (
                    np.einsum("ij,ij->i", deltas, deltas) <= reach[rows[chunk]] ** 2
                )
            box_idx += 1
        return in_range


def compute_leaf_size(total_rows: float, target_rows: int) -> int:
    """Return the rows per leaf: ``target_rows``, or more if the tree would otherwise exceed ``MAX_LEAVES``."""
    return max(target_rows, math.ceil(2 * total_rows / MAX_LEAVES))


def fit_cell_tree(
    rows: DataFrame, row_counts: Mapping[int, float], cell_rows: int
) -> CellTree:
    """Partition each space, which has about ``row_counts[space]`` rows, into cells of up to about ``cell_rows`` rows."""
    roots = {space: root for root, space in enumerate(sorted(row_counts))}
    nodes = np.array(
        [(-1, 0, 0.0, row_counts[space], 0.0) for space in roots], dtype=_NODE
    )
    leaf_size = compute_leaf_size(sum(row_counts.values()), cell_rows)
    num_processed = 0
    while len(nodes) < 2 * MAX_LEAVES:
        is_oversized = (
            (nodes["left"] < 0)
            & (nodes["rows"] > leaf_size)
            & (np.arange(len(nodes)) >= num_processed)
        )
        if not is_oversized.any():
            break
        sample_rates = np.minimum(
            SAMPLE_ROWS_PER_LEAF / leaf_size, SAMPLE_ROWS_PER_TASK / nodes["rows"]
        )
        subtrees = _grow(
            rows,
            CellTree(roots, nodes, cell_rows),
            sample_rates.clip(max=1) * is_oversized,
            leaf_size,
        )
        num_processed, node_arrays = len(nodes), [nodes]
        num_nodes = num_processed
        for leaf, subtree in subtrees:
            subtree["left"][subtree["left"] >= 0] += num_nodes - 1
            nodes[leaf] = subtree[0]
            node_arrays.append(subtree[1:])
            num_nodes += len(subtree) - 1
        nodes = np.concatenate(node_arrays)
    return CellTree(roots, nodes, cell_rows)


def _grow(
    rows: DataFrame, tree: CellTree, sample_rates: np.ndarray, leaf_size: float
) -> list[tuple[int, np.ndarray]]:
    """Sample each leaf at its sampling rate and return a subtree built from that sample."""

    def sample_batch(batch: pa.Table) -> Iterator[Columns]:
        for space, group in partition_by_column(batch):
            leaf_ids = tree.leaf(space, to_matrix(group["features"]))
            is_sampled = group["ticket"].to_numpy() < sample_rates[leaf_ids]
            yield get_arrow_columns(group.filter(is_sampled)) | {
                "leaf": leaf_ids[is_sampled]
            }

    def build_subtree(group: pa.Table) -> Columns:
        leaf = group["leaf"][0].as_py()
        vectors = to_matrix(group.sort_by("ticket")["features"])
        return {
            "leaf": [leaf],
            "nodes": [
                _partition_sample(vectors, sample_rates[leaf], leaf_size).tobytes()
            ],
        }

    random_sql = uniform(DEFAULT_SEED, "cells", "features")
    candidates_df = rows.selectExpr(
        "space", "features", f"{random_sql} AS ticket"
    ).where(f"ticket < {sample_rates.max()}")
    sample_df = map_batches(
        candidates_df, sample_batch, "leaf int, ticket double, features array<double>"
    )
    sample_df = sample_df.repartition(
        get_task_count(rows.sparkSession, np.count_nonzero(sample_rates), 4), "leaf"
    )
    subtrees = sorted(
        map_groups(sample_df, "leaf", build_subtree, "leaf int, nodes binary").collect()
    )
    return [
        (leaf, np.frombuffer(nodes, dtype=_NODE).copy()) for leaf, nodes in subtrees
    ]


def _partition_sample(vectors: np.ndarray, rate: float, leaf_size: float) -> np.ndarray:
    """Split a sample until each part represents at most ``leaf_size`` rows, or is too small to split reliably."""
    max_leaf_samples = max(leaf_size * rate, 0 if rate == 1 else SAMPLE_ROWS_PER_LEAF)
    nodes, parts = [], [np.arange(len(vectors))]
    for part in parts:
        points = vectors[part]
        variance = points.var(axis=0) * (np.ptp(points, axis=0) > 0)
        left, axis, threshold = -1, 0, 0.0
        if len(part) > max_leaf_samples and variance.any():
            left, axis = len(parts), variance.argmax()
            threshold = _find_best_split(points[:, axis])
            parts += [
                part[points[:, axis] <= threshold],
                part[points[:, axis] > threshold],
            ]
        nodes.append(
            (left, axis, threshold, round(len(part) / rate), np.sqrt(variance.sum()))
        )
    return np.array(nodes, dtype=_NODE)


def _find_best_split(values: np.ndarray) -> float:
    """Return the threshold that maximizes between-group variance, preferring one with at least 25% on each side."""
    values = np.sort(values)
    left_counts = np.arange(1, len(values))
    right_counts = len(values) - left_counts
    between_variance = np.cumsum(values - values.mean())[:-1] ** 2 / (
        left_counts * right_counts
    )
    is_boundary = values[:-1] < values[1:]
    is_balanced = is_boundary & (
        np.minimum(left_counts, right_counts) * 4 >= len(values)
    )
    best_idx = np.where(
        is_balanced if is_balanced.any() else is_boundary, between_variance, -1
    ).argmax()
    midpoint = (values[best_idx] + values[best_idx + 1]) / 2
    return midpoint if midpoint < values[best_idx + 1] else values[best_idx]
