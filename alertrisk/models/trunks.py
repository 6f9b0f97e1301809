"""Distributed training of the top levels (trunks) of many trees, until every subtree fits in a single task.

The training rows are never shuffled. In each pass, tasks route their rows through all trees and build histograms per
oversized leaf, candidate feature and threshold. The histograms are shuffled by leaf and merged in stages, so that
no single task receives all of them, even for a root, and only the best splits are collected to the driver. A row's
bootstrap weight is a hash of its ``ticket`` and the tree index, so task retries are deterministic. Weights and bins
are precomputed once, before the first pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    MERGE_FAN_IN,
    Blocks,
    Columns,
    map_partitions,
    to_lists,
    to_matrix,
)
from alertrisk.functions.draws import poisson_bootstrap_counts
from alertrisk.functions.expressions import with_sql_columns
from alertrisk.functions.split_statistics import (
    MAX_THRESHOLDS,
    REPORTS,
    ROWS,
    WEIGHT,
    find_best_split,
    sample_distinct_values,
    merge_partial_histograms,
    sum_partial_histograms,
    tally,
    to_bins,
)
from alertrisk.functions.tree_growth import NODE_DTYPE
from alertrisk.session import run_and_release_shuffles

# ``rows`` counts a node's distinct training rows. A leaf is ``open`` while it may still be split.
_TRUNK_NODE = np.dtype(
    [*NODE_DTYPE.descr, ("tree", "i4"), ("depth", "i4"), ("rows", "i8"), ("open", "?")]
)
_HISTOGRAM_SCHEMA = "leaf bigint, origin bigint, tally binary"
_SPLIT_SCHEMA = "leaf bigint, feature int, threshold double, sides array<bigint>"
_RANGE_SCHEMA = (
    "leaf bigint, features array<bigint>, low array<double>, high array<double>"
)


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Trees use all rows or ``bootstrap`` samples, and ``per_split`` random features per split."""

    trees: int
    bootstrap: bool
    per_split: int
    depth: float
    branch_rows: int
    seed: int

    def weights(self, block: pa.Table, tree_idx: int) -> np.ndarray:
        """Return the number of times each row of a block appears in a tree's sample."""
        tickets = block["ticket"].to_numpy()
        return (
            poisson_bootstrap_counts(tickets, tree_idx)
            if self.bootstrap
            else np.ones_like(tickets)
        )


class TrainingBlock(NamedTuple):
    """A block with one column per training row: ``weights`` by tree, and ``values`` and their ``bins`` by feature."""

    labels: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    bins: np.ndarray | None = None

    @classmethod
    def of(cls, block: pa.Table, growth: TreeParams) -> TrainingBlock:
        weights = np.array(
            [
                growth.weights(block, tree_idx).astype(np.uint8)
                for tree_idx in range(growth.trees)
            ]
        )
        return cls(
            block["sar_flag"].to_numpy(),
            weights,
            np.ascontiguousarray(to_matrix(block["features"]).T),
        )

    def packed(self, cuts: np.ndarray) -> pa.Table:
        """Bin the values by the thresholds in ``cuts`` and serialize the block to a single-row Arrow table."""
        binned = self._replace(bins=to_bins(self.values.T, cuts))
        return pa.table(
            {
                name: to_lists(array.reshape(1, -1))
                for name, array in binned._asdict().items()
            }
        )

    @classmethod
    def unpacked(cls, table: pa.Table) -> TrainingBlock:
        labels, *arrays = (to_matrix(column)[0] for column in table.columns)
        return cls(labels, *(array.reshape(-1, len(labels)) for array in arrays))


@dataclass(frozen=True)
class Trunks:
    """The ``nodes`` grown so far, starting with the root of each tree.

    Leaves split on the global thresholds in ``cuts``. If none of them splits a leaf, it falls back to evenly spaced
    thresholds over its entry in ``ranges``: features that are not constant in the leaf, with their min and max there.
    """

    growth: TreeParams
    nodes: np.ndarray
    cuts: np.ndarray | None = None
    ranges: Mapping[int, list[np.ndarray]] = field(default_factory=dict)

    def crowded(self) -> np.ndarray:
        """Return the open leaves that exceed the per-task row limit."""
        return np.flatnonzero(
            self.nodes["open"] & (self.nodes["rows"] > self.growth.branch_rows)
        )

    def members(
        self, training_block: TrainingBlock, leaves: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf, row indices, weights) for each of ``leaves`` the block reaches, ordered by tree and node id."""
        feature_values = training_block.values
        on_path = self._leading_to(leaves)
        splits = self.nodes[["left", "feature", "threshold"]]
        for tree_idx in np.unique(self.nodes["tree"][leaves]).tolist():
            weights = training_block.weights[tree_idx]
            heap = [(tree_idx, np.flatnonzero(weights > 0))]
            while heap:
                node, rows = heappop(heap)
                left, feature, threshold = splits.item(node)
                if len(rows) and left >= 0:
                    goes_left = feature_values[feature].take(rows) <= threshold
                    if on_path[left]:
                        heappush(heap, (left, rows.compress(goes_left)))
                    if on_path[left + 1]:
                        heappush(heap, (left + 1, rows.compress(~goes_left)))
                elif len(rows):
                    yield node, rows, weights[rows]

    def _leading_to(self, leaves: np.ndarray) -> list[bool]:
        """Return a mask of the nodes that are in ``leaves`` or are an ancestor of one."""
        internal = np.flatnonzero(self.nodes["left"] >= 0)
        parents = np.arange(len(self.nodes))
        parents[self.nodes["left"][internal]] = parents[
            self.nodes["left"][internal] + 1
        ] = internal
        on_path = np.zeros(len(self.nodes), bool)
        frontier = leaves
        while len(frontier := frontier[~on_path[frontier]]):
            on_path[frontier], frontier = True, parents[frontier]
        return on_path.tolist()

    def drawn(self, leaf: int) -> np.ndarray:
        """Return a random permutation of the feature indices, seeded per leaf."""
        return np.random.default_rng([self.growth.seed, leaf]).permutation(
            len(self.cuts)
        )

    def candidates(self, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a leaf's candidate features and a row of thresholds for each."""
        if leaf not in self.ranges:
            features = self.drawn(leaf)[: self.growth.per_split]
            return features, self.cuts[features]
        features, low, high = self.ranges[leaf]
        return features, np.linspace(low, high, MAX_THRESHOLDS, endpoint=False, axis=1)


def grow_trunks(blocks: Blocks, growth: TreeParams) -> Trunks:
    """Split leaves until no open leaf has more than ``growth.branch_rows`` rows.

    ``blocks`` contain ``features``, ``sar_flag`` and a random ``ticket``. An oversized leaf whose feature vectors
    are all identical is closed, so its rows are never shuffled to a single task.
    """
    trunks = Trunks(growth, _make_root_nodes(blocks, growth))
    if len(trunks.crowded()):
        trunks = replace(trunks, cuts=(cuts := _sample_thresholds(blocks)))
        blocks = blocks.prepared(
            lambda block: TrainingBlock.of(block, growth).packed(cuts), "zstd"
        )
    while len(oversized := trunks.crowded()):
        nodes = _apply_splits(
            trunks.nodes, _find_best_splits(blocks, trunks, oversized), growth
        )
        nodes["open"][list(trunks.ranges)] = False
        trunks = replace(
            trunks,
            nodes=nodes,
            ranges=_measure_ranges(blocks, trunks, oversized[nodes["open"][oversized]]),
        )
    return trunks


def _make_leaf_nodes(
    totals: np.ndarray, trees: np.ndarray, depths: np.ndarray | int, growth: TreeParams
) -> np.ndarray:
    leaves = np.zeros(len(totals), _TRUNK_NODE)
    leaves["left"], leaves["tree"], leaves["depth"], leaves["rows"] = (
        -1,
        trees,
        depths,
        totals[:, ROWS],
    )
    leaves["share"] = totals[:, REPORTS] / np.maximum(totals[:, WEIGHT], 1)
    leaves["open"] = (
        (leaves["share"] > 0) & (leaves["share"] < 1) & (leaves["depth"] < growth.depth)
    )
    return leaves


def _make_root_nodes(blocks: Blocks, growth: TreeParams) -> np.ndarray:
    def compute_totals(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        tree_weights = (
            growth.weights(block, tree_idx) for tree_idx in range(growth.trees)
        )
        labels = block["sar_flag"].to_numpy()
        yield 0, np.array(
            [
                (np.count_nonzero(weights), weights.sum(), weights @ labels)
                for weights in tree_weights
            ]
        )

    return _make_leaf_nodes(
        blocks.sum(compute_totals)[0], np.arange(growth.trees), 0, growth
    )


def _sample_thresholds(blocks: Blocks) -> np.ndarray:
    def sample_block(block: pa.Table) -> Iterator[tuple[int, tuple]]:
        yield 0, sample_distinct_values(
            to_matrix(block["features"]).T, block["ticket"].to_numpy()
        )

    return blocks.sum(
        sample_block, lambda a, b: sample_distinct_values(*map(np.hstack, zip(a, b)))
    )[0][0]


def _measure_ranges(
    blocks: Blocks, trunks: Trunks, leaves: np.ndarray
) -> dict[int, list[np.ndarray]]:
    def encode_min_max(vectors: np.ndarray) -> bytes:
        return np.array([vectors.min(axis=0), vectors.max(axis=0)], float).tobytes()

    def compute_ranges(block: pa.Table) -> dict[int, bytes]:
        training_block = TrainingBlock.unpacked(block)
        return {
            leaf: encode_min_max(training_block.values.take(rows, axis=1).T)
            for leaf, rows, _ in trunks.members(training_block, leaves)
        }

    def merge_ranges(_: int, partials: Iterator[bytes]) -> bytes:
        return encode_min_max(
            np.vstack([np.frombuffer(partial).reshape(2, -1) for partial in partials])
        )

    def select_features(leaf: int, partials: Iterator[bytes]) -> Iterator[Columns]:
        (low, high), features = np.frombuffer(merge_ranges(leaf, partials)).reshape(
            2, -1
        ), trunks.drawn(leaf)
        features = features[low[features] < high[features]][: trunks.growth.per_split]
        yield {
            "leaf": [leaf],
            "features": [features],
            "low": [low[features]],
            "high": [high[features]],
        }

    if not len(leaves):
        return {}
    ranges = _aggregate_by_leaf(
        blocks, compute_ranges, merge_ranges, select_features, _RANGE_SCHEMA
    )
    return {
        leaf.as_py(): [array.values.to_numpy() for array in arrays]
        for leaf, *arrays in zip(*ranges.columns)
    }


def _find_best_splits(blocks: Blocks, trunks: Trunks, leaves: np.ndarray) -> pa.Table:
    """Return the best split for each of ``leaves``, omitting those that no candidate threshold splits."""

    def build_histograms(block: pa.Table) -> dict[int, bytes]:
        training_block = TrainingBlock.unpacked(block)
        histograms = {}
        for leaf, rows, weights in trunks.members(training_block, leaves):
            features, thresholds = trunks.candidates(leaf)
            if leaf in trunks.ranges:
                bins = to_bins(
                    training_block.values[np.ix_(features, rows)].T, thresholds
                )
            else:
                bins = np.array(
                    [training_block.bins[feature].take(rows) for feature in features],
                    np.uint8,
                ).reshape(-1, len(rows))
            histograms[leaf] = tally(bins, weights, training_block.labels.take(rows))
        return histograms

    def merge_histograms(leaf: int, histograms: Iterator[bytes]) -> bytes:
        return merge_partial_histograms(histograms, len(trunks.candidates(leaf)[0]))

    def select_split(leaf: int, histograms: Iterator[bytes]) -> Iterator[Columns]:
        features, thresholds = trunks.candidates(leaf)
        if split := find_best_split(sum_partial_histograms(histograms, len(features))):
            split_columns = {
                "feature": [features[split.choice]],
                "threshold": [thresholds[split.choice, split.cut]],
            }
            yield {"leaf": [leaf], **split_columns, "sides": [split.sides.ravel()]}

    return _aggregate_by_leaf(
        blocks, build_histograms, merge_histograms, select_split, _SPLIT_SCHEMA
    )


def _aggregate_by_leaf(
    blocks: Blocks,
    map_fn: Callable[[pa.Table], dict[int, bytes]],
    merge_fn: Callable[[int, Iterator[bytes]], bytes],
    finalize_fn: Callable[[int, Iterator[bytes]], Iterator[Columns]],
    schema: str,
) -> pa.Table:
    """Compute partial aggregates per block and leaf, merge them in stages, and collect what ``finalize_fn`` yields."""

    def map_block(block: pa.Table) -> Iterator[Columns]:
        partials = map_fn(block)
        yield {
            "leaf": list(partials),
            "origin": [TaskContext.get().partitionId()] * len(partials),
            "tally": list(partials.values()),
        }

    def merge_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for (leaf, origin), partials in _group_histograms(batches):
            yield {
                "leaf": [leaf],
                "origin": [origin],
                "tally": [merge_fn(leaf, partials)],
            }

    def finalize_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for (leaf, _), partials in _group_histograms(batches):
            yield from finalize_fn(leaf, partials)

    partials_df = blocks.map(map_block, _HISTOGRAM_SCHEMA)
    num_origins = blocks.tasks
    while num_origins > MERGE_FAN_IN:
        partials_df = map_partitions(
            _shuffle_histograms(partials_df), merge_partition, _HISTOGRAM_SCHEMA
        )
        num_origins = math.ceil(num_origins / MERGE_FAN_IN)
    return run_and_release_shuffles(
        map_partitions(_shuffle_histograms(partials_df), finalize_partition, schema),
        lambda df: df.toArrow(),
    ).sort_by("leaf")


def _shuffle_histograms(histograms_df: DataFrame) -> DataFrame:
    """Repartition and sort the histograms by leaf and by group of ``MERGE_FAN_IN`` origins."""
    histograms_df = with_sql_columns(histograms_df, origin=f"origin DIV {MERGE_FAN_IN}")
    return histograms_df.repartition("leaf", "origin").sortWithinPartitions(
        "leaf", "origin"
    )


def _group_histograms(
    batches: Iterator[pa.Table],
) -> Iterator[tuple[tuple[int, int], Iterator[bytes]]]:
    """Group the histograms of a sorted partition by leaf and origin."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (key, map(itemgetter("tally"), group))
        for key, group in groupby(rows, itemgetter("leaf", "origin"))
    )


def _apply_splits(
    nodes: np.ndarray, splits: pa.Table, growth: TreeParams
) -> np.ndarray:
    parents = splits["leaf"].to_numpy()
    totals = np.array(splits["sides"].to_pylist(), np.int64).reshape(-1, 3)
    parent_nodes = nodes[np.repeat(parents, 2)]
    updated_nodes = np.concatenate(
        [
            nodes,
            _make_leaf_nodes(
                totals, parent_nodes["tree"], parent_nodes["depth"] + 1, growth
            ),
        ]
    )
    updated_nodes["left"][parents], updated_nodes["open"][parents] = (
        len(nodes) + 2 * np.arange(len(parents)),
        False,
    )
    for name in ("feature", "threshold"):
        updated_nodes[name][parents] = splits[name].to_numpy()
    return updated_nodes
