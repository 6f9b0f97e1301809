"""Distributed training of fully grown decision trees and random forests using Gini impurity.

The top levels (trunks) are grown from histograms aggregated across all tasks, until each remaining subtree (branch)
has at most ``branch_rows`` rows. The rows are then shuffled by tree and branch, and each branch is finished locally
with exact thresholds. No group therefore exceeds that many training rows, regardless of data size or skew.

Tree size grows with the training data, so branch sizes are computed on the executors. If they total at most
``shard_bytes``, the branches are collected into a model that is sent to every task and scores without a shuffle.
Otherwise they stay in a table as ``ShardedTrees``, which gives the same scores. Every task still needs the trunks,
which have at most two nodes per level for every ``branch_rows`` rows. ``max_rows`` bounds their size: larger inputs
are reduced to a seeded stratified sample. A single tree has no such limit by default. There is no pruning or
minimum leaf size, and every alert is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Blocks,
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    from_block,
    map_batches,
    map_groups,
    serialize_block,
    to_matrix,
)
from alertrisk.functions.draws import DEFAULT_SEED, random_key_expr
from alertrisk.functions.expressions import union_by_name
from alertrisk.functions.sparse_rows import from_sparse, to_sparse
from alertrisk.functions.tree_growth import NODE_DTYPE, TreeBuilder, find_leaves
from alertrisk.models.base import ClassCounts, Model, with_score
from alertrisk.models.tree_shards import ROUTING_NODE, ShardedTrees, attach_branches
from alertrisk.models.trunks import TreeParams, TrainingBlock, Trunks, grow_trunks
from alertrisk.operators.joins import attach
from alertrisk.operators.splits import stratified_sample
from alertrisk.session import materialize, get_task_count

MAX_TRAINING_ROWS = 5_000_000
SHARD_BYTES = 32 << 20
# About 10 MB at 144 features. A lower limit needs more passes over the data, and a higher one needs more memory.
MAX_BRANCH_ROWS = 8_192
FOREST_MAX_DEPTH = 30

# Histograms give no benefit on fewer rows, so partitions do not shrink below this size on larger clusters.
_ROWS_PER_TASK = 4_000
# Every block is evaluated against every trunk node, and the node count also grows with the data. So once each core
# has a block, blocks are as large as comfortably fits in a task: about 110 MB at 144 features.
_BLOCK_ROWS = 96_000
_BINS_PER_TASK = 16
# Rows are replicated for each tree that samples them, so cap each shuffle at this many copies (about 3 GB).
_COPIES_PER_WAVE = 24_000_000


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 0. Scoring adds each row's ``leaf`` ID as well as ``sar_prob``."""

    nodes: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        def score_batch(batch: pa.Table) -> Iterator[Columns]:
            leaves = find_leaves(self.nodes, 0, to_matrix(batch["features"]))
            yield get_arrow_columns(batch) | {
                "leaf": leaves,
                "sar_prob": self.nodes["share"][leaves],
            }

        return map_batches(
            rows, score_batch, f"{to_schema_ddl(rows)}, leaf bigint, sar_prob double"
        )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that averages the positive-class probabilities of the leaves each row reaches."""

    nodes: np.ndarray
    roots: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        def predict_proba(vectors: np.ndarray) -> np.ndarray:
            tree_probs = (
                self.nodes["share"][find_leaves(self.nodes, root, vectors)]
                for root in self.roots
            )
            return sum(tree_probs) / len(self.roots)

        return with_score(rows, "sar_prob", predict_proba)


def fit_decision_tree(
    rows: DataFrame,
    max_rows: float = math.inf,
    seed: int = DEFAULT_SEED,
    branch_rows: int = MAX_BRANCH_ROWS,
    shard_bytes: int = SHARD_BYTES,
    depth: float = math.inf,
    spread: bool = True,
) -> Model:
    """Fit a decision tree, splitting until each leaf is pure, has only identical vectors or reaches ``depth``.

    Pass ``spread=False`` to skip repartitioning when the input is already evenly partitioned, as a stored table
    is. The fitted tree is the same either way.
    """
    counts = ClassCounts.of(rows)
    if constant_model := counts.constant_model(leaf="0L"):
        return constant_model
    width = _width(rows)
    params = TreeParams(1, False, width, depth, branch_rows, seed)
    fitted = _grow(
        _examples(rows, counts, max_rows, seed, spread), width, params, shard_bytes
    )
    return (
        replace(fitted, names_leaf=True)
        if isinstance(fitted, ShardedTrees)
        else Tree(fitted)
    )


def fit_random_forest(
    rows: DataFrame,
    trees: int = 100,
    depth: int = FOREST_MAX_DEPTH,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
    branch_rows: int = MAX_BRANCH_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> Model:
    """Fit a random forest on Poisson bootstrap samples, considering sqrt(feature count) features per split."""
    counts = ClassCounts.of(rows)
    if constant_model := counts.constant_model():
        return constant_model
    width = _width(rows)
    params = TreeParams(trees, True, math.isqrt(width), depth, branch_rows, seed)
    fitted = _grow(_examples(rows, counts, max_rows, seed), width, params, shard_bytes)
    return (
        fitted if isinstance(fitted, ShardedTrees) else Forest(fitted, np.arange(trees))
    )


def bootstrap_hash_sql(seed: int) -> str:
    """Return SQL for a seeded hash of all columns, which determines a training row's bootstrap weights."""
    return random_key_expr(seed, "trees", "*")


def _width(rows: DataFrame) -> int:
    return rows.selectExpr("size(features)").first()[0]


def _examples(
    rows: DataFrame,
    counts: ClassCounts,
    max_rows: float,
    seed: int,
    spread: bool = True,
) -> DataFrame:
    """Sample the training rows and add a content hash, ``ticket``. Repartition by that hash if ``spread`` is set."""
    examples_df = rows.selectExpr(
        "features", "sar_flag", f"{bootstrap_hash_sql(seed)} AS ticket"
    )
    num_rows = min(sum(counts), max_rows)
    cores = get_task_count(rows.sparkSession)
    tasks = max(
        min(
            math.ceil(num_rows / _ROWS_PER_TASK),
            cores * math.ceil(num_rows / _BLOCK_ROWS / cores),
        ),
        2,
    )
    sampled_df = stratified_sample(examples_df, max_rows, dict(enumerate(counts)))
    return sampled_df.repartition(tasks, "ticket") if spread else sampled_df


def _grow(
    examples_df: DataFrame, width: int, params: TreeParams, shard_bytes: int
) -> np.ndarray | ShardedTrees:
    """Grow all trees and return their nodes, roots first, or ``ShardedTrees`` if the branches exceed ``shard_bytes``.

    Branches are bin-packed into groups that are grown together. The ``lot`` column holds the group ID.
    """
    spark = examples_df.sparkSession
    blocks = Blocks(examples_df, _BLOCK_ROWS, "zstd")
    trunks = grow_trunks(blocks, params)
    branches, group_ids = _pack_open_leaves(trunks, get_task_count(spark))
    group_by_branch = dict(zip(branches.tolist(), group_ids.tolist()))

    def route_to_groups(
        wave_branches: np.ndarray, block: pa.Table
    ) -> Iterator[Columns]:
        vectors = to_sparse(to_matrix(block["features"]))
        labels = block["sar_flag"].to_numpy()
        assignments = trunks.members(TrainingBlock.of(block, params), wave_branches)
        for group_id, members in groupby(
            assignments, lambda member: group_by_branch[member[0]]
        ):
            branch_ids, indices, weights = np.hstack(
                [np.broadcast_arrays(*member) for member in members]
            )
            columns = {
                "branch": branch_ids,
                "weight": weights,
                "label": labels[indices],
                **get_arrow_columns(vectors.take(indices)),
            }
            yield {
                "lot": [group_id],
                "block": [serialize_block(pa.table(columns), "zstd")],
            }

    def grow_group(group: pa.Table) -> Columns:
        samples = pa.concat_tables(map(from_block, group["block"]))
        leaves, roots = np.unique(samples["branch"].to_numpy(), return_inverse=True)
        builder = TreeBuilder(from_sparse(samples, width), samples["label"].to_numpy())
        rng = np.random.default_rng([params.seed, leaves[0]])
        remaining_depths = params.depth - trunks.nodes["depth"][leaves]
        nodes = builder.grow(
            samples["weight"].to_numpy(), rng, params.per_split, remaining_depths, roots
        )
        return {"lot": group["lot"][:1], "leaves": [leaves], "nodes": [nodes.tobytes()]}

    def grow_wave(in_wave: np.ndarray) -> DataFrame:
        tasks = get_task_count(
            spark, len(np.unique(group_ids[in_wave])), _BINS_PER_TASK
        )
        routed_df = blocks.map(
            partial(route_to_groups, branches[in_wave]), "lot int, block binary"
        ).repartitionById(tasks, "lot")
        return materialize(
            map_groups(
                routed_df,
                "lot",
                grow_group,
                "lot int, leaves array<bigint>, nodes binary",
            )
        )

    wave_ids = _next_fit_bin_pack(
        np.bincount(group_ids, trunks.nodes["rows"][branches]).tolist(),
        _COPIES_PER_WAVE,
    )[group_ids]
    branches_df = union_by_name(
        grow_wave(wave_ids == wave_id) for wave_id in range(wave_ids.max(initial=0) + 1)
    )
    group_bytes = (
        branches_df.selectExpr("lot", "octet_length(nodes) AS size")
        .toArrow()
        .sort_by("lot")["size"]
        .to_pylist()
    )
    if sum(group_bytes) <= shard_bytes:
        return attach_branches(trunks.nodes, branches_df.toArrow())

    shards = _next_fit_bin_pack(group_bytes, shard_bytes)
    shard_lookup_df = spark.createDataFrame(
        pa.table({"lot": np.arange(len(shards), dtype=np.int32), "shard": shards})
    )
    branches_df = attach(branches_df, shard_lookup_df, ["lot"], at_most=len(shards))
    return ShardedTrees(
        _build_routing_nodes(trunks, branches, shards[group_ids]),
        params.trees,
        branches_df,
    )


def _pack_open_leaves(trunks: Trunks, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the open leaves, ordered by tree, and their group IDs. A group has at most ``branch_rows`` rows."""
    branches = np.flatnonzero(trunks.nodes["open"])
    branches = branches[np.argsort(trunks.nodes["tree"][branches], kind="stable")]
    row_counts = trunks.nodes["rows"][branches].tolist()
    return branches, _next_fit_bin_pack(
        row_counts, min(trunks.growth.branch_rows, sum(row_counts) / tasks)
    )


def _next_fit_bin_pack(sizes: list[int], capacity: float) -> np.ndarray:
    """Return each item's bin index, starting a new bin whenever the next item would exceed ``capacity``."""
    bins, current_bin, load = [], -1, math.inf
    for size in sizes:
        current_bin, load = (
            (current_bin, load + size)
            if load + size <= capacity
            else (current_bin + 1, size)
        )
        bins.append(current_bin)
    return np.array(bins, np.int32)


def _build_routing_nodes(
    trunks: Trunks, branches: np.ndarray, shards: np.ndarray
) -> np.ndarray:
    """Return the trunk nodes with each branch's shard ID. Closed leaves inherit the shard of the preceding branch."""
    nodes = np.zeros(len(trunks.nodes), ROUTING_NODE)
    tree_order = np.argsort(trunks.nodes["tree"], kind="stable")
    for name in (*NODE_DTYPE.names, "tree"):
        nodes[name] = trunks.nodes[name]
    nodes["shard"][branches] = shards
    nodes["shard"][tree_order] = np.maximum.accumulate(nodes["shard"][tree_order])
    return nodes
