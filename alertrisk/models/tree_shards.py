"""Score with trees that are too large to broadcast.

Only the top levels (trunks) are sent to every task. The subtrees below them (branches) stay in a table, split into
size-bounded shards that each span as few trees as possible. Each row traverses the trunks map-side and is then sent
to every shard that holds one of its branches, so it is shuffled at most once per shard or once per tree, whichever
is fewer. To avoid skew, each shard is replicated in proportion to its row count, using the ``server`` column as a
salt. A branch reached by a third of all rows therefore produces no larger a group than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    map_batches,
    map_cogroups,
    map_partitions,
    partition_by_column,
    to_lists,
    to_matrix,
)
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.functions.tree_growth import NODE_DTYPE, find_leaves, attach_subtrees
from alertrisk.operators.joins import attach, shuffle_join
from alertrisk.session import materialize, get_task_count

# Rows per shard replica: about 75 MB at 144 features. In a compressed shuffle, that roughly matches the shard's size.
VISITS_PER_SHARD = 65_536
# A trunk node also stores its ``tree`` and the ``shard`` that scores the rows ending at that node.
ROUTING_NODE = np.dtype([*NODE_DTYPE.descr, ("tree", "i4"), ("shard", "i4")])

# (root, mask) for each locally available tree. The mask selects the rows whose branch of that tree is also local.
Trees = Iterable[tuple[int, np.ndarray]]
# Maps a batch of rows, a node array and its ``Trees`` to one vector per row, summed over those trees.
LeafMetricFn = Callable[[pa.Table, np.ndarray, Trees], np.ndarray]


@dataclass(frozen=True)
class ShardedTrees:
    """A tree ensemble whose branches are sharded in a DataFrame. Scores match those of the unsharded trees.

    The first ``trees`` nodes of ``trunks`` are the roots. ``branches`` has the columns ``shard``, ``lot``,
    ``leaves`` and ``nodes``. If ``names_leaf`` is set, the output also includes each row's ``leaf`` ID.
    """

    trunks: np.ndarray
    trees: int
    branches: DataFrame
    names_leaf: bool = False
    visitors_per_server: int = VISITS_PER_SHARD

    def transform(self, rows: DataFrame) -> DataFrame:
        routed_df = self._routed(rows)
        partials_df = self._answers(
            routed_df,
            ["features"],
            partial(_score_shard, self.trunks),
            "shares double, leaf bigint",
        )
        # A row has at most one partial score per tree. Summing in sorted order gives identical rows identical scores.
        sum_sql = "aggregate(sort_array(collect_list(shares)), 0D, (total, shares) -> total + shares)"
        scores_df = aggregate(
            partials_df,
            ["visitor"],
            leaf="max(leaf)",
            sar_prob=f"{sum_sql} / {self.trees}",
        )
        scores_df = scores_df if self.names_leaf else scores_df.drop("leaf")
        return shuffle_join(routed_df, scores_df, "visitor").drop("visitor", "shards")

    def summed(
        self, rows: DataFrame, inputs: Sequence[str], measure: LeafMetricFn
    ) -> DataFrame:
        """Add ``totals``: ``measure`` applied to the ``inputs`` columns and summed over all trees.

        A partial result would be as wide as its input row. To avoid shuffling those, each partition holds its rows
        in memory and streams through the shards one at a time.
        """
        rows = materialize(
            rows.selectExpr(
                "struct(*) AS row", "monotonically_increasing_id() AS visitor"
            )
        )
        num_partitions = max(math.ceil(rows.count() / self.visitors_per_server), 1)
        salted_df = rows.selectExpr(
            "row",
            "-1 AS shard",
            f"int(pmod(xxhash64(visitor), {num_partitions})) AS server",
        )
        replicas_df = with_sql_columns(
            self.branches, server=f"explode(sequence(0, {num_partitions - 1}))"
        )
        colocated_df = (
            union_by_name([salted_df, replicas_df])
            .repartitionById(num_partitions, "server")
            .sortWithinPartitions("shard")
        )
        schema = f"{to_schema_ddl(rows.select('row.*'))}, totals array<double>"
        return map_partitions(
            colocated_df,
            partial(_sum_shard_metrics, self.trunks, list(inputs), measure),
            schema,
        )

    def _routed(self, rows: DataFrame) -> DataFrame:
        """Add each row's distinct target ``shards`` and a unique row ID, ``visitor``."""
        routed_df = map_batches(
            rows,
            partial(_route_to_shards, self.trunks, self.trees),
            f"{to_schema_ddl(rows)}, shards array<int>",
        )
        return materialize(
            with_sql_columns(
                routed_df,
                shards="array_distinct(shards)",
                visitor="monotonically_increasing_id()",
            )
        )

    def _answers(
        self,
        routed_df: DataFrame,
        inputs: Sequence[str],
        shard_fn: Callable,
        result_schema: str,
    ) -> DataFrame:
        """Cogroup the ``inputs`` columns with their target shards on a salted key and apply ``shard_fn``.

        Returns ``visitor`` and the ``result_schema`` columns for each (row, shard) pair.
        """
        exploded_df = routed_df.selectExpr(
            "visitor", *inputs, "explode(shards) AS shard"
        )
        replica_counts_df = materialize(
            aggregate(
                exploded_df,
                ["shard"],
                servers=f"ceil(count(*) / {self.visitors_per_server})",
            )
        )
        with_replica_counts = partial(
            attach,
            lookup=replica_counts_df,
            keys=["shard"],
            at_most=int(self.trunks["shard"].max()) + 1,
        )
        num_replicas = replica_counts_df.selectExpr(
            "coalesce(sum(servers), 0)"
        ).first()[0]
        num_partitions = get_task_count(routed_df.sparkSession, num_replicas)
        keys = ["shard", "server"]
        return map_cogroups(
            with_sql_columns(
                with_replica_counts(exploded_df),
                server="pmod(xxhash64(visitor), servers)",
            ).repartition(num_partitions, *keys),
            with_sql_columns(
                with_replica_counts(self.branches),
                server="explode(sequence(0L, servers - 1))",
            ).repartition(num_partitions, *keys),
            keys,
            shard_fn,
            f"visitor bigint, {result_schema}",
        )


def attach_branches(trunks: np.ndarray, branches: pa.Table) -> np.ndarray:
    """Return a single node array with the subtrees in ``branches`` attached to ``trunks``."""
    groups = branches.sort_by("lot").select(["leaves", "nodes"]).to_pylist()
    trunk_nodes = trunks[list(NODE_DTYPE.names)].astype(NODE_DTYPE)
    return attach_subtrees(
        trunk_nodes,
        [
            (group["leaves"], np.frombuffer(group["nodes"], NODE_DTYPE))
            for group in groups
        ],
    )


def _route_to_shards(
    trunks: np.ndarray, trees: int, batch: pa.Table
) -> Iterator[Columns]:
    vectors = to_matrix(batch["features"])
    shards = np.column_stack(
        [trunks["shard"][find_leaves(trunks, root, vectors)] for root in range(trees)]
    )
    yield get_arrow_columns(batch) | {"shards": to_lists(shards)}


def _sum_shard_metrics(
    trunks: np.ndarray,
    inputs: list[str],
    measure: LeafMetricFn,
    batches: Iterator[pa.Table],
) -> Iterator[Columns]:
    """Yield a partition's rows with ``totals`` summed over all shards.

    The partition must be sorted by ``shard``, so that the input rows (shard -1) come first.
    """
    groups = groupby(
        (chunk for batch in batches for chunk in partition_by_column(batch, "shard")),
        itemgetter(0),
    )
    shard_tables = (
        (shard, pa.concat_tables(map(itemgetter(1), chunks)))
        for shard, chunks in groups
    )
    shard, first_table = next(shard_tables, (0, None))
    if shard >= 0:
        return
    rows = pa.Table.from_struct_array(first_table["row"]).combine_chunks()
    totals = 0
    vectors = to_matrix(rows["features"])
    for shard, branches in shard_tables:
        in_shard = trunks["shard"] == shard
        trees = (
            (root, in_shard[find_leaves(trunks, root, vectors)])
            for root in np.unique(trunks["tree"][in_shard]).tolist()
        )
        totals += measure(rows.select(inputs), attach_branches(trunks, branches), trees)
    yield get_arrow_columns(rows) | {"totals": to_lists(totals)}


def _score_shard(
    trunks: np.ndarray, visitors: pa.Table, branches: pa.Table
) -> Iterator[Columns]:
    """Sum the probabilities of the leaves each row reaches in one shard, and yield the sum with one leaf's ID."""
    shard = visitors["shard"][0].as_py()
    vectors = to_matrix(visitors["features"])
    nodes = attach_branches(trunks, branches)
    prob_sums = np.zeros(len(vectors))
    leaves = np.zeros(len(vectors), np.int64)
    for root in np.unique(trunks["tree"][trunks["shard"] == shard]):
        trunk_leaves = find_leaves(trunks, root, vectors)
        in_shard = trunks["shard"][trunk_leaves] == shard
        leaves[in_shard] = find_leaves(nodes, trunk_leaves, vectors)[in_shard]
        prob_sums[in_shard] += nodes["share"][leaves[in_shard]]
    yield {
        "visitor": visitors["visitor"],
        "shares": prob_sums,
        "leaf": shard << 32 | leaves,
    }
