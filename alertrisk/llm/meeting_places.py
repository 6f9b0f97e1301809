"""Split skewed buckets of the Jaccard join, where many documents overlap but few reach the similarity threshold.

Pages generated from one template share most of their sketch blocks, so block keys cannot separate them. Individual
bits can, when ranked by frequency within the skewed group: template bits rank last, so two pages share a bucket only
if they have some non-template content in common. Buckets that are still skewed are ranked and split again.

A member is a ``node``, with its ``band``, ``size`` and component ``root``, assigned to a bucket (``place``). Members
with ``seeks`` set are probes and are compared with every other member of the bucket. Similar nodes with different
roots always share at least one bucket in which one of them is a probe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate, with_sql_columns
from alertrisk.llm.blocks import make_block_udf
from alertrisk.llm.parity_sketches import SimilaritySettings
from alertrisk.llm.ragged import RaggedArray
from alertrisk.llm.shuffles import skew_aware_join, checkpoint_and_cleanup
from alertrisk.llm.tiles import compute_tile_grids

# Splitting costs about as much as replicating each text this many times, so it is only tried above this factor.
MAX_REPLICATION = 8
# Weight of a node in a tile: its shingle count plus a fixed per-node overhead.
_WEIGHT_EXPR = "size + 64"
_NODE_COLUMNS = ["scope", "node", "band", "size", "root"]


def with_tile_weights(members: DataFrame) -> DataFrame:
    """Add the weight columns used to assign members to tiles."""
    return with_sql_columns(
        members, down=f"if(seeks, {_WEIGHT_EXPR}, 0)", across=_WEIGHT_EXPR
    )


def select_rarest_keys(entries: DataFrame, entry_columns: Sequence[str]) -> DataFrame:
    """Return the shared keys among each entry's ``spare`` rarest ``keys``, with their rank as ``position``.

    All entries use the same key ordering. An entry's ``typicality`` is the mean frequency of its keys.
    """
    keys = entries.select(*entry_columns, "spare", F.explode("keys").alias("key"))
    keys_with_counts = skew_aware_join(
        keys, aggregate(keys, ["key"], uses="count(*)"), ["key"]
    )
    agg_exprs = {
        "rarest": "sort_array(collect_list(struct(uses, key)))",
        "typicality": "avg(uses)",
    }
    ranked = aggregate(keys_with_counts, [*entry_columns, "spare"], **agg_exprs)
    rarest_keys = ranked.selectExpr(
        *entry_columns,
        "typicality",
        "posexplode(slice(rarest, 1, spare)) AS (position, each)",
    )
    return checkpoint_and_cleanup(
        rarest_keys.where("each.uses > 1").select(
            *entry_columns, "typicality", "position", "each.key"
        )
    )


def split_skewed_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings, tile_size: int
) -> Iterator[DataFrame]:
    """Yield, for each level of splitting, the members of the buckets to tile without further splitting.

    A ``scope`` is the unit of splitting: a band at the first level and a bucket after that. A split is accepted
    if it at least halves the text replicated to tiles. This affects the execution plan but never the result.
    """
    members = with_sql_columns(members, scope="bigint(band)")
    while True:
        scope_weights = aggregate(
            members.select(_NODE_COLUMNS).distinct(),
            ["scope"],
            own=f"sum({_WEIGHT_EXPR})",
        )
        skewed_scopes = checkpoint_and_cleanup(
            _compute_replication_cost(members, tile_size)
            .join(scope_weights, "scope")
            .where(f"copied > {MAX_REPLICATION} * own")
        )
        if not skewed_scopes.count():
            yield members
            return
        skewed_nodes = (
            skew_aware_join(members, skewed_scopes.select("scope"), ["scope"])
            .select(_NODE_COLUMNS)
            .distinct()
        )
        split_members = checkpoint_and_cleanup(
            _by_rare_bits(skewed_nodes.join(texts, ["node", "band"]), similarity)
        )
        scopes_to_split = skewed_scopes.join(
            _compute_replication_cost(split_members, tile_size).toDF("scope", "after"),
            "scope",
            "left",
        )
        scopes_to_split = checkpoint_and_cleanup(
            scopes_to_split.where("2 * nvl(after, 0) <= copied").select("scope")
        )
        yield skew_aware_join(members, scopes_to_split, ["scope"], "anti")
        members = checkpoint_and_cleanup(
            with_sql_columns(
                skew_aware_join(split_members, scopes_to_split, ["scope"]),
                scope="place",
            )
        )


def _compute_replication_cost(members: DataFrame, tile_size: int) -> DataFrame:
    return aggregate(
        compute_tile_grids(with_tile_weights(members), tile_size, ["scope"]),
        ["scope"],
        copied="sum(copied)",
    )


def _by_rare_bits(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign nodes with a ``text`` column to new buckets by the rarest bits of their wide sketches within each scope.

    This is prefix filtering: the rarest bit that two similar sets share lies in a short prefix of both. The smaller
    set needs proportionally more overlap, so there it lies in an even shorter prefix (``early``). The probes are either
    the members with an early bit or those outside the bucket's main component, whichever have less total weight.
    """

    def compute_set_bits(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.hashed_sets(texts)
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_lists()

    scaled_max_missing_expr = f"size * {100 - similarity.percent}"
    nodes = checkpoint_and_cleanup(
        nodes.select(
            *_NODE_COLUMNS,
            make_block_udf(compute_set_bits, "array<bigint>")(F.col("text")).alias(
                "keys"
            ),
        )
    )
    nodes = with_sql_columns(
        nodes,
        keys="transform(keys, each -> xxhash64(scope, each))",
        spare=f"{scaled_max_missing_expr} DIV 100 + 1",
    )
    rare_bits = with_sql_columns(
        select_rarest_keys(nodes, _NODE_COLUMNS),
        early=f"position <= {scaled_max_missing_expr} DIV {100 + similarity.percent}",
    )

    # Derive each bit's bucket from the roots of two of its nodes, sampled by hash. Bits with mostly the same nodes
    # then share a bucket, which avoids replicating a text once per bit.
    sampled_root_exprs = {
        name: f"min(struct(xxhash64('{name}', scope, node), root)).root"
        for name in ("centre", "second")
    }
    buckets = aggregate(
        rare_bits,
        ["key"],
        **sampled_root_exprs,
        useful="any(early) AND min(root) != max(root)",
    ).where("useful")
    assignments = with_sql_columns(
        skew_aware_join(rare_bits, buckets, ["key"]),
        place="xxhash64(scope, centre, second)",
        strays="root != centre",
    )
    assignments = aggregate(
        assignments, [*_NODE_COLUMNS, "place", "strays"], early="any(early)"
    )
    probe_strategies = aggregate(
        assignments,
        ["place"],
        by_bit=f"sum((int(early) - int(strays)) * ({_WEIGHT_EXPR})) < 0",
    )
    return skew_aware_join(assignments, probe_strategies, ["place"]).selectExpr(
        *_NODE_COLUMNS, "place", "if(by_bit, early, strays) AS seeks"
    )
