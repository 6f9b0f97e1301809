"""Approximate k-NN search within a table or between two, with measured recall and bounded cost per row and pass.

An exact search scans more cells per row as the number of cells grows. Here, each pass partitions the rows into
small cells using a new random projection, and expands each cell with the current neighbours of its rows.
Comparing all pairs in a cell evaluates neighbours of neighbours, as in NN-Descent (Dong, Charikar and Li, 2011),
while each vector is shuffled once per cell that needs it rather than once per pair.

A join refines one graph over both tables. A query that is not in the corpus is never a neighbour, so it is not
replicated to other cells. To compensate, its own cell also includes the neighbours of its nearest candidates.

After each pass, recall is estimated against the exact neighbours of a bounded sample to decide when to stop.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    map_batches,
    map_groups,
    aggregate_batches,
    to_lists,
    to_matrix,
    with_default_space,
)
from alertrisk.functions.block_search import NEIGHBOUR_PREFIX, BlockKnnSearch
from alertrisk.functions.draws import DEFAULT_SEED, random_key_expr
from alertrisk.functions.expressions import (
    aggregate,
    with_sql_columns,
    top_n_per_group,
    union_by_name,
)
from alertrisk.operators.cells import CellTree, fit_cell_tree, compute_leaf_size
from alertrisk.operators.joins import NARROW_ROW_BYTES, attach
from alertrisk.operators.neighbours import (
    MAX_CELL_ROWS,
    nearest_neighbours,
    cap_duplicate_vectors,
)
from alertrisk.session import run_concurrently, materialize, get_vector_task_count

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "alert_key bigint, neighbour_alert_key bigint, distance double, rank int"
_NUM_PROJECTIONS = 32
_CELLS_PER_REGION = 8
# With fewer edges per row, neighbours of neighbours too rarely yield better candidates.
_MIN_EDGES = 10
# A query that is not in the corpus is also compared with the neighbours of this many of its nearest candidates.
_NUM_GUIDE_NEIGHBOURS = 4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the approximate search.

    Passes continue until the mean recall of ``probes`` sampled rows, minus two standard errors, reaches ``recall``.
    Each cell is assigned at most about ``cell_rows`` rows, plus a bounded number of candidates for each of them.
    """

    recall: float = 0.95
    probes: int = 500
    cell_rows: int = 200
    max_passes: int = 12
    seed: int = DEFAULT_SEED


class GraphPass(NamedTuple):
    """Metrics for one pass: number of ``cells``, vector ``copies`` and ``comparisons`` per row, and probe ``recall``."""

    cells: int
    copies: float
    comparisons: float
    recall: float


class NeighbourGraph(NamedTuple):
    """A k-NN graph. ``edges`` has ``alert_key``, ``neighbour_alert_key``, exact ``distance`` and 1-based ``rank``."""

    edges: DataFrame
    passes: list[GraphPass]


def build_neighbour_graph(
    df: DataFrame, k: int, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Find ``k`` distinct approximate neighbours for each row, or all other rows if there are fewer.

    ``df`` must be materialized and have unique keys. Rows left with too few neighbours and heavily duplicated
    vectors fall back to exact search. All rows do if the target recall is not reached within ``max_passes``,
    so difficult inputs increase runtime rather than reduce quality.
    """
    df = _select_vectors(df)
    nodes = cap_duplicate_vectors(df, ["alert_key"], k + 1)[0]
    return _search(
        with_sql_columns(nodes, asks="true", findable="true"), df, df, k, settings
    )


def approximate_knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> NeighbourGraph:
    """Like ``build_neighbour_graph``, but find neighbours only for ``queries`` and only among ``corpus``.

    Keys must be unique in each table. A key in both identifies the same row, which is not its own neighbour.
    Recall is measured on the queries. Any number of queries may cluster around one corpus row.
    """
    queries, corpus = _select_vectors(queries), _select_vectors(corpus)
    query_nodes, corpus_nodes = (
        cap_duplicate_vectors(df, ["alert_key"], k + 1)[0] for df in (queries, corpus)
    )
    tagged_df = union_by_name(
        [
            with_sql_columns(query_nodes, asks="true", findable="false"),
            with_sql_columns(corpus_nodes, asks="false", findable="true"),
        ]
    )
    nodes = aggregate(
        tagged_df,
        ["space", "alert_key"],
        features="first(features)",
        asks="any(asks)",
        findable="any(findable)",
    )
    return _search(materialize(nodes), queries, corpus, k, settings)


def approximate_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float = 1.0,
    vectors: bool = False,
) -> DataFrame:
    """Find neighbours with at least the given ``recall`` in each space, in the schema of ``nearest_neighbours``.

    A recall of 1 runs an exact search. Lower values use ``approximate_knn_join``, which scales better with corpus size.
    """
    if recall >= 1:
        return nearest_neighbours(queries, corpus, k, vectors=vectors)
    queries, corpus = with_default_space(queries), with_default_space(corpus)
    width_by_space = dict(
        aggregate(queries, ["space"], width="max(size(features))").collect()
    ) or {0: 0}

    def search_space(space: int) -> DataFrame:
        space_dfs = (df.where(f"space = {space}") for df in (queries, corpus))
        return with_sql_columns(
            approximate_knn_join(*space_dfs, k, GraphSettings(recall)).edges,
            space=str(space),
        )

    edges = union_by_name(
        run_concurrently(
            queries.sparkSession,
            [partial(search_space, space) for space in width_by_space],
        )
    )
    query_df, neighbour_df = (
        df if vectors else df.drop("features") for df in (queries, corpus)
    )
    neighbour_df = neighbour_df.toDF(
        *(
            name if name == "space" else NEIGHBOUR_PREFIX + name
            for name in neighbour_df.columns
        )
    )
    row_bytes = NARROW_ROW_BYTES + 8 * vectors * max(width_by_space.values())
    pairs = attach(
        edges, neighbour_df, ["space", "neighbour_alert_key"], row_bytes=row_bytes
    )
    output_cols = (
        *query_df.columns,
        *neighbour_df.drop("space").columns,
        "distance",
        "rank",
    )
    return query_df.join(pairs, ["space", "alert_key"]).select(*output_cols)


def _select_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("0 AS space", "alert_key", "features")


def _search(
    nodes: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: GraphSettings,
) -> NeighbourGraph:
    """Refine the graph over ``nodes``, then run an exact search for queries with fewer than ``k`` neighbours."""
    stats_exprs = (
        "count(*)",
        "max(size(features))",
        "count_if(asks)",
        "count_if(findable)",
    )
    node_count, width, query_count, corpus_count = nodes.selectExpr(
        *stats_exprs
    ).first()
    edges = nodes.sparkSession.createDataFrame([], _EDGE_SCHEMA)
    passes = []
    if query_count and corpus_count > k:
        edges, passes = _GraphRefiner(
            nodes, node_count, corpus_count, width, k, settings
        ).run(edges)

    edges, complete_keys = edges.where(f"rank <= {k}"), edges.where(
        f"rank = {k}"
    ).select("alert_key")
    incomplete_queries = materialize(
        queries.join(complete_keys, "alert_key", "left_anti")
    )
    if query_count < node_count:
        edges = edges.join(queries, "alert_key", "left_semi")
    if not incomplete_queries.isEmpty():
        exact_edges = nearest_neighbours(incomplete_queries, corpus, k).select(
            *edges.columns
        )
        edges = edges.join(complete_keys, "alert_key", "left_semi").union(exact_edges)
    return NeighbourGraph(edges, passes)


class _GraphRefiner:
    """Iteratively refine a k-NN graph over ``count`` nodes.

    ``findable`` is the number of corpus nodes and must exceed ``k``. Duplicate vectors must already be capped.
    """

    def __init__(
        self,
        nodes: DataFrame,
        count: int,
        findable: int,
        width: int,
        k: int,
        settings: GraphSettings,
    ):
        self._sites = nodes
        self._count = count
        self._width = width
        self._k = k
        self._settings = settings
        self._outsiders = (
            nodes.where("NOT findable").select("alert_key")
            if findable < count
            else None
        )
        self._search = BlockKnnSearch(
            max(k, _MIN_EDGES), ("alert_key",), False, ("features",)
        )

    def run(self, empty_edges: DataFrame) -> NeighbourGraph:
        """Return the graph once it reaches the target recall, or a graph with ``empty_edges`` if it never does."""
        edges = empty_edges
        passes = []
        radii = self._probe_radii()
        for pass_index in range(self._settings.max_passes):
            members = self._members(self._homes(pass_index), edges)
            cell_sizes = aggregate(members, ["cell"], size="count(*)")
            cell_count, copy_count, comparison_count = cell_sizes.selectExpr(
                "count(*)", "sum(size)", "sum(size * size)"
            ).first()
            edges = self._improved(edges, members, copy_count)
            recalls = self._hit_shares(edges, radii)
            passes.append(
                GraphPass(
                    cell_count,
                    copy_count / self._count,
                    comparison_count / self._count,
                    float(recalls.mean()),
                )
            )
            log.info("neighbour graph: %s", passes[-1])
            if (
                recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls))
                >= self._settings.recall
            ):
                return NeighbourGraph(edges, passes)
        log.warning(
            "the neighbour graph missed a recall of %s and is searched exactly",
            self._settings.recall,
        )
        return NeighbourGraph(empty_edges, passes)

    def _homes(self, pass_index: int) -> DataFrame:
        """Assign each ``alert_key`` to a ``cell``. A bounded-size tree defines regions, which tasks split into cells."""
        df = self._sites
        width = self._width
        cell_rows = self._settings.cell_rows
        projection = np.random.default_rng([self._settings.seed, pass_index]).normal(
            size=(width, _NUM_PROJECTIONS)
        )

        def project(batch: pa.Table) -> Iterator[Columns]:
            yield get_arrow_columns(batch) | {
                "features": to_lists(
                    (to_matrix(batch["features"]) @ projection).round(9)
                )
            }

        def split_region(region: pa.Table) -> Columns:
            region = region.sort_by("alert_key")
            vectors = to_matrix(region["features"])
            cells = CellTree.over(vectors, cell_rows).home(0, vectors)
            return {
                "alert_key": region["alert_key"],
                "cell": region["cell"].to_numpy() << 32 | cells,
            }

        # Sparse features split best along their original axes, so the first pass skips the projection.
        if pass_index:
            df = materialize(map_batches(df, project, df.schema.toDDL()))
            width = _NUM_PROJECTIONS
        region_rows = min(
            compute_leaf_size(self._count, _CELLS_PER_REGION * cell_rows), MAX_CELL_ROWS
        )
        regions = fit_cell_tree(df, {0: self._count}, region_rows).assign(df)
        regions = regions.repartition(
            get_vector_task_count(df.sparkSession, self._count * width), "cell"
        )
        return materialize(
            map_groups(regions, "cell", split_region, "alert_key bigint, cell bigint")
        )

    def _members(self, assignments: DataFrame, edges: DataFrame) -> DataFrame:
        """Return ``alert_key`` and ``cell`` for each cell's assigned rows and their candidate neighbours."""
        cell_edges = edges.join(assignments, "alert_key")
        members = assignments.union(cell_edges.select("neighbour_alert_key", "cell"))
        if self._outsiders is not None:
            first_hop = cell_edges.where(f"rank <= {_NUM_GUIDE_NEIGHBOURS}").join(
                self._outsiders, "alert_key", "left_semi"
            )
            first_hop = first_hop.selectExpr(
                "neighbour_alert_key AS guide", "cell"
            ).distinct()
            second_hop = edges.selectExpr("alert_key AS guide", "neighbour_alert_key")
            second_hop = attach(
                first_hop, second_hop, ["guide"], at_most=self._count * self._search.k
            )
            members = members.union(second_hop.select("neighbour_alert_key", "cell"))
        return materialize(members.distinct())

    def _improved(
        self, edges: DataFrame, members: DataFrame, copy_count: int
    ) -> DataFrame:
        """Merge the current edges with those found within each cell, keeping the nearest for each row.

        Tasks prune candidates that cannot improve on the current edges.
        """
        search, edge_cols = self._search, edges.columns

        def search_cell(cell: pa.Table) -> Columns:
            cell = cell.sort_by("alert_key")
            cell_vectors = cell.select(["alert_key", "features"])
            if not len(candidates := cell_vectors.filter(cell["findable"])):
                return dict.fromkeys(edge_cols, [])
            return search.run(
                cell_vectors,
                candidates,
                search.reach(cell["distance"].fill_null(np.inf).to_numpy()),
            )[0]

        kth_distances = edges.where(f"rank = {search.k}").select(
            "alert_key", "distance"
        )
        vectors = self._sites.join(kth_distances, "alert_key", "left")
        row_bytes = NARROW_ROW_BYTES + 8 * self._width
        members = attach(
            members, vectors, ["alert_key"], row_bytes=row_bytes, at_most=self._count
        )
        members = members.repartition(
            get_vector_task_count(edges.sparkSession, copy_count * self._width), "cell"
        )
        candidate_edges = edges.union(
            map_groups(members, "cell", search_cell, _EDGE_SCHEMA)
        )
        unique_edges = aggregate(
            candidate_edges,
            ["alert_key", "neighbour_alert_key"],
            distance="min(distance)",
        )
        return materialize(
            top_n_per_group(
                unique_edges,
                ["alert_key"],
                ["distance", "neighbour_alert_key"],
                search.k,
            )
        )

    def _probe_radii(self) -> dict[int, float]:
        """Sample probe queries and return the distance to each one's exact k-th neighbour, in one corpus scan."""
        search = replace(self._search, k=self._k)
        random_key = F.expr(random_key_expr(self._settings.seed, "probes", "alert_key"))
        query_nodes, corpus_nodes = (
            self._sites.where(flag_col).select("alert_key", "features")
            for flag_col in ("asks", "findable")
        )
        probes = (
            query_nodes.orderBy(random_key)
            .limit(self._settings.probes)
            .toArrow()
            .sort_by("alert_key")
        )
        probe_keys = probes["alert_key"].to_numpy()

        def compute_batch_distances(
            batch: pa.Table,
        ) -> Iterator[tuple[int, np.ndarray]]:
            pairs, _ = search.run(probes, batch)
            distances = np.full((len(probe_keys), search.k), np.inf)
            distances[
                np.searchsorted(probe_keys, pairs["alert_key"]), pairs["rank"] - 1
            ] = pairs["distance"]
            yield 0, distances

        distances = aggregate_batches(
            corpus_nodes,
            compute_batch_distances,
            lambda a, b: np.sort(np.hstack([a, b]))[:, : search.k],
        )[0]
        return dict(zip(probe_keys.tolist(), distances[:, -1]))

    def _hit_shares(self, edges: DataFrame, radii: dict[int, float]) -> np.ndarray:
        """Return recall@k for each probe, counting edges within its exact k-th neighbour distance as hits."""
        hits = dict.fromkeys(radii, 0)
        for edge in edges.where(
            f"rank <= {self._k} AND alert_key IN ({', '.join(map(str, radii))})"
        ).collect():
            hits[edge.alert_key] += edge.distance <= radii[edge.alert_key]
        return np.array(list(hits.values())) / self._k
