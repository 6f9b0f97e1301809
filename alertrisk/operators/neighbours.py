"""Exact k-nearest-neighbour joins that use a spatial index to prune candidate cells.

Each query first searches its home cell, where the k-th smallest distance is an upper bound on the true one. It
then probes only the cells whose bounding boxes lie within that radius, and the per-cell results are merged
into the top k.

Each probe shuffles the query vector, so a large corpus is stored in large cells. The task that holds a cell splits it
into parts and prunes those by the same rule. A large cell's bounding box is mostly empty, so a query is sent to the
cell only if its radius also intersects one of several smaller boxes that cover the cell's rows.
Queries that are corpus rows are already co-located with their home cell and are searched there without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    from_block,
    map_batches,
    map_cogroups,
    map_groups,
    fill_missing_columns,
    partition_by_column,
    serialize_block,
    to_lists,
    to_matrix,
    with_default_space,
)
from alertrisk.functions.block_search import NEIGHBOUR_PREFIX, BlockKnnSearch
from alertrisk.functions.expressions import (
    aggregate,
    with_sql_columns,
    top_n_per_group,
    union_by_name,
)
from alertrisk.operators.cells import (
    BoundingBoxes,
    CellTree,
    fit_cell_tree,
    compute_leaf_size,
)
from alertrisk.operators.joins import attach
from alertrisk.session import (
    computed_once,
    materialize,
    get_task_count,
    get_vector_task_count,
)

# Number of rows compared with a query at a time, and the maximum stored and shuffled as one cell.
CELL_ROWS = 1500
MAX_CELL_ROWS = 48_000
QUERIES_PER_SHARD = 16_000
# Probes outnumber queries, so they run in waves that each shuffle about 1 GB of vectors.
NUMBERS_PER_WAVE = 128_000_000
# Target size of a stored cell, reduced if needed so that every core gets a few cells.
STORED_CELL_ROWS = 32_000
_CELLS_PER_CORE = 2
# Up to this many duplicates of a vector are cheaper to search than to deduplicate.
MAX_DUPLICATE_VECTORS = 64
# A cell is compressed once but shuffled by every search. Lower levels miss most values repeated across its rows.
_COMPRESSION_LEVEL = 6
# Total budget of part bounding boxes across all cells. Every task receives them: 19 MB at 144 features.
MAX_PART_BOXES = 8192

_BOX_SCHEMA = "space int, leaf bigint, low array<double>, high array<double>"
_PARTS_SCHEMA = "parts array<struct<low: array<double>, high: array<double>>>"


class NeighbourIndex:
    """An index over a corpus of ``features`` vectors that supports searches for up to ``max_k`` neighbours.

    ``keys`` identify a row within its space and break distance ties in ascending order. The corpus and the
    queries are read several times, so materialize them if they are expensive to compute. A query is compared with
    about ``cell_rows`` rows at a time, and is shuffled once per stored cell of up to about ``stored_rows`` rows.
    """

    def __init__(
        self,
        corpus_df: DataFrame,
        max_k: int,
        keys: Sequence[str] = ("alert_key",),
        cell_rows: int = CELL_ROWS,
        stored_rows: int = STORED_CELL_ROWS,
    ):
        self.keys, self._max_k = tuple(keys), max_k
        self._members = with_default_space(corpus_df)
        self._rows, row_counts, dimensions, self._spare = cap_duplicate_vectors(
            self._members, keys, max_k + 1
        )
        sort_keys = [(key, "ascending") for key in keys]
        num_elements = sum(
            row_counts[space] * dimensions[space] for space in row_counts
        )
        balanced_cell_rows = sum(row_counts.values()) // (
            _CELLS_PER_CORE * get_task_count(corpus_df.sparkSession)
        )
        stored_rows = max(cell_rows, min(stored_rows, balanced_cell_rows))
        self._corpus = _PartitionedCorpus(
            self._rows, sort_keys, row_counts, num_elements, cell_rows, stored_rows
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        *,
        slack: float = 0.0,
        squared: bool = False,
        vectors: bool = False,
    ) -> DataFrame:
        """Find each query's ``k`` nearest corpus rows in the same space, excluding the query itself.

        Returns the query's columns, the neighbour's columns prefixed with ``neighbour_``, the Euclidean
        ``distance`` (or its square) rounded to 9 decimals, and a 1-based ``rank``. ``features`` are
        omitted unless ``vectors`` is set. A positive ``slack`` makes the search approximate: it
        skips cells that could reduce the k-th distance by no more than a factor of ``1 + slack``. An
        infinite ``slack`` searches only the query's home cell.
        """
        return self._corpus.search(
            with_default_space(queries_df), *self._prepare(k, squared, vectors), slack
        )

    def search_members(
        self, k: int, filters: Mapping[str, int] | None = None, *, vectors: bool = False
    ) -> DataFrame:
        """Run an exact ``search`` for the corpus's own rows, optionally only those matching the column ``filters``."""
        filters = dict(filters or {})
        predicate = " AND ".join(
            ["true", *(f"`{name}` = {value}" for name, value in filters.items())]
        )
        unindexed_df = (
            self._members.limit(0)
            if self._spare is None
            else materialize(self._spare.where(predicate))
        )
        return self._corpus.search(
            unindexed_df, *self._prepare(k, False, vectors), 0.0, filters
        )

    def _prepare(
        self, k: int, squared: bool, vectors: bool
    ) -> tuple[BlockKnnSearch, str]:
        """Validate ``k`` and return the per-task search and the DDL schema of the columns it adds."""
        if not 1 <= k <= self._max_k:
            raise ValueError(f"this index finds 1 to {self._max_k} neighbours, not {k}")
        search = BlockKnnSearch(k, self.keys, squared, () if vectors else ("features",))
        return (
            search,
            f"{to_schema_ddl(self._rows.drop('space', *search.dropped), NEIGHBOUR_PREFIX)}, distance double, rank int",
        )


def nearest_neighbours(
    queries_df: DataFrame, corpus_df: DataFrame, k: int, **options
) -> DataFrame:
    """Index ``corpus_df`` and run one ``NeighbourIndex.search``. With slack, probes are few, so cells are kept small."""
    stored_rows = CELL_ROWS if options.get("slack") else STORED_CELL_ROWS
    return NeighbourIndex(corpus_df, k, stored_rows=stored_rows).search(
        queries_df, k, **options
    )


def cap_duplicate_vectors(
    rows: DataFrame, keys: Sequence[str], keep: int
) -> tuple[DataFrame, dict[int, int], dict[int, int], DataFrame | None]:
    """Return the rows to index, their count and vector dimension per space, and any excess duplicates.

    Ties go to the smaller key, so only the first ``keep`` rows with the same vector can ever be neighbours.
    """
    hashed_df = with_sql_columns(
        rows, digest="xxhash64(features)", second_digest="xxhash64('again', features)"
    )
    hash_keys = ["space", "digest", "second_digest"]
    counts_df = materialize(
        aggregate(hashed_df, hash_keys, copies="count(*)", width="max(size(features))")
    )
    is_hot = f"copies > {max(keep, MAX_DUPLICATE_VECTORS)}"
    space_stats = aggregate(
        counts_df,
        ["space"],
        size=f"sum(if({is_hot}, {keep}, copies))",
        width="max(width)",
        crowded=f"any({is_hot})",
    ).collect()
    excess_df = None
    if any(s.crowded for s in space_stats):
        hot_keys_df = materialize(counts_df.where(is_hot).select(*hash_keys))
        duplicates_df = attach(hashed_df, hot_keys_df, hash_keys, "left_semi")
        retained_df = materialize(top_n_per_group(duplicates_df, hash_keys, keys, keep))
        key_expr = f"struct({', '.join(keys)})"
        cutoffs_df = retained_df.where(f"rank = {keep}").selectExpr(
            *hash_keys, f"{key_expr} AS last_kept"
        )
        excess_df = (
            attach(duplicates_df, cutoffs_df, hash_keys)
            .where(f"{key_expr} > last_kept")
            .select(*rows.columns)
        )
        rows = union_by_name(
            [attach(hashed_df, hot_keys_df, hash_keys, "left_anti"), retained_df]
        ).select(*rows.columns)
    return (
        rows,
        {s.space: s.size for s in space_stats},
        {s.space: s.width for s in space_stats},
        excess_df,
    )


class _PartitionedCorpus:
    """A corpus of any size, stored as one compressed block per cell. Every search shuffles these blocks.

    Cells exceed ``stored_rows`` if the tree would otherwise be too large. Tasks split them into parts of ``cell_rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        sort_keys: list,
        row_counts: Mapping[int, int],
        numbers: int,
        cell_rows: int,
        stored_rows: int,
    ):
        stored_rows = min(
            compute_leaf_size(sum(row_counts.values()), stored_rows), MAX_CELL_ROWS
        )
        self._cell_rows = cell_rows
        self._shard_size = max(QUERIES_PER_SHARD, 2 * stored_rows)
        self._tree = tree = fit_cell_tree(rows, row_counts, stored_rows)
        self._numbers = numbers
        self._parts = num_parts = max(
            min(stored_rows // cell_rows, MAX_PART_BOXES // max(len(tree), 1)), 1
        )

        def serialize_cell(cell: pa.Table) -> Columns:
            vectors = to_matrix(cell["features"])
            cell_id = cell["cell"][:1]
            _, lows, highs = BoundingBoxes.of_parts(vectors, num_parts)
            return {
                "space": cell["space"][:1],
                "cell": cell_id,
                "leaf": tree.leaf_of(cell_id.to_numpy()),
                "low": to_lists(lows.min(axis=0, keepdims=True)),
                "high": to_lists(highs.max(axis=0, keepdims=True)),
                "parts": [
                    [{"low": low, "high": high} for low, high in zip(lows, highs)]
                ],
                "block": [
                    serialize_block(
                        cell.drop_columns("cell").sort_by(sort_keys),
                        pa.Codec("zstd", _COMPRESSION_LEVEL),
                    )
                ],
            }

        assigned_df = tree.assign(rows).repartition(
            get_vector_task_count(rows.sparkSession, numbers), "cell"
        )
        self._cells = materialize(
            map_groups(
                assigned_df,
                "cell",
                serialize_cell,
                f"cell bigint, block binary, {_BOX_SCHEMA}, {_PARTS_SCHEMA}",
            )
        )

    @computed_once
    def _boxes(self) -> dict[int, BoundingBoxes]:
        """Collect the bounding box of each non-empty leaf, by space. The tree's size limit bounds their number."""

        def merge_boxes(cells: pa.Table) -> Columns:
            low = to_matrix(cells["low"]).min(axis=0)
            high = to_matrix(cells["high"]).max(axis=0)
            return get_arrow_columns(cells.slice(0, 1)) | {"low": [low], "high": [high]}

        boxes_df = self._cells.drop("cell", "block", "parts")
        if len(self._tree) > np.count_nonzero(self._tree.nodes["left"] < 0):
            boxes_df = map_groups(boxes_df, "leaf", merge_boxes, _BOX_SCHEMA)
        return _collect_boxes_by_space(boxes_df)

    @computed_once
    def _part_boxes(self) -> dict[int, BoundingBoxes]:
        """Collect the part bounding boxes by space, keyed by cell ID. Empty if cells have only one part."""
        parts_df = self._cells.selectExpr("space", "cell AS leaf", "inline(parts)")
        return _collect_boxes_by_space(parts_df) if self._parts > 1 else {}

    def search(
        self,
        queries_df: DataFrame,
        search: BlockKnnSearch,
        match_schema: str,
        slack: float,
        filters: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Find neighbours for ``queries_df`` and, if ``filters`` is given, also for the stored rows that match it."""
        tree = self._tree
        cell_rows = self._cell_rows
        result_schema = (
            f"{to_schema_ddl(queries_df.drop(*search.dropped))}, {match_schema}"
        )

        def probe_cell(queries: pa.Table, cell: pa.Table) -> list[Columns]:
            return _search_cell(search, queries, cell, cell_rows)[0]

        def map_home_cells(
            probe_fn: Callable[..., list[Columns]], schema: str
        ) -> DataFrame:
            result_dfs = (
                [] if filters is None else [self._stay(filters, probe_fn, schema)]
            )
            if filters is None or not queries_df.isEmpty():
                result_dfs.append(
                    self._meet(
                        with_sql_columns(
                            tree.assign(queries_df), reach="double('inf')"
                        ),
                        probe_fn,
                        schema,
                    )
                )
            return union_by_name(result_dfs)

        if slack == math.inf or len(tree) == len(tree.roots):
            return map_home_cells(probe_cell, result_schema)
        boxes = self._boxes()
        part_boxes = self._part_boxes()

        def probe_home_cell(queries: pa.Table, cell: pa.Table) -> list[Columns]:
            """Return the home-cell matches, plus one row per unfinished query listing the cells left to probe."""
            matches, reach = _search_cell(search, queries, cell, cell_rows)
            space = queries["space"][0].as_py()
            vectors = to_matrix(queries["features"])
            radius = reach / (1 + slack)
            query_idx, cell_ids = tree.nearby(space, vectors, radius)
            in_range = boxes[space].reached(
                vectors, radius, query_idx, tree.leaf_of(cell_ids)
            )
            if part_boxes:
                in_range[in_range] = part_boxes[space].reached(
                    vectors, radius, query_idx[in_range], cell_ids[in_range]
                )
            pending_idx, query_idx = np.unique(query_idx[in_range], return_inverse=True)
            pending_cells = _group_values_by_row(
                query_idx, cell_ids[in_range], len(pending_idx)
            )
            return [
                *matches,
                get_arrow_columns(queries.take(pending_idx))
                | {"reach": reach[pending_idx], "onward": pending_cells},
            ]

        home_schema = f"{to_schema_ddl(queries_df)}, {match_schema}, reach double, onward array<bigint>"
        home_df = materialize(map_home_cells(probe_home_cell, home_schema))
        num_elements = (
            home_df.where("rank IS NULL")
            .selectExpr("sum(bigint(size(onward)) * size(features))")
            .first()[0]
        )
        num_waves = min(math.ceil((num_elements or 1) / NUMBERS_PER_WAVE), len(tree))
        probes_df = home_df.selectExpr(
            *queries_df.columns, "reach", "explode(onward) AS cell"
        )

        matches_df = home_df.where("rank IS NOT NULL")
        order_by = ["distance", *(NEIGHBOUR_PREFIX + k for k in search.keys)]
        for wave in range(num_waves):
            wave_df = self._meet(
                probes_df.where(f"cell % {num_waves} = {wave}"),
                probe_cell,
                result_schema,
            )
            matches_df = matches_df.select(*wave_df.columns).union(
                wave_df if num_waves == 1 else materialize(wave_df)
            )
        return top_n_per_group(matches_df, ["space", *search.keys], order_by, search.k)

    def _stay(
        self,
        filters: Mapping[str, int],
        probe_fn: Callable[..., list[Columns]],
        schema: str,
    ) -> DataFrame:
        """Probe each cell with its own rows that match ``filters``, without a shuffle."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def probe_in_place(cells: pa.Table) -> Iterator[Columns]:
            for position, block in enumerate(cells["block"]):
                rows = from_block(block)
                for name, value in filters.items():
                    rows = rows.filter(rows[name].to_numpy() == value)
                if len(rows):
                    queries = rows.append_column("reach", [np.full(len(rows), np.inf)])
                    yield from (
                        fill_missing_columns(matches, arrow_schema)
                        for matches in probe_fn(queries, cells.slice(position, 1))
                    )

        return map_batches(self._cells.select("block"), probe_in_place, schema)

    def _meet(
        self, probes_df: DataFrame, probe_fn: Callable[..., list[Columns]], schema: str
    ) -> DataFrame:
        """Cogroup each cell with its queries. To limit skew, a hot cell is replicated across salted query shards."""
        shard_count_expr = f"ceil(count(*) / {self._shard_size})"
        load_df = materialize(
            aggregate(
                probes_df,
                ["cell"],
                shards=shard_count_expr,
                numbers="sum(size(features))",
            )
        )
        num_elements = load_df.selectExpr("coalesce(sum(numbers), 0)").first()[0]
        shard_counts_df = load_df.drop("numbers")
        num_partitions = get_vector_task_count(
            probes_df.sparkSession, num_elements + self._numbers
        )
        input_dfs = probes_df, self._cells.select("cell", "block")
        queries_df, cells_df = (
            attach(df, shard_counts_df, ["cell"], at_most=len(self._tree))
            for df in input_dfs
        )
        queries_df = with_sql_columns(
            queries_df, shard="pmod(hash(struct(* EXCEPT (features))), shards)"
        )
        cells_df = with_sql_columns(cells_df, shard="explode(sequence(0L, shards - 1))")
        keys = ["cell", "shard"]
        return map_cogroups(
            *(df.repartition(num_partitions, *keys) for df in (queries_df, cells_df)),
            keys,
            probe_fn,
            schema,
        )


def _collect_boxes_by_space(boxes_df: DataFrame) -> dict[int, BoundingBoxes]:
    return {
        space: BoundingBoxes(
            group["leaf"].to_numpy(), to_matrix(group["low"]), to_matrix(group["high"])
        )
        for space, group in partition_by_column(boxes_df.toArrow().sort_by("leaf"))
    }


def _search_cell(
    search: BlockKnnSearch, queries: pa.Table, cell: pa.Table, part_rows: int
) -> tuple[list[Columns], np.ndarray]:
    """Return the queries' matches in one cell and their search radii (``reach``), tightened by those matches.

    A cell is searched like the whole corpus: the home part first, then the parts within the radius. Only the top k
    matches across all parts are returned.
    """
    matches = [[np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]]
    reach = queries["reach"].to_numpy().copy()
    if not len(cell):
        return [], reach
    candidates = from_block(cell["block"][0])
    query_vectors = to_matrix(queries["features"])
    candidate_vectors = to_matrix(candidates["features"])
    part_tree = CellTree.over(candidate_vectors, part_rows)
    candidate_parts = part_tree.home(0, candidate_vectors)
    positional_search = replace(search, dropped=(*search.keys, "features"))
    indexed_queries, indexed_candidates = (
        table.select(positional_search.dropped)
        .append_column("position", [np.arange(len(table))])
        .combine_chunks()
        for table in (queries, candidates)
    )

    def probe_parts(rows: np.ndarray, target_parts: np.ndarray) -> None:
        for part in np.intersect1d(target_parts, candidate_parts):
            batch_idx = rows[target_parts == part]
            pairs, kth_distance = positional_search.run(
                indexed_queries.take(batch_idx),
                indexed_candidates.filter(candidate_parts == part),
                reach[batch_idx],
            )
            reach[batch_idx] = np.minimum(reach[batch_idx], search.reach(kth_distance))
            matches.append(
                [
                    np.asarray(pairs[name])
                    for name in ("position", f"{NEIGHBOUR_PREFIX}position", "distance")
                ]
            )

    probe_parts(np.arange(len(query_vectors)), part_tree.home(0, query_vectors))
    query_idx, part_ids = part_tree.nearby(0, query_vectors, reach)
    in_range = BoundingBoxes.around(
        candidate_vectors, part_tree.leaf_of(candidate_parts)
    ).reached(query_vectors, reach, query_idx, part_tree.leaf_of(part_ids))
    probe_parts(query_idx[in_range], part_ids[in_range])
    top_matches, kth_distance = search.best(
        queries, candidates, *map(np.concatenate, zip(*matches))
    )
    return [top_matches], np.minimum(reach, search.reach(kth_distance))


def _group_values_by_row(
    row: np.ndarray, values: np.ndarray, rows: int
) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values[np.argsort(row, kind="stable")])
