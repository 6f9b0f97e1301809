"""Group near-duplicate documents with an exact Jaccard similarity join over parity sketches of their shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. Sketch blocks are self-joined within each size band. A node is pruned if it has more unshared blocks than a
   match allows, which eliminates nearly all documents without shuffling any pairs.
3. Prefix filtering: each remaining node keeps only as many of its rarest blocks as the pigeonhole principle
   requires. The node with the highest typicality for a block becomes that block's pivot.
4. Each node is compared with its best pivot, which links most of a large cluster in linear time.
5. Where nodes that share a pivot are still in different components, those outside the pivot's component are
   compared with all other nodes in the bucket, in tiles of bounded size, so no edge between components is
   missed. If that would replicate the texts too many times, as with pages generated from one template,
   ``split_skewed_buckets`` splits the bucket first.

Each comparison filters on the Hamming distance between folded sketches, then verifies the exact shingles.
Tasks emit only edges that merge two components, so a cluster of duplicates is never expanded into all pairs.

Use ``find_similar_pairs`` to get the pairs themselves. It replaces steps 4 and 5 with a tiled comparison of all
nodes that share a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, get_arrow_columns
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.llm.blocks import map_blocks, map_sorted_groups
from alertrisk.llm.components import connected_components
from alertrisk.llm.documents import (
    KEY_COLUMNS,
    NULL_ID,
    key_columns,
    select_keyed_rows,
    select_keyed_texts,
    total,
    whole_text,
)
from alertrisk.llm.meeting_places import (
    select_rarest_keys,
    split_skewed_buckets,
    with_tile_weights,
)
from alertrisk.llm.parity_sketches import SimilaritySettings, compute_folded_sketches
from alertrisk.llm.ragged import RaggedArray, find_runs
from alertrisk.llm.shared_keys import Signatures, is_shared_key, find_shared_keys
from alertrisk.llm.shuffles import (
    skew_aware_join,
    with_deterministic_order,
    checkpoint_and_cleanup,
)
from alertrisk.llm.tiles import replicate_to_tiles

# Shingle budget for each side of a tile, including a small per-document overhead.
TILE_SHINGLES = 250_000
# Smaller budget when all pairs are emitted, so a tile of short texts yields at most about 200,000 pairs.
PAIR_TILE_SHINGLES = 30_000

_NODE_TYPE = "struct<id: bigint, tag: bigint>"
_DIGEST_COLUMNS = ["owner", "check"]
_EDGE_SCHEMA = f"a {_NODE_TYPE}, b {_NODE_TYPE}"
_PROFILE_SCHEMA = """doc_id bigint, id bigint, tag bigint, n_shingles bigint, owner bigint, check bigint, n_keys bigint,
    needed bigint"""
_CANDIDATE_SCHEMA = f"node {_NODE_TYPE}, band int, size bigint, spare bigint, keys array<bigint>, text binary"
# The index of each probe row in a tile, with the indices of the rows that pass its sketch filter.
_SimilarMatches = Iterator[tuple[int, np.ndarray]]


class SimilarPairs(NamedTuple):
    """Equivalence classes of documents with identical shingle sets, and the pairs of similar classes."""

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

    Texts are tokenised on ASCII whitespace (space, and tab to carriage return), and ASCII letters are
    lowercased. Groups are the connected components of the similarity graph, so membership is transitive. A text
    without words, including a null text, has no shingles and matches nothing. Duplicate rows are treated like
    any other duplicates. Rows with a null id are matched as usual; ``component_id`` is null only if every id in
    the component is null. Texts are never truncated and other columns are ignored. An empty input returns an
    empty DataFrame.
    """
    return _assign_components(docs, similarity, tile_shingles).selectExpr(
        "doc_id",
        "n_shingles",
        f"if(root.id = {NULL_ID}, doc_id, root.id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``find_near_duplicate_groups``.

    Rows with the same id and text are deduplicated even if they have no words. All input columns are
    preserved, regardless of their names.
    """
    docs = with_deterministic_order(docs)
    roots = (
        _assign_components(docs, similarity, tile_shingles)
        .where("root = struct(id, tag)")
        .select(KEY_COLUMNS)
        .distinct()
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(checkpoint_and_cleanup(roots), KEY_COLUMNS, "semi")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = PAIR_TILE_SHINGLES,
) -> SimilarPairs:
    """Return all edges of the ``find_near_duplicate_groups`` graph, without expanding exact duplicates into pairs.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id`` (the smallest id with the
    same shingle set) and ``n_links`` (the number of other similar rows, including exact duplicates). ``pairs``
    has one row per pair of similar classes: ``class_a`` (the smaller id), ``class_b``, ``n_common`` and
    ``n_union``. A cluster of distinct but mutually similar texts produces a quadratic number of pairs; its
    tiles are distributed across tasks.

    A text without words, including a null text, forms a singleton class with no pairs. A class id is null if
    all of its rows have null ids. Different texts with the same id may produce two classes with that id.
    """
    kernels = _JaccardKernels(similarity)
    profiles, nodes, candidates = _find_candidates(docs, kernels)
    probes = with_sql_columns(
        _assign_pivots(candidates), centre="pivot", root="node", seeks="true"
    )
    tiles = _build_tiles(probes, candidates, similarity, tile_shingles)
    schema = f"{_EDGE_SCHEMA}, n_common long, n_union long"
    pairs = checkpoint_and_cleanup(
        map_sorted_groups(tiles, ["tile", "node"], kernels.pairs, schema).distinct()
    )

    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (node, partner)")
    directed_edges = skew_aware_join(
        directed_edges, nodes.selectExpr("node AS partner", "copies"), ["partner"]
    )
    node_degrees = nodes.join(
        aggregate(directed_edges, ["node"], linked="sum(copies)"), "node", "left"
    )
    members = skew_aware_join(
        profiles, node_degrees, _DIGEST_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"coalesce(nullif(node.id, {NULL_ID}), doc_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
    )
    class_exprs = [f"nullif({side}.id, {NULL_ID}) AS class_{side}" for side in "ab"]
    return SimilarPairs(members, pairs.selectExpr(*class_exprs, "n_common", "n_union"))


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, tile_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``id``, ``tag`` and ``n_shingles``, with the ``root`` of its component."""
    kernels = _JaccardKernels(similarity)
    profiles, nodes, candidates = _find_candidates(docs, kernels)
    roots = _link_similar_nodes(
        candidates, _assign_pivots(candidates), kernels, tile_shingles
    )
    roots_by_digest = nodes.join(roots, "node", "left").selectExpr(
        *_DIGEST_COLUMNS, "coalesce(root, node) AS root"
    )
    rows = skew_aware_join(profiles, roots_by_digest, _DIGEST_COLUMNS, "left")
    return rows.selectExpr(
        "doc_id", *KEY_COLUMNS, "n_shingles", "coalesce(root, struct(id, tag)) AS root"
    )


def _find_candidates(
    docs: DataFrame, kernels: _JaccardKernels
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row profiles, one node per distinct shingle set, and the candidate nodes that may have a match."""
    docs = with_deterministic_order(docs.select("doc_id", "text"))
    texts = select_keyed_texts(docs)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), *key_columns(), whole_text().alias("text")
    )
    profiles = checkpoint_and_cleanup(
        map_blocks(keyed_docs, kernels.profile, _PROFILE_SCHEMA)
    )
    agg_exprs = {
        "node": "min(struct(id, tag))",
        "needed": "min(needed)",
        "copies": "count(*)",
    }
    nodes = aggregate(profiles.where("n_shingles > 0"), _DIGEST_COLUMNS, **agg_exprs)

    candidate_nodes = nodes.join(
        find_shared_keys(texts, kernels.sign, total(profiles, F.col("n_keys"))), "owner"
    )
    candidate_nodes = checkpoint_and_cleanup(
        candidate_nodes.where("size(keys) >= needed").select("node.*", "node", "keys")
    )
    # Only one row is needed for each combination of id and text.
    candidate_texts = texts.join(candidate_nodes, KEY_COLUMNS).dropDuplicates(
        KEY_COLUMNS
    )
    return (
        profiles,
        nodes,
        checkpoint_and_cleanup(
            map_blocks(candidate_texts, kernels.candidates, _CANDIDATE_SCHEMA)
        ),
    )


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return ``node``, ``band``, ``size``, ``pivot`` and the pivot's ``typicality``. Similar nodes share a pivot.

    This is prefix filtering: all nodes sort their blocks in the same global order, rarest first, so the first
    block that two similar nodes share is within the first ``spare`` blocks of both.
    """
    prefix_keys = select_rarest_keys(candidates, ["node", "band", "size"]).drop(
        "position"
    )
    pivots = aggregate(
        prefix_keys, ["key"], best="max(struct(typicality, node AS pivot))"
    )
    return checkpoint_and_cleanup(
        skew_aware_join(prefix_keys, pivots, ["key"])
        .select("node", "band", "size", "best.*")
        .distinct()
    )


def _link_similar_nodes(
    candidates: DataFrame,
    assignments: DataFrame,
    kernels: _JaccardKernels,
    tile_shingles: int,
) -> DataFrame:
    """Return ``node`` and ``root`` for every node that is connected to a smaller node."""
    node_cols = ["node", "band", "size"]

    def find_edges(members: DataFrame, split: bool) -> DataFrame:
        tiles = _build_tiles(
            members, candidates, kernels.similarity, tile_shingles, split
        )
        return map_sorted_groups(tiles, ["tile", "node"], kernels.links, _EDGE_SCHEMA)

    non_pivots = aggregate(
        assignments, node_cols, centre="max(struct(typicality, pivot)).pivot"
    ).where("node != centre")
    pivots = assignments.where("node = pivot").selectExpr(*node_cols, "pivot AS centre")
    pivot_groups = with_sql_columns(
        non_pivots.union(pivots), root="node", seeks="node = centre"
    )
    roots = connected_components(find_edges(pivot_groups, split=False))

    with_roots = with_sql_columns(
        assignments.join(roots, "node", "left"), root="coalesce(root, node)"
    )
    centres = aggregate(
        with_roots, ["band", "pivot"], first="min(root)", last="max(root)"
    ).where("first != last")
    centres = centres.join(roots.toDF("pivot", "centre"), "pivot", "left")
    centres = centres.selectExpr("band", "pivot", "coalesce(centre, pivot) AS centre")
    unresolved = checkpoint_and_cleanup(
        skew_aware_join(with_roots, centres, ["band", "pivot"])
        .select(*node_cols, "root", "centre")
        .distinct()
    )
    if unresolved.isEmpty():
        return roots
    return connected_components(
        find_edges(
            with_sql_columns(unresolved, seeks="root != centre"), split=True
        ).union(roots)
    )


def _build_tiles(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    tile_shingles: int,
    split: bool = True,
) -> DataFrame:
    """Replicate members to tiles and join their texts.

    Each probe row (``seeks`` is true) shares a tile with every similar member that has the same ``centre``.
    """
    members = members.selectExpr(
        "node", "band", "size", "root", "seeks", "xxhash64(band, centre) AS place"
    )
    texts = candidates.select("node", "band", "text")
    if split:
        members = union_by_name(
            split_skewed_buckets(members, texts, similarity, tile_shingles)
        ).drop("scope")
    return replicate_to_tiles(
        with_tile_weights(members).drop("size"), tile_shingles, "node"
    ).join(texts, ["node", "band"])


@dataclass(frozen=True)
class _JaccardKernels:
    """Executor-side functions that process Arrow batches of texts."""

    similarity: SimilaritySettings

    def profile(self, block: pa.Table) -> Columns:
        """Compute each shingle set's size, hash, sketch block count and minimum shared blocks for a match."""
        shingle_sets = self.similarity.hashed_sets(block["text"])
        sketch_blocks = self.similarity.blocks(shingle_sets)
        min_shared = shingle_sets.lengths
        np.minimum.at(
            min_shared,
            sketch_blocks.rows,
            sketch_blocks.keys.lengths - sketch_blocks.max_missing,
        )
        n_keys = np.bincount(
            sketch_blocks.rows, sketch_blocks.keys.lengths, len(shingle_sets)
        ).astype(np.int64)
        owner, checksum = _hash_shingle_sets(shingle_sets).T
        profile_cols = {
            "n_shingles": shingle_sets.lengths,
            "owner": owner,
            "check": checksum,
            "n_keys": n_keys,
            "needed": min_shared,
        }
        return (
            get_arrow_columns(block.drop_columns("text").take(np.arange(len(block))))
            | profile_cols
        )

    def sign(self, block: pa.Table) -> Iterator[Signatures]:
        """Yield the block keys of every sketch. Identical sets have the same owner, so they never match each other."""
        shingle_sets = self.similarity.hashed_sets(block["text"])
        sketch_blocks = self.similarity.blocks(shingle_sets)
        yield Signatures(
            sketch_blocks.keys.values,
            np.repeat(
                _hash_shingle_sets(shingle_sets)[sketch_blocks.rows, 0],
                sketch_blocks.keys.lengths,
            ),
        )

    def candidates(self, block: pa.Table) -> Columns:
        """Return each band in which a node may have a match, with its shared blocks and prefix length (``spare``)."""
        shingle_sets = self.similarity.hashed_sets(block["text"])
        rows, bands, keys, max_missing = self.similarity.blocks(shingle_sets)
        shared_keys = keys.where(
            is_shared_key(keys.values, rows[keys.rows()], block["keys"])
        )
        prefix_lengths = np.minimum(
            max_missing + 1 - (keys.lengths - shared_keys.lengths), shared_keys.lengths
        )
        eligible = np.flatnonzero(prefix_lengths > 0)
        key_lists = (
            RaggedArray(shared_keys.values.view(np.int64), shared_keys.offsets)
            .take(eligible)
            .to_lists()
        )
        candidate_cols = {
            "band": bands[eligible],
            "size": shingle_sets.lengths[rows[eligible]],
            "spare": prefix_lengths[eligible],
            "keys": key_lists,
        }
        return (
            get_arrow_columns(block.select(["node", "text"]).take(rows[eligible]))
            | candidate_cols
        )

    def links(self, tiles: pa.Table) -> Columns:
        """Return edges between roots whose components contain similar nodes, omitting redundant edges within a tile."""
        roots = np.column_stack([field.to_numpy() for field in tiles["root"].flatten()])
        labels = np.unique(roots, axis=0, return_inverse=True)[1]
        edges = [
            (rows[a], rows[b])
            for rows, texts, matches in self._sketch_matches(tiles)
            for a, b in self._spanning_links(texts, matches, labels[rows])
        ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return {"a": tiles["root"].take(a), "b": tiles["root"].take(b)}

    def pairs(self, tiles: pa.Table) -> Columns:
        """Return all pairs of similar nodes within each tile, with their intersection and union sizes."""
        candidate_pairs = []
        for rows, texts, matches in self._sketch_matches(tiles):
            get_shingles = cache(self.similarity.shingles)
            for probe, neighbours in matches:
                for neighbour in neighbours.tolist():
                    left = get_shingles(texts[probe])
                    right = get_shingles(texts[neighbour])
                    candidate_pairs.append(
                        (
                            *sorted(rows[[probe, neighbour]]),
                            len(left & right),
                            len(left) + len(right),
                        )
                    )
        a, b, n_common, total_sizes = (
            np.array(candidate_pairs, np.int64).reshape(-1, 4).T
        )
        pair_cols = {
            "a": tiles["node"].take(a),
            "b": tiles["node"].take(b),
            "n_common": n_common,
        }
        is_similar = self.similarity.allows(total_sizes - 2 * n_common, total_sizes)
        return get_arrow_columns(
            pa.table(pair_cols | {"n_union": total_sizes - n_common}).filter(is_similar)
        )

    def _sketch_matches(
        self, tiles: pa.Table
    ) -> Iterator[tuple[np.ndarray, list[bytes], _SimilarMatches]]:
        """Yield each tile's row indices, texts and the matches that pass the folded-sketch filter."""
        shingle_sets = self.similarity.hashed_sets(tiles["text"])
        texts = tiles["text"].to_pylist()
        bands = tiles["band"].to_pylist()
        role_masks = np.array(
            [tiles[role].to_numpy() for role in ("seeks", "seeks_here", "sought_here")]
        )
        for start, count in zip(*find_runs(tiles["tile"].to_numpy())):
            rows = np.arange(start, start + count)
            yield rows, texts[start : start + count], self._close(
                shingle_sets.take(rows), bands[start], *role_masks[:, rows]
            )

    def _close(
        self,
        shingle_sets: RaggedArray,
        band: int,
        seeks: np.ndarray,
        is_probe_side: np.ndarray,
        is_build_side: np.ndarray,
    ) -> _SimilarMatches:
        """Yield each probe row with the build-side rows whose sketches are within the Hamming distance threshold.

        When both rows are probes, only the earlier is compared with the later, so the pair is checked once.
        """
        build_probes = np.flatnonzero(is_build_side & seeks)
        build_rows = np.append(build_probes, np.flatnonzero(is_build_side & ~seeks))
        sketches = compute_folded_sketches(shingle_sets, band)
        sizes = shingle_sets.lengths
        build_sketches = sketches[build_rows]
        for probe in np.flatnonzero(is_probe_side).tolist():
            remaining = slice(np.searchsorted(build_probes, probe, "right"), None)
            distances = np.bitwise_count(
                build_sketches[remaining] ^ sketches[probe]
            ).sum(axis=1, dtype=np.int64)
            yield probe, build_rows[remaining][
                self.similarity.allows(
                    distances, sizes[build_rows[remaining]] + sizes[probe]
                )
            ]

    def _spanning_links(
        self, texts: list[bytes], matches: _SimilarMatches, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges, verifying only pairs whose ``labels`` differ and merging labels on a match."""
        for probe, neighbours in matches:
            probe_shingles = None
            for neighbour in neighbours[labels[neighbours] != labels[probe]].tolist():
                if labels[neighbour] != labels[probe]:
                    probe_shingles = probe_shingles or self.similarity.shingles(
                        texts[probe]
                    )
                    if self.similarity.holds(
                        probe_shingles, self.similarity.shingles(texts[neighbour])
                    ):
                        labels[labels == labels[neighbour]] = labels[probe]
                        yield probe, neighbour


def _hash_shingle_sets(shingle_sets: RaggedArray) -> np.ndarray:
    """Return each shingle set's 128-bit hash as two int64 values."""
    digests = b"".join(
        xxhash.xxh3_128_digest(shingle_sets[row]) for row in range(len(shingle_sets))
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)
