"""Exact k-nearest-neighbour search between one query block and one corpus block, within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from alertrisk.functions.batches import Columns, get_arrow_columns, to_matrix

DISTANCE_DECIMALS = 9
NEIGHBOUR_PREFIX = "neighbour_"

_QUERIES_PER_STEP = 64


@dataclass(frozen=True)
class BlockKnnSearch:
    """Search for the ``k`` nearest neighbours. ``keys`` identify rows; ``dropped`` columns are left out of the result."""

    k: int
    keys: tuple[str, ...]
    squared: bool
    dropped: tuple[str, ...]

    def reach(self, distance: np.ndarray) -> np.ndarray:
        """Return the Euclidean search radius covering every row whose rounded distance can be at most ``distance``."""
        padded = distance * (1 + 1e-12) + 2 * 10.0**-DISTANCE_DECIMALS
        return np.sqrt(padded) if self.squared else padded

    def run(
        self, queries: pa.Table, corpus: pa.Table, max_radius: np.ndarray | None = None
    ) -> tuple[Columns, np.ndarray]:
        """Find each query's nearest neighbours within its ``max_radius``. The corpus must be sorted by key.

        Also returns each query's k-th nearest distance, which is infinite if fewer than k neighbours were found.
        """
        max_radius = np.full(len(queries), np.inf) if max_radius is None else max_radius
        candidates = self._shortlist(
            to_matrix(queries["features"]), to_matrix(corpus["features"]), max_radius
        )
        return self.best(queries, corpus, *map(np.concatenate, zip(*candidates)))

    def best(
        self,
        queries: pa.Table,
        corpus: pa.Table,
        query_idx: np.ndarray,
        corpus_idx: np.ndarray,
        distance: np.ndarray,
    ) -> tuple[Columns, np.ndarray]:
        """Like ``run``, but select the top k from candidate index pairs with precomputed distances."""
        is_self_match = np.all(
            [
                queries[key].to_numpy()[query_idx] == corpus[key].to_numpy()[corpus_idx]
                for key in self.keys
            ],
            axis=0,
        )
        order = np.lexsort((corpus_idx, distance, query_idx))
        order = order[~is_self_match[order]]
        rank = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )

        top_k_idx = order[rank <= self.k]
        kth_idx = order[rank == self.k]
        kth_distance = np.full(len(queries), np.inf)
        kth_distance[query_idx[kth_idx]] = distance[kth_idx]
        pairs = {
            **get_arrow_columns(
                queries.drop_columns(self.dropped).take(query_idx[top_k_idx])
            ),
            **get_arrow_columns(
                corpus.drop_columns(self.dropped).take(corpus_idx[top_k_idx]),
                NEIGHBOUR_PREFIX,
            ),
            "distance": distance[top_k_idx],
            "rank": rank[rank <= self.k],
        }
        return pairs, kth_distance

    def _shortlist(
        self, queries: np.ndarray, corpus: np.ndarray, max_radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the indices and exact distances of candidate pairs for the top k.

        Candidates are selected with a matrix product, which is fast but inexact, so the cutoff includes a tolerance.
        """
        centroid = corpus.mean(axis=0)
        centred_corpus = corpus - centroid
        corpus_sq_norms = np.square(centred_corpus).sum(axis=1)
        augmented_corpus = np.vstack([-2 * centred_corpus.T, corpus_sq_norms])
        # Zero-based index k selects the (k + 1)-th neighbour, because a query may match itself.
        cutoff_idx = min(self.k, len(corpus) - 1)
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            centred_queries = queries[chunk] - centroid
            query_sq_norms = np.square(centred_queries).sum(axis=1)
            # Approximate squared distances, minus each query's squared norm.
            approx_sq_dist = (
                np.column_stack([centred_queries, np.ones(len(centred_queries))])
                @ augmented_corpus
            )
            tolerance = 1e-13 * (query_sq_norms + corpus_sq_norms.max())
            cutoff_sq_dist = (
                np.partition(approx_sq_dist, cutoff_idx, axis=1)[:, cutoff_idx]
                + query_sq_norms
                + tolerance
            ).clip(min=0)
            radius = np.minimum(
                self.reach(self._distance(cutoff_sq_dist)), max_radius[chunk]
            )
            candidates = np.flatnonzero(
                approx_sq_dist <= (radius**2 - query_sq_norms + tolerance)[:, None]
            )
            query_idx, corpus_idx = np.divmod(candidates, len(corpus))
            exact_sq_dist = np.square(
                queries[start + query_idx] - corpus[corpus_idx]
            ).sum(axis=1)
            yield start + query_idx, corpus_idx, self._distance(exact_sq_dist).round(
                DISTANCE_DECIMALS
            )

    def _distance(self, sq_dist: np.ndarray) -> np.ndarray:
        return sq_dist if self.squared else np.sqrt(sq_dist)
