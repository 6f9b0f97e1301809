"""Discretize features into bins, and measure the similarity of two bins by their SAR rates."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    map_batches,
    partition_by_column,
    aggregate_batches,
    to_lists,
    to_matrix,
)
from alertrisk.functions.expressions import aggregate
from alertrisk.operators.preprocessing import MINMAX, PreprocessingRecipe, Scaler

NUM_BINS = 10


def _assign_bins(scaler: Scaler, vectors: np.ndarray) -> np.ndarray:
    """Assign each value to an equal-width bin. The epsilon keeps a value on a bin edge in the upper bin."""
    return (
        np.floor(NUM_BINS * scaler.apply(vectors) + 1e-9)
        .clip(0, NUM_BINS - 1)
        .astype(np.int32)
    )


def _lookup_bin_values(lookup_table: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return lookup_table[np.arange(bins.shape[1]), bins]


@dataclass(frozen=True)
class Binning:
    """Statistics per space, feature and bin: the SAR rate, and the mean value among reported alerts."""

    scalers: Mapping[int, Scaler]
    rates: Mapping[int, np.ndarray]
    typical: Mapping[int, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame) -> Binning:
        """Fit on labelled rows with a ``space`` column, in two passes."""
        scalers = {
            space: fitted.scaler
            for space, fitted in PreprocessingRecipe((MINMAX,), None)
            .fit_spaces(df)
            .items()
        }

        def compute_bin_totals(batch: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
            for space, group in partition_by_column(batch):
                vectors = to_matrix(group["features"])
                is_reported = group["sar_flag"].to_numpy() == 1
                num_features = vectors.shape[1]
                flat_bins = _assign_bins(
                    scalers[space], vectors
                ) + NUM_BINS * np.arange(num_features)
                bincount_args = [
                    (flat_bins, None),
                    (flat_bins[is_reported], None),
                    (flat_bins[is_reported], vectors[is_reported].ravel()),
                ]
                sums = [
                    np.bincount(indices.ravel(), weights, num_features * NUM_BINS)
                    for indices, weights in bincount_args
                ]
                yield space, np.reshape(sums, (3, num_features, NUM_BINS))

        totals = aggregate_batches(df, compute_bin_totals)
        sar_rates = {
            space: sar_counts / alert_counts.clip(min=1)
            for space, (alert_counts, sar_counts, _) in totals.items()
        }
        sar_means = {
            space: value_sums / sar_counts.clip(min=1)
            for space, (_, sar_counts, value_sums) in totals.items()
        }
        return cls(scalers, sar_rates, sar_means)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the bin indices as ``categories`` and target-encode ``features`` with each bin's SAR rate.

        The squared distance between encoded vectors is the value difference metric (Stanfill and Waltz, 1986).
        """

        def encode_batch(batch: pa.Table) -> Iterator[Columns]:
            for space, group in partition_by_column(batch):
                bins = _assign_bins(self.scalers[space], to_matrix(group["features"]))
                sar_rates = _lookup_bin_values(self.rates[space], bins)
                yield get_arrow_columns(group) | {
                    "features": to_lists(sar_rates),
                    "categories": to_lists(bins),
                }

        return map_batches(
            df, encode_batch, f"{to_schema_ddl(df)}, categories array<int>"
        )

    def vote(self, neighbours_df: DataFrame) -> DataFrame:
        """Return the most frequent ``categories`` among each alert's few neighbours, with their SAR means as ``features``."""

        def vote_batch(batch: pa.Table) -> Iterator[Columns]:
            for space, group in partition_by_column(batch):
                neighbour_bins = to_matrix(pc.list_flatten(group["ballots"]))
                neighbour_bins = neighbour_bins.reshape(
                    len(group),
                    len(neighbour_bins) // len(group),
                    neighbour_bins.shape[1],
                )
                mode_bins = (
                    (neighbour_bins[..., None] == np.arange(NUM_BINS))
                    .sum(axis=1, dtype=np.int16)
                    .argmax(axis=2)
                )
                sar_means = _lookup_bin_values(self.typical[space], mode_bins)
                yield get_arrow_columns(group) | {
                    "features": to_lists(sar_means),
                    "categories": to_lists(mode_bins),
                }

        votes_df = aggregate(
            neighbours_df,
            ["space", "alert_key"],
            ballots="collect_list(neighbour_categories)",
        )
        return map_batches(
            votes_df,
            vote_batch,
            "space int, alert_key bigint, features array<double>, categories array<int>",
        )
