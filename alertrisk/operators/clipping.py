"""Fit percentile bounds for every feature and clip (winsorize) long tails to them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate, with_sql_columns, vector_literal
from alertrisk.operators.ranking import with_row_index
from alertrisk.session import materialize

DEFAULT_QUANTILES = (0.05, 0.90)
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class ClipBounds:
    """Lower and upper bounds per feature. Bounds fitted on an empty DataFrame are a no-op."""

    lower: np.ndarray | None = None
    upper: np.ndarray | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip ``features`` to the bounds."""
        if self.lower is None:
            return df
        lower_sql = vector_literal(self.lower)
        upper_sql = vector_literal(self.upper)
        clipped_sql = f"transform(features, (x, i) -> least(greatest(x, {lower_sql}[i]), {upper_sql}[i]))"
        return with_sql_columns(df, features=clipped_sql)


def fit_clip_bounds(
    df: DataFrame,
    quantiles: tuple[float, float] = DEFAULT_QUANTILES,
    exact: bool = True,
) -> ClipBounds:
    """Fit bounds on ``features``, using exact interpolated percentiles or a single-pass approximation."""
    percentiles = (
        exact_percentiles(df, quantiles)
        if exact
        else approximate_percentiles(df, quantiles)
    )
    return ClipBounds(*percentiles.T) if len(percentiles) else ClipBounds()


def _values(df: DataFrame) -> DataFrame:
    return df.selectExpr("posexplode(features) AS (position, value)")


def sketch_percentiles(df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the number of ``alerts`` and the percentile ``estimates`` for each feature ``position``."""
    estimates_sql = f"percentile_approx(value, array({', '.join(f'{q!r}D' for q in quantiles)}), {SKETCH_ACCURACY})"
    return aggregate(
        _values(df), ["position"], alerts="count(*)", estimates=estimates_sql
    )


def approximate_percentiles(df: DataFrame, quantiles: Sequence[float]) -> np.ndarray:
    """Return approximate percentiles as a matrix of shape (features, quantiles)."""
    return np.array(
        [
            sketch.estimates
            for sketch in sorted(sketch_percentiles(df, quantiles).collect())
        ]
    )


def exact_percentiles(df: DataFrame, quantiles: Sequence[float]) -> np.ndarray:
    """Return linearly interpolated percentiles as a matrix of shape (features, quantiles).

    Spark's exact ``percentile`` collects all values of a feature in one task. Instead, a quantile sketch
    brackets each percentile; values outside a bracket are only counted, and the few strictly inside it are
    ranked. A heavily repeated value becomes a bracket boundary, so it is never shuffled.
    """
    row_count = df.count()
    if row_count == 0:
        return np.empty((0, len(quantiles)))
    margin = 3 / SKETCH_ACCURACY + 3 / row_count
    bracket_quantiles = [
        min(max(quantile + sign * margin, 0.0), 1.0)
        for quantile in quantiles
        for sign in (-1, 1)
    ]
    brackets = approximate_percentiles(df, bracket_quantiles).reshape(-1, 2)
    lower_sql, upper_sql = (
        f"{vector_literal(bounds)}[bracket]" for bounds in brackets.T
    )

    bracket_ids_sql = ", ".join(
        f"position * {len(quantiles)} + {quantile_idx}"
        for quantile_idx in range(len(quantiles))
    )
    values_df = _values(df).selectExpr(
        "value", f"explode(array({bracket_ids_sql})) AS bracket"
    )
    lower_counts_df = aggregate(
        values_df, ["bracket"], alerts=f"count_if(value <= {lower_sql})"
    )
    exact_ranks = np.tile(
        np.multiply(quantiles, row_count - 1), len(brackets) // len(quantiles)
    )
    target_indices = np.floor(exact_ranks) - [
        row.alerts for row in sorted(lower_counts_df.collect())
    ]

    in_bracket_df = materialize(
        values_df.where(f"value > {lower_sql} AND value < {upper_sql}")
    )
    targets_df = with_row_index(in_bracket_df, ["value"], by=["bracket"]).where(
        f"idx - {vector_literal(target_indices)}[bracket] IN (0, 1)"
    )
    target_values = {(row.bracket, row.idx): row.value for row in targets_df.collect()}

    def get_value(bracket: int, idx: int) -> float:
        return (
            brackets[bracket, 0]
            if idx < 0
            else target_values.get((bracket, idx), brackets[bracket, 1])
        )

    percentiles = []
    for bracket, (idx, rank) in enumerate(zip(map(int, target_indices), exact_ranks)):
        lower_value = get_value(bracket, idx)
        upper_value = get_value(bracket, idx + 1)
        percentiles.append(
            lower_value + (upper_value - lower_value) * (rank - math.floor(rank))
        )
    return np.reshape(percentiles, (-1, len(quantiles)))
