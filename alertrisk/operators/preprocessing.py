"""Feature scaling and PCA, fitted on one DataFrame and applicable to any other."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    map_batches,
    partition_by_column,
    to_lists,
    to_matrix,
)
from alertrisk.functions.expressions import aggregate, with_sql_columns, vector_literal
from alertrisk.operators.moments import Moments, compute_moments

MINMAX, STANDARD = "minmax", "standard"


@dataclass(frozen=True)
class Scaler:
    """Scales each feature ``x`` to ``(x - offset) / divisor``. A scaler fitted on empty input is a no-op."""

    offset: np.ndarray | None = None
    divisor: np.ndarray | None = None

    @classmethod
    def from_moments(cls, moments: Moments, steps: Sequence[str]) -> Scaler:
        """Build a scaler from a chain of ``MINMAX`` and ``STANDARD`` steps. Constant features are only shifted.

        Either step cancels any earlier shift and rescaling, so only the last one affects the result.
        """
        if not steps:
            return cls()
        offset, divisor = {
            MINMAX: (moments.low, moments.high - moments.low),
            STANDARD: (moments.mean, np.sqrt(moments.variance)),
        }[steps[-1]]
        return cls(offset, np.where(divisor > 0, divisor, 1.0))

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors if self.offset is None else (vectors - self.offset) / self.divisor
        )

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Scale an array column."""
        if self.offset is None:
            return df
        offset = vector_literal(self.offset)
        divisor = vector_literal(self.divisor)
        return with_sql_columns(
            df,
            **{
                column: f"transform(`{column}`, (x, i) -> (x - {offset}[i]) / {divisor}[i])"
            },
        )


def fit_scaler(df: DataFrame, method: str = MINMAX) -> Scaler:
    """Fit a scaler that maps each feature to [0, 1], or to zero mean and unit population standard deviation."""
    # Clipping makes the mean of a constant feature exact.
    offset_expr, scale_expr = {
        MINMAX: ("min(x)", "max(x) - min(x)"),
        STANDARD: ("greatest(min(x), least(max(x), avg(x)))", "stddev_pop(x)"),
    }[method]
    values_df = df.selectExpr("posexplode(features) AS (position, x)")
    stats = sorted(
        aggregate(
            values_df,
            ["position"],
            offset=offset_expr,
            divisor=f"if({scale_expr} > 0, {scale_expr}, 1)",
        ).collect()
    )
    return Scaler(*np.array(stats).T[1:]) if stats else Scaler()


@dataclass(frozen=True)
class Projection:
    """A fitted ``PreprocessingRecipe``: a scaler and, with PCA, unit principal ``axes`` (columns) around ``centre``."""

    scaler: Scaler = Scaler()
    centre: np.ndarray | None = None
    axes: np.ndarray | None = None
    variance_shares: np.ndarray | None = None

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        scaled = self.scaler.apply(vectors)
        if self.axes is None:
            return scaled
        return (scaled - self.centre) @ self.axes if self.axes.size else scaled[:, :0]

    def rounded(self, decimals: int = 7) -> Projection:
        """Return a copy with the centre and axes rounded, since their last digits depend on row order."""
        return replace(
            self, centre=self.centre.round(decimals), axes=self.axes.round(decimals)
        )

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Scale and project an array column, row by row in the JVM so that equal rows get equal components."""
        scaled_df = self.scaler.transform(df, column)
        if self.axes is None:
            return scaled_df
        if not self.axes.size:
            return with_sql_columns(df, **{column: "CAST(array() AS array<double>)"})
        # Use Spark's PCAModel for the matrix product. It does not centre its input, and PySpark has no constructor for it.
        axes = DenseMatrix(*self.axes.shape, self.axes.ravel("F"))
        variance_ratios = DenseVector(self.variance_shares)
        pca_model = PCAModel._create_from_java_class(
            "org.apache.spark.ml.feature.PCAModel", "projection", axes, variance_ratios
        )
        pca_model.setInputCol(column).set(pca_model.k, self.axes.shape[1])
        centred_df = Scaler(self.centre, np.ones(len(self.centre))).transform(
            scaled_df, column
        )
        projected_df = pca_model.transform(
            centred_df.withColumn(column, array_to_vector(column))
        )
        return projected_df.withColumn(
            column, vector_to_array(pca_model.getOutputCol())
        ).drop(pca_model.getOutputCol())


# The result of fitting a PCA recipe on empty input.
_EMPTY_PROJECTION = Projection(
    centre=np.empty(0), axes=np.empty((0, 0)), variance_shares=np.empty(0)
)


@dataclass(frozen=True)
class PreprocessingRecipe:
    """Scaling steps, then PCA with the fewest components whose total explained variance ratio exceeds ``variance``."""

    scaling: tuple[str, ...] = (MINMAX,)
    variance: float | None = 0.9

    def simplified(self) -> PreprocessingRecipe:
        """Return an equivalent recipe with only the last scaling step, which cancels the earlier ones."""
        return replace(self, scaling=self.scaling[-1:])

    def fit(self, df: DataFrame) -> Projection:
        """Fit the recipe on ``features`` in one pass."""
        default_projection = (
            Projection() if self.variance is None else _EMPTY_PROJECTION
        )
        return self.fit_spaces(df.select("features")).get(0, default_projection)

    def fit_spaces(self, df: DataFrame) -> dict[int, Projection]:
        """Fit the recipe separately for each space, all in one pass."""
        return {
            space: self.from_moments(moments)
            for space, moments in compute_moments(df).items()
        }

    def from_moments(self, moments: Moments) -> Projection:
        """Fit the recipe from moments. The scaled covariance is derived from the raw one, avoiding a second pass."""
        scaler = Scaler.from_moments(moments, self.scaling)
        if self.variance is None:
            return Projection(scaler)
        scatter_divisor = (
            1.0 if scaler.divisor is None else np.outer(scaler.divisor, scaler.divisor)
        )
        axes, variance_ratios = compute_principal_axes(
            moments.scatter / scatter_divisor, self.variance
        )
        return Projection(scaler, scaler.apply(moments.mean), axes, variance_ratios)


RECIPES = {
    "minmax": PreprocessingRecipe((MINMAX,), 0.99999),
    "standard": PreprocessingRecipe((STANDARD,), 0.9),
    "minmax_standard": PreprocessingRecipe((MINMAX, STANDARD), 0.9),
}


def compute_principal_axes(
    scatter: np.ndarray, variance_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading axes and their explained variance ratios. Each axis's largest loading is made positive."""
    if np.trace(scatter) <= 0:
        return np.empty((len(scatter), 0)), np.empty(0)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    variance_ratios = eigenvalues[::-1].clip(min=0) / np.trace(scatter)
    num_components = min(
        np.count_nonzero(np.cumsum(variance_ratios) <= variance_threshold) + 1,
        len(variance_ratios),
    )
    axes = eigenvectors[:, ::-1][:, :num_components]
    max_loading_idx = np.abs(axes).round(12).argmax(axis=0)
    return (
        axes * np.sign(axes[max_loading_idx, np.arange(num_components)]),
        variance_ratios[:num_components],
    )


def project(df: DataFrame, projections: Mapping[int, Projection]) -> DataFrame:
    """Transform ``features`` with the projection for each row's space. Spaces without one get empty vectors."""

    def project_batch(batch: pa.Table) -> Iterator[Columns]:
        for space, group in partition_by_column(batch):
            vectors = projections.get(space, _EMPTY_PROJECTION).apply(
                to_matrix(group["features"])
            )
            yield get_arrow_columns(group) | {"features": to_lists(vectors)}

    return map_batches(df, project_batch, to_schema_ddl(df))
