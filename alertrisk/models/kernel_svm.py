"""A support vector classifier with an approximate RBF kernel, trained in time linear in the number of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    partition_by_column,
    to_matrix,
    with_default_space,
)
from alertrisk.functions.draws import DEFAULT_SEED, random_key_expr
from alertrisk.functions.expressions import (
    with_sql_columns,
    double_literal,
    top_n_per_group,
)
from alertrisk.models.base import ClassCounts, Model, sigmoid_expr, with_score
from alertrisk.models.linear import (
    LinearModel,
    Objective,
    examples_by_space,
    fit_linear,
    fit_linear_models,
    squared_hinge,
)
from alertrisk.operators.moments import compute_moments

KERNEL_RANK = 256


@dataclass(frozen=True)
class NystroemMap:
    """A feature map whose dot products approximate ``exp(-gamma * distance**2)`` (Williams and Seeger, 2001)."""

    gamma: float
    basis: np.ndarray
    whitening: np.ndarray

    @classmethod
    def spanning(cls, basis: np.ndarray, gamma: float) -> NystroemMap:
        eigenvalues, eigenvectors = np.linalg.eigh(
            cls(gamma, basis, np.eye(len(basis))).apply(basis)
        )
        above_tolerance = eigenvalues > 1e-10 * eigenvalues.max()
        return cls(
            gamma,
            basis,
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance]),
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        squared_norm_sums = np.square(vectors).sum(axis=1)[:, None] + np.square(
            self.basis
        ).sum(axis=1)
        return (
            np.exp(-self.gamma * (squared_norm_sums - 2 * vectors @ self.basis.T))
            @ self.whitening
        )


@dataclass(frozen=True)
class KernelModel:
    """Adds the decision value ``margin`` and its sigmoid-scaled probability, ``sar_prob``."""

    kernel: NystroemMap
    machine: LinearModel
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, vectors: np.ndarray) -> np.ndarray:
        return self.machine.decision(self.kernel.apply(vectors))

    def transform(self, rows: DataFrame) -> DataFrame:
        log_odds_expr = (
            f"{double_literal(self.slope)} * margin + {double_literal(self.offset)}"
        )
        return with_sql_columns(
            with_score(rows, "margin", self.margin),
            sar_prob=sigmoid_expr(log_odds_expr),
        )


def fit_kernel_svms(
    rows: DataFrame, cost: float, rank: int = KERNEL_RANK, seed: int = DEFAULT_SEED
) -> dict[int, KernelModel]:
    """Fit a soft-margin SVM on all rows of each feature space, approximating the kernel with ``rank`` dimensions.

    Each kernel's bandwidth is derived from the variance of all feature values in its space.
    """
    rows = with_default_space(rows).select("space", "alert_key", "sar_flag", "features")
    keyed_rows = with_sql_columns(
        rows, ticket=random_key_expr(seed, "basis", "alert_key")
    )
    bases = (
        top_n_per_group(keyed_rows, ["space"], ["ticket"], rank)
        .toArrow()
        .sort_by("rank")
    )
    moments, kernels = compute_moments(rows), {}
    for space, basis in partition_by_column(bases):
        means = moments[space].mean
        total_variance = (
            moments[space].variance.sum()
            + np.square(means - means.sum() / max(len(means), 1)).sum()
        )
        kernels[space] = NystroemMap.spanning(
            to_matrix(basis["features"]), gamma=1 / (total_variance or 1)
        )

    def transform_examples(
        batch: pa.Table,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for space, vectors, labels in examples_by_space(batch):
            yield space, kernels[space].apply(vectors), labels

    linear_models = fit_linear_models(
        rows, {"svm": Objective(squared_hinge, penalty=1 / cost)}, transform_examples
    )
    return {
        space: KernelModel(kernel, linear_models[space, "svm"])
        for space, kernel in kernels.items()
    }


def fit_kernel_svm(
    rows: DataFrame,
    cost: float = 0.025,
    rank: int = KERNEL_RANK,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit a single kernel SVM and calibrate its probabilities by Platt scaling on the training margins (Platt, 1999)."""
    if constant_model := ClassCounts.of(rows).constant_model(margin="0D"):
        return constant_model
    model = fit_kernel_svms(rows.drop("space"), cost, rank, seed)[0]
    margins = model.transform(rows).selectExpr("array(margin) AS features", "sar_flag")
    calibrator = fit_linear(margins, Objective(penalty=1e-3))
    return replace(
        model, slope=float(calibrator.weights[0]), offset=calibrator.intercept
    )
