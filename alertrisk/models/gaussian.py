"""Classifiers that model each class as a Gaussian, fitted from moments computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from alertrisk.functions.expressions import with_sql_columns
from alertrisk.models.base import ConstantModel, Model, sigmoid_expr, with_score
from alertrisk.operators.alerts import FALSE_ALARM, REPORTED
from alertrisk.operators.moments import Moments, compute_moments

# Added to the covariance diagonal, because segment features sum to their totals and are therefore collinear.
RIDGE = 1e-6
# Variance smoothing for naive Bayes: this fraction of the largest variance is added to every variance.
VARIANCE_FLOOR = 1e-9


@dataclass(frozen=True)
class _ClassGaussian:
    """The Gaussian for one class. ``whitening`` maps deviations from the mean to a standard normal."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, moments: Moments, covariance: np.ndarray) -> _ClassGaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            moments.mean,
            np.linalg.inv(cholesky_factor).T,
            math.log(moments.rows) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, vectors: np.ndarray) -> np.ndarray:
        return (
            self.log_weight
            - np.square((vectors - self.mean) @ self.whitening).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class GaussianModel:
    """Adds the posterior ``log_odds`` of the positive class and its probability, ``sar_prob``."""

    negative: _ClassGaussian
    positive: _ClassGaussian

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return self.positive.log_density(vectors) - self.negative.log_density(vectors)

    def transform(self, rows: DataFrame) -> DataFrame:
        return with_sql_columns(
            with_score(rows, "log_odds", self.log_odds),
            sar_prob=sigmoid_expr("log_odds"),
        )


def _fit_gaussian_model(
    rows: DataFrame, covariance_fn: Callable[[Moments, Moments], np.ndarray]
) -> Model:
    """Fit one Gaussian per class. Scores are null if either class has fewer than two rows.

    ``covariance_fn`` computes a class's covariance from its own moments and those of the other class.
    """
    moments_by_class = compute_moments(rows, by="sar_flag")
    negative = moments_by_class.get(FALSE_ALARM)
    positive = moments_by_class.get(REPORTED)
    if not negative or not positive or min(negative.rows, positive.rows) < 2:
        return ConstantModel(None, {"log_odds": "double(NULL)"})
    return GaussianModel(
        _ClassGaussian.of(negative, covariance_fn(negative, positive)),
        _ClassGaussian.of(positive, covariance_fn(positive, negative)),
    )


def fit_naive_bayes(rows: DataFrame) -> Model:
    """Fit Gaussian naive Bayes, assuming independent features and using each class's population variance."""

    def diagonal_covariance(moments: Moments, other: Moments) -> np.ndarray:
        return np.diag(
            moments.variance
            + VARIANCE_FLOOR * (moments.merged(other).variance.max() or 1)
        )

    return _fit_gaussian_model(rows, diagonal_covariance)


def fit_linear_discriminant(rows: DataFrame) -> Model:
    """Fit linear discriminant analysis (LDA) with one covariance matrix pooled over both classes."""

    def pooled_covariance(moments: Moments, other: Moments) -> np.ndarray:
        return (moments.scatter + other.scatter) / (
            moments.rows + other.rows - 2
        ) + RIDGE * np.eye(len(moments.mean))

    return _fit_gaussian_model(rows, pooled_covariance)


def fit_quadratic_discriminant(rows: DataFrame) -> Model:
    """Fit quadratic discriminant analysis (QDA) with a separate sample covariance matrix per class."""
    return _fit_gaussian_model(
        rows,
        lambda moments, _: moments.scatter / (moments.rows - 1)
        + RIDGE * np.eye(len(moments.mean)),
    )
