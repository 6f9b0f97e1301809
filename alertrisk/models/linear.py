"""Fit multiple regularised linear classifiers at once using Newton's method.

Each pass over the data aggregates the loss, gradient and Hessian of every unfinished model, and about ten
passes are enough to converge. Spark ML's quasi-Newton solver needs hundreds on these collinear features,
and a separate job for each model.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Blocks,
    partition_by_column,
    to_matrix,
    with_default_space,
)
from alertrisk.functions.expressions import (
    with_sql_columns,
    double_literal,
    vector_literal,
)
from alertrisk.models.base import sigmoid_expr

# Yields (training set key, vectors, labels) tuples from a batch; a row may belong to several training sets.
ExampleExtractor = Callable[
    [pa.Table], Iterable[tuple[Hashable, np.ndarray, np.ndarray]]
]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values.clip(-1e300, 1e300)))


def log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives. A positive margin means a correct prediction."""
    loss = np.logaddexp(0, -margin)
    true_class_prob = np.exp(-loss)
    return loss, true_class_prob - 1, true_class_prob * (1 - true_class_prob)


def squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (soft-margin SVM) loss and its first two derivatives (Keerthi and DeCoste, 2005)."""
    slack = (1 - margin).clip(min=0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class Objective:
    """The summed ``loss`` plus ``(penalty + penalty_per_row * n) / 2`` times the squared L2 norm of the weights.

    The intercept is not penalised.
    """

    loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]] = log_loss
    penalty: float = 1.0
    penalty_per_row: float = 0.0
    max_passes: int = 100


LOGISTIC_OBJECTIVE = Objective()
BUDGETED_LOGISTIC_OBJECTIVE = Objective(
    penalty=0.0, penalty_per_row=1e-4, max_passes=10
)


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights and intercept. The intercept is infinite if the training data has only one class.

    ``passes`` is the number of passes over the data. ``seconds`` is the training time, with the duration of each
    pass split evenly among the models evaluated in it.
    """

    weights: np.ndarray
    intercept: float
    passes: int
    seconds: float = 0.0

    def decision(self, vectors: np.ndarray) -> np.ndarray:
        """Return the decision value for each row of a feature matrix."""
        return (
            np.einsum("ij,j->i", vectors[:, : len(self.weights)], self.weights)
            + self.intercept
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``sar_prob``. Runs entirely in the JVM and supports streaming DataFrames."""
        terms_sql = f"zip_with(features, {vector_literal(self.weights)}, (x, weight) -> x * coalesce(weight, 0D))"
        decision_sql = f"aggregate({terms_sql}, {double_literal(self.intercept)}, (total, term) -> total + term)"
        return with_sql_columns(df, sar_prob=sigmoid_expr(decision_sql))


UNTRAINED_MODEL = LinearModel(np.empty(0), -math.inf, 0)


class _OptimizerState:
    """Tracks one model's best coefficients so far and the trial coefficients to evaluate in the next pass."""

    def __init__(self, objective: Objective, width: int):
        self.objective = objective
        self.best = self.trial = np.zeros(width + 1)
        self.best_value = math.inf
        self.passes, self.seconds = 0, 0.0
        self.finished = False

    def advance(self, totals: np.ndarray, seconds: float) -> None:
        """Take a Newton step from the trial point, or backtrack if the objective increased."""
        num_coefs = len(self.trial)
        (num_rows, num_positives, loss), gradient, hessian = np.split(
            totals, [3, 3 + num_coefs]
        )
        self.passes, self.seconds = self.passes + 1, self.seconds + seconds
        self.finished = self.passes >= self.objective.max_passes
        if num_positives in (0, num_rows):
            self.best, self.finished = (
                np.append(self.trial[:-1], math.inf if num_positives else -math.inf),
                True,
            )
            return

        ridge = np.append(
            np.full(
                num_coefs - 1,
                self.objective.penalty + self.objective.penalty_per_row * num_rows,
            ),
            0,
        )
        objective_value = loss + ridge @ self.trial**2 / 2
        if objective_value > self.best_value:
            self.trial = (self.best + self.trial) / 2
            return
        gradient = gradient + ridge * self.trial
        step = np.linalg.solve(
            hessian.reshape(num_coefs, num_coefs) + np.diag(ridge + 1e-10), gradient
        )
        self.best, self.best_value, self.trial = (
            self.trial,
            objective_value,
            self.trial - step,
        )
        if gradient @ step <= max(1e-3, 1e-9 * objective_value):
            self.best, self.finished = self.trial, True

    @property
    def model(self) -> LinearModel:
        return LinearModel(
            self.best[:-1], float(self.best[-1]), self.passes, self.seconds
        )


def examples_by_space(batch: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield one training set per feature space."""
    for space, group in partition_by_column(batch):
        yield space, to_matrix(group["features"]), group["sar_flag"].to_numpy()


def fit_linear_models(
    df: DataFrame,
    objectives: Mapping[str, Objective],
    extract_examples: ExampleExtractor = examples_by_space,
) -> dict[tuple[Hashable, str], LinearModel]:
    """Fit one model per objective for each training set that ``extract_examples`` yields from ``df``."""
    states: dict[tuple[Hashable, str], _OptimizerState] = {}
    blocks, trials = Blocks(df), None
    while trials is None or trials:
        start_time = time.monotonic()
        results = _evaluate_objectives(blocks, objectives, extract_examples, trials)
        elapsed = time.monotonic() - start_time
        for key, totals in results.items():
            width = math.isqrt(len(totals) - 3) - 1
            states.setdefault(key, _OptimizerState(objectives[key[1]], width)).advance(
                totals, elapsed / len(results)
            )
        trials = {
            key: state.trial for key, state in states.items() if not state.finished
        }
    return {key: state.model for key, state in states.items()}


def _evaluate_objectives(
    blocks: Blocks,
    objectives: Mapping[str, Objective],
    extract_examples: ExampleExtractor,
    trials: Mapping | None,
) -> dict[tuple[Hashable, str], np.ndarray]:
    """Aggregate the row count, positive count, loss, gradient and Hessian at each trial point.

    On the first pass ``trials`` is None and every model is evaluated at zero.
    """

    def evaluate_batch(batch: pa.Table) -> Iterator[tuple[tuple, np.ndarray]]:
        for training_set, vectors, labels in extract_examples(batch):
            active_names = [
                name
                for name in objectives
                if trials is None or (training_set, name) in trials
            ]
            if not active_names:
                continue
            design = np.column_stack([vectors, np.ones(len(labels))])
            sign = 2.0 * labels - 1
            for name in active_names:
                margin = (
                    sign * (design @ trials[training_set, name])
                    if trials
                    else np.zeros(len(labels))
                )
                loss, slope, curvature = objectives[name].loss(margin)
                weighted = design * np.sqrt(curvature)[:, None]
                stats = (
                    [len(labels), labels.sum(), loss.sum()],
                    (sign * slope) @ design,
                    weighted.T @ weighted,
                )
                yield (training_set, name), np.concatenate(stats, axis=None)

    return blocks.sum(evaluate_batch)


def fit_linear(df: DataFrame, objective: Objective = LOGISTIC_OBJECTIVE) -> LinearModel:
    """Fit a single linear classifier, by default a logistic regression."""
    models = fit_linear_models(
        with_default_space(df.select("features", "sar_flag")), {"model": objective}
    )
    return models.get((0, "model"), UNTRAINED_MODEL)
