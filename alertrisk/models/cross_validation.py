"""Fit and score many cross-validation runs in a fixed number of Spark jobs.

Runs with the same fold, feature set and preprocessing recipe share a *feature space*. The recipes for all
spaces are fitted from moments computed in a single pass, each sampler processes all spaces together, and
all linear models are optimized in shared passes over the data.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    map_batches,
    to_lists,
    to_matrix,
)
from alertrisk.functions.draws import DEFAULT_SEED
from alertrisk.functions.expressions import union_by_name
from alertrisk.models.adaboost import fit_adaboost
from alertrisk.models.base import Learner
from alertrisk.models.gaussian import (
    fit_linear_discriminant,
    fit_naive_bayes,
    fit_quadratic_discriminant,
)
from alertrisk.models.kernel_svm import fit_kernel_svm
from alertrisk.models.linear import (
    BUDGETED_LOGISTIC_OBJECTIVE,
    LOGISTIC_OBJECTIVE,
    UNTRAINED_MODEL,
    LinearModel,
    fit_linear_models,
    sigmoid,
)
from alertrisk.models.neighbour_votes import fit_neighbours
from alertrisk.models.packed_examples import pack_examples, unpack_examples
from alertrisk.models.spark_ml import fit_boosting, fit_deep_boosting, fit_network
from alertrisk.models.trees import fit_decision_tree, fit_random_forest
from alertrisk.operators.moments import Moments, compute_moments
from alertrisk.operators.preprocessing import Projection, PreprocessingRecipe
from alertrisk.operators.resampling import Resampler, ResamplingPlan
from alertrisk.session import (
    computed_once,
    run_concurrently,
    materialize,
    get_vector_task_count,
)

LINEAR_MODELS = {
    "LR": LOGISTIC_OBJECTIVE,
    "logistic_regression": LOGISTIC_OBJECTIVE,
    "SGDC": BUDGETED_LOGISTIC_OBJECTIVE,
}
# These models are fitted separately for each run.
OTHER_MODELS: dict[str, Learner] = {
    "adaboost": fit_adaboost,
    "decision_tree": fit_decision_tree,
    "deep_boosting": fit_deep_boosting,
    "gaussian_nb": fit_naive_bayes,
    "gradient_boosting": fit_boosting,
    "knn": fit_neighbours,
    "linear_discriminant": fit_linear_discriminant,
    "mlp": fit_network,
    "quadratic_discriminant": fit_quadratic_discriminant,
    "random_forest": fit_random_forest,
    "rbf_svm": fit_kernel_svm,
}

_PREDICTION_SCHEMA = "run int, alert_key bigint, sar_flag int, sar_prob double"


class FoldRun(NamedTuple):
    """A single model fit, validated on fold ``iter`` and trained on the remaining folds."""

    feature: str
    preprocess: str
    sampling: str
    model: str
    iter: int

    @property
    def space(self) -> tuple[int, str, str]:
        return self.iter, self.feature, self.preprocess


@dataclass(frozen=True)
class Predictions:
    """``sar_prob`` per alert and ``run`` (an index into the list of runs). Training rows are not resampled.

    ``seconds`` holds each run's fit time, plus its share of its sampler's time and of the
    preprocessing time common to all runs.
    """

    validation: DataFrame
    training: DataFrame
    seconds: Mapping[int, float]


@dataclass(frozen=True)
class _FeatureSpace:
    fold: int
    positions: Sequence[int]
    projection: Projection

    @property
    def width(self) -> int:
        return self.projection.apply(np.empty((0, len(self.positions)))).shape[1]


@dataclass(frozen=True)
class _ResampledExamples:
    """The resampled training rows for one sampler and feature space."""

    resampler: Resampler
    plan: ResamplingPlan
    space: int

    @computed_once
    def stored(self) -> DataFrame:
        resampled = self.resampler.training_rows(self.plan).where(
            f"space = {self.space}"
        )
        # An oversampled row must not share its key with the positive row it was generated from.
        key_expr = (
            "if(origin = 'added', xxhash64(alert_key, row_id), alert_key) AS alert_key"
        )
        return materialize(resampled.selectExpr(key_expr, "sar_flag", "features"))


def cross_validate(
    rows: DataFrame,
    runs: Sequence[FoldRun],
    feature_sets: Mapping[str, Sequence[int]],
    recipes: Mapping[str, PreprocessingRecipe],
    seed: int = DEFAULT_SEED,
) -> Predictions:
    """Fit ``runs`` on materialized rows with ``alert_key``, ``sar_flag``, ``fold`` and ``features``.

    ``feature_sets`` maps each feature set name used by the runs to its indices in ``features``.
    """
    unknown_models = {run.model for run in runs} - {*LINEAR_MODELS, *OTHER_MODELS}
    if unknown_models:
        raise ValueError(
            f"unknown models {sorted(unknown_models)}; use any of {(*LINEAR_MODELS, *OTHER_MODELS)}"
        )
    training_sets = _TrainingSets(rows, runs, feature_sets, recipes, seed)
    linear_runs = {
        run_id: run for run_id, run in enumerate(runs) if run.model in LINEAR_MODELS
    }
    fit_tasks = (
        [partial(training_sets.fit_together, linear_runs)] if linear_runs else []
    )
    fit_tasks += [
        partial(training_sets.fit_alone, run_id, run)
        for run_id, run in enumerate(runs)
        if run_id not in linear_runs
    ]
    results = run_concurrently(rows.sparkSession, fit_tasks)
    seconds = {
        run_id: fit_time + training_sets.seconds(runs[run_id])
        for result in results
        for run_id, fit_time in result.seconds.items()
    }
    return Predictions(
        union_by_name(result.validation for result in results),
        union_by_name(result.training for result in results),
        seconds,
    )


class _TrainingSets:
    """Preprocessed and resampled training data for every feature space and sampler used by the given runs."""

    def __init__(
        self,
        rows: DataFrame,
        runs: Sequence[FoldRun],
        feature_sets: Mapping[str, Sequence[int]],
        recipes: Mapping[str, PreprocessingRecipe],
        seed: int,
    ):
        start_time = time.monotonic()
        moments_by_fold = compute_moments(rows, by="fold")
        self._alerts = sum(moments.rows for moments in moments_by_fold.values())
        self._numbers = {
            key: space_id
            for space_id, key in enumerate(sorted({run.space for run in runs}))
        }
        self._spaces = [
            _fit_feature_space(
                moments_by_fold, fold, feature_sets[feature], recipes[recipe]
            )
            for fold, feature, recipe in self._numbers
        ]
        # Each input row expands to one row per feature space, so size the partitions by output volume.
        value_count = self._alerts * sum(space.width for space in self._spaces)
        self._rows = materialize(
            rows.repartition(
                get_vector_task_count(rows.sparkSession, value_count), "alert_key"
            )
        )
        self._resampler = Resampler(
            materialize(_project_rows(self._rows, self._spaces, held_out=False)),
            seed=seed,
        )
        self._shared_seconds = (time.monotonic() - start_time) / len(runs)
        self._runs_per_sampler = Counter(run.sampling for run in runs)
        self._samplers = sorted(self._runs_per_sampler)
        timed_plans = run_concurrently(
            rows.sparkSession,
            [partial(self._timed_plan, name) for name in self._samplers],
        )
        self._plans, self._sampler_seconds = zip(*timed_plans)
        self._examples = {
            (space_id, sampler_id): _ResampledExamples(
                self._resampler, self._plans[sampler_id], space_id
            )
            for space_id, sampler_id in map(self._locate, runs)
        }

    def _timed_plan(self, sampler: str) -> tuple[ResamplingPlan, float]:
        start_time = time.monotonic()
        return self._resampler.plan(sampler), time.monotonic() - start_time

    def seconds(self, run: FoldRun) -> float:
        """Return a run's share of the time spent preparing its training set."""
        return (
            self._shared_seconds
            + self._sampler_seconds[self._locate(run)[1]]
            / self._runs_per_sampler[run.sampling]
        )

    def fit_together(self, runs: Mapping[int, FoldRun]) -> Predictions:
        """Fit linear model runs, keyed by run id, in shared passes over the data."""
        examples = pack_examples(
            self._resampler.rows, self._plans, len(self._spaces), self._alerts
        )
        objectives = {run.model: LINEAR_MODELS[run.model] for run in runs.values()}
        fitted_models = fit_linear_models(examples, objectives, unpack_examples)
        models_by_space: list[dict[int, LinearModel]] = [{} for _ in self._spaces]
        for run_id, run in runs.items():
            models_by_space[self._numbers[run.space]][run_id] = fitted_models.get(
                (self._locate(run), run.model), UNTRAINED_MODEL
            )
        scored_splits = (
            _score_linear_models(self._rows, self._spaces, models_by_space, held_out)
            for held_out in (True, False)
        )
        return Predictions(
            *scored_splits,
            {
                run_id: model.seconds
                for models in models_by_space
                for run_id, model in models.items()
            },
        )

    def fit_alone(self, run_id: int, run: FoldRun) -> Predictions:
        """Fit one ``OTHER_MODELS`` run on the resampled rows shared by runs with the same space and sampler."""
        start_time, (space_id, sampler_id) = time.monotonic(), self._locate(run)
        model = OTHER_MODELS[run.model](self._examples[space_id, sampler_id].stored())
        splits = (
            _project_rows(self._rows, [self._spaces[space_id]], held_out).drop("space")
            for held_out in (True, False)
        )
        columns = (f"{run_id} AS run", "alert_key", "sar_flag", "sar_prob")
        scored_splits = [
            model.transform(split).selectExpr(*columns) for split in splits
        ]
        return Predictions(*scored_splits, {run_id: time.monotonic() - start_time})

    def _locate(self, run: FoldRun) -> tuple[int, int]:
        return self._numbers[run.space], self._samplers.index(run.sampling)


def _fit_feature_space(
    moments_by_fold: Mapping[int, Moments],
    fold: int,
    feature_indices: Sequence[int],
    recipe: PreprocessingRecipe,
) -> _FeatureSpace:
    training_moments = [
        moments
        for other_fold, moments in sorted(moments_by_fold.items())
        if other_fold != fold
    ]
    if not training_moments:
        return _FeatureSpace(fold, feature_indices, Projection())
    return _FeatureSpace(
        fold,
        feature_indices,
        recipe.from_moments(
            reduce(Moments.merged, training_moments).of_features(feature_indices)
        ),
    )


def _project_batch(
    batch: pa.Table, spaces: Sequence[_FeatureSpace], held_out: bool
) -> Iterator[tuple[int, Columns, np.ndarray]]:
    """Yield each space's id with the keys, labels and preprocessed vectors of its validation or training rows."""
    vectors = to_matrix(batch["features"])
    folds = batch["fold"].to_numpy()
    for space_id, space in enumerate(spaces):
        mask = (folds == space.fold) == held_out
        labels = get_arrow_columns(batch.select(["alert_key", "sar_flag"]).filter(mask))
        yield space_id, labels, space.projection.apply(
            vectors[np.ix_(mask, space.positions)]
        )


def _project_rows(
    rows: DataFrame, spaces: Sequence[_FeatureSpace], held_out: bool
) -> DataFrame:
    def expand_batch(batch: pa.Table) -> Iterator[Columns]:
        for space_id, labels, vectors in _project_batch(batch, spaces, held_out):
            yield {
                **labels,
                "space": np.full(len(vectors), space_id),
                "features": to_lists(vectors),
            }

    return map_batches(
        rows,
        expand_batch,
        "space int, alert_key bigint, sar_flag int, features array<double>",
    )


def _score_linear_models(
    rows: DataFrame,
    spaces: Sequence[_FeatureSpace],
    models_by_space: Sequence[dict],
    held_out: bool,
) -> DataFrame:
    def score_batch(batch: pa.Table) -> Iterator[Columns]:
        for space_id, labels, vectors in _project_batch(batch, spaces, held_out):
            for run_id, model in models_by_space[space_id].items():
                yield {
                    **labels,
                    "run": np.full(len(vectors), run_id),
                    "sar_prob": sigmoid(model.decision(vectors)),
                }

    return map_batches(rows, score_batch, _PREDICTION_SCHEMA)
