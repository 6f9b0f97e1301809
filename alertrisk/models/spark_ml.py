"""Adapt Spark ML's gradient-boosted trees and multilayer perceptron to the common model interface."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from alertrisk.functions.draws import DEFAULT_SEED, uniform
from alertrisk.functions.expressions import with_sql_columns
from alertrisk.functions.quasi_newton import minimize
from alertrisk.models.base import ClassCounts, Model
from alertrisk.models.linear import fit_linear
from alertrisk.models.network_loss import network_loss
from alertrisk.session import materialize

# These estimators run hundreds of short jobs, so a task needs a few thousand rows to justify its startup cost.
MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 200_000
# Each task shuffles full histograms for every level of every boosted tree, regardless of its row count.
MAX_BOOSTING_ROWS_PER_TASK = 800_000
# Early stopping: hold out this fraction of rows and check the network's loss on it every ROUNDS_PER_CHECK iterations.
VALIDATION_FRACTION = 0.1
ROUNDS_PER_CHECK = 25
MIN_IMPROVEMENT = 1e-4
# At or above this row count, training the network on packed row blocks outweighs the Python task startup cost.
MIN_PACKED_ROWS = 100_000

ML_COLUMNS = {
    "featuresCol": "ml_vector",
    "labelCol": "sar_flag",
    "predictionCol": "ml_class",
}


@dataclass(frozen=True)
class SparkModel:
    """A fitted Spark ML classifier. For networks, ``watched_losses`` holds the early stopping loss history."""

    fitted: Transformer
    watched_losses: tuple[float, ...] = ()

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(
            rows.withColumn("ml_vector", array_to_vector("features"))
        )
        scored_df = scored_df.withColumn("sar_prob", vector_to_array("probability")[1])
        return scored_df.select(*dict.fromkeys([*rows.columns, "sar_prob"]))


def repartition_for_training(
    rows: DataFrame,
    count: int,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort ``count`` rows by content hash, so that training is independent of input order."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, count // min_rows_per_task), math.ceil(count / max_rows_per_task), 2
    )
    shuffled_df = rows.selectExpr(
        "features", "sar_flag", "xxhash64(*) AS ticket"
    ).repartition(num_partitions, "ticket")
    vector_col = array_to_vector("features").alias("ml_vector")
    return materialize(
        shuffled_df.sortWithinPartitions("ticket").select(vector_col, "sar_flag")
    )


def fit_boosting(
    rows: DataFrame,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
    bins: int = 32,
) -> Model:
    """Fit gradient-boosted trees with log loss, discretising each feature into at most ``bins`` bins."""
    counts = ClassCounts.of(rows)
    if constant_model := counts.constant_model():
        return constant_model
    estimator = GBTClassifier(
        **ML_COLUMNS,
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        maxBins=bins,
        seed=seed,
    )
    return SparkModel(
        estimator.fit(
            repartition_for_training(
                rows, sum(counts), max_rows_per_task=MAX_BOOSTING_ROWS_PER_TASK
            )
        )
    )


def fit_deep_boosting(
    rows: DataFrame, trees: int = 100, seed: int = DEFAULT_SEED
) -> Model:
    """Fit boosted trees with greater depth and a higher learning rate to capture feature interactions."""
    return fit_boosting(rows, trees, depth=6, rate=0.3, seed=seed, bins=256)


def fit_network(
    rows: DataFrame, hidden: int = 100, max_rounds: int = 200, seed: int = DEFAULT_SEED
) -> Model:
    """Fit a multilayer perceptron with one sigmoid hidden layer, stopping early on validation log loss.

    There is no weight penalty, so early stopping is the only regularisation. The checkpoint with the lowest loss
    is returned. If either split would be missing a class, all rows are used for both training and validation.
    """
    counts = ClassCounts.of(rows)
    num_features = rows.selectExpr("max(size(features))").first()[0]
    if not (all(counts) and num_features):
        return counts.constant_model() or fit_linear(rows)
    split_df = with_sql_columns(
        rows, watched=f"{uniform(seed, 'watched', '*')} < {VALIDATION_FRACTION}"
    )
    train_df, validation_df = split_df.where("NOT watched"), split_df.where("watched")
    if not all(
        0 < held_out < total
        for held_out, total in zip(ClassCounts.of(validation_df), counts)
    ):
        train_df = validation_df = rows
    prepared_df, validation_df = repartition_for_training(
        train_df, sum(counts), min_rows_per_task=500
    ), materialize(validation_df)

    network = MultilayerPerceptronClassifier(
        **ML_COLUMNS, layers=[num_features, hidden, 2], seed=seed
    )
    log_loss_sql = "avg(-ln(greatest(if(sar_flag = 1, sar_prob, 1 - sar_prob), 1e-15)))"
    train = _make_network_trainer(network, prepared_df, sum(counts))
    checkpoints = []
    losses = []
    for completed_rounds in range(0, max_rounds, ROUNDS_PER_CHECK):
        checkpoints.append(train(min(ROUNDS_PER_CHECK, max_rounds - completed_rounds)))
        losses.append(
            SparkModel(checkpoints[-1])
            .transform(validation_df)
            .selectExpr(log_loss_sql)
            .first()[0]
        )
        if losses[-1] > min(losses[:-1], default=math.inf) - MIN_IMPROVEMENT:
            break
        network.setInitialWeights(checkpoints[-1].weights)
    return SparkModel(checkpoints[losses.index(min(losses))], tuple(losses))


def _make_network_trainer(
    network: MultilayerPerceptronClassifier, train_df: DataFrame, count: int
) -> Callable[[int], Transformer]:
    """Return a function that trains ``network`` from its initial weights for a given number of iterations.

    ``train_df`` is the output of ``repartition_for_training`` and ``count`` is its approximate row count.
    """
    if count < MIN_PACKED_ROWS:
        return lambda rounds: network.setMaxIter(rounds).fit(train_df)
    loss_fn = network_loss(
        train_df.withColumn("features", vector_to_array("ml_vector")),
        network.getLayers()[1],
    )
    # Fitting with maxIter=0 returns a model with the initial weights, which Spark ML randomises if none are set.
    single_row_df = materialize(train_df.limit(1))

    def train(rounds: int) -> Transformer:
        initial_weights = network.setMaxIter(0).fit(single_row_df).weights.toArray()
        return network.setInitialWeights(
            minimize(loss_fn, initial_weights, rounds)
        ).fit(single_row_df)

    return train
