import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from alertrisk.functions.batches import Blocks
from alertrisk.models import spark_ml
from tests.support import frame, create_vectors_df


def test_network_trained_on_packed_rows_matches_spark_ml(spark, monkeypatch):
    rng = np.random.default_rng(41)
    iteration_counts = []
    original_fit = MultilayerPerceptronClassifier.fit
    points = rng.normal(size=(100_000, 3))
    df = create_vectors_df(
        spark,
        points,
        points[:, 0] * points[:, 1] + points[:, 2] + rng.normal(size=len(points)) > 1,
    )

    def fit_spy(estimator, training_df):
        iteration_counts.append(estimator.getMaxIter())
        return original_fit(estimator, training_df)

    def fit_and_score():
        return frame(
            spark_ml.fit_network(df, max_rounds=8).transform(
                df.where("alert_key < 500")
            )
        ).sar_prob

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", fit_spy)
    monkeypatch.setattr(spark_ml, "ROUNDS_PER_CHECK", 4)
    packed_scores = fit_and_score()
    assert sum(iteration_counts) == 0
    monkeypatch.setattr(spark_ml, "MIN_PACKED_ROWS", len(points) + 1)
    np.testing.assert_allclose(packed_scores, fit_and_score(), atol=1e-4)
    assert sum(iteration_counts) == 8


def test_only_last_block_of_a_task_contains_a_partial_batch(spark):
    blocks = Blocks(spark.range(0, 25_001, 1, 1), multiple=128)
    block_sizes = blocks.sum(lambda block: [(block["id"][0].as_py(), len(block))])
    assert (
        len(block_sizes) > 1
        and sum(block_sizes.values()) == 25_001
        and all(offset % 128 == 0 for offset in block_sizes)
    )
