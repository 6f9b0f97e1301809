from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from alertrisk.models.cross_validation import FoldRun, cross_validate
from alertrisk.operators.preprocessing import PreprocessingRecipe
from alertrisk.operators.resampling import SAMPLERS, Resampler
from alertrisk.session import run_concurrently
from tests import brute_force
from tests.support import frame, to_matrix, create_vectors_df


def test_batched_runs_match_separate_fits_on_resampled_data(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(240, 4))
    folds = np.arange(240, dtype=np.int32) % 3
    df = create_vectors_df(
        spark, vectors, vectors[:, 0] + rng.normal(size=240) > 1.2, fold=folds
    )
    runs = [
        FoldRun("some", "raw", sampler, "LR", fold)
        for fold in (0, 1)
        for sampler in SAMPLERS
    ]
    predictions = cross_validate(
        df, runs, {"some": [0, 1, 2]}, {"raw": PreprocessingRecipe((), None)}
    )
    scores = frame(predictions.validation.union(predictions.training))
    assert (frame(predictions.validation.where("run = 0")).alert_key % 3 == 0).all()

    resampler = Resampler(
        df.where("fold != 1").selectExpr(
            "alert_key", "sar_flag", "slice(features, 1, 3) AS features"
        )
    )
    resampled = run_concurrently(
        spark,
        [
            lambda n=name: frame(resampler.training_rows(resampler.plan(n)))
            for name in SAMPLERS
        ],
    )
    for run_index, training in enumerate(resampled, len(SAMPLERS)):
        expected = brute_force.logistic_probabilities(
            to_matrix(training.features), training.sar_flag.values, vectors[:, :3]
        )
        np.testing.assert_allclose(
            scores.sar_prob[scores.run == run_index],
            expected,
            rtol=2e-3,
            err_msg=runs[run_index],
        )


def test_unknown_model_raises_value_error(spark):
    with pytest.raises(ValueError, match="guesswork"):
        cross_validate(
            spark.range(1), [FoldRun("D", "minmax", "smote", "guesswork", 0)], {}, {}
        )
