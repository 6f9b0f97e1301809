import numpy as np
import pytest
from alertrisk.models.linear import Objective, fit_linear, squared_hinge
from tests import brute_force
from tests.support import compute_reference_features, frame, create_vectors_df


@pytest.fixture(scope="module")
def fitted():
    """Hold the models fitted by the ``results`` queries, keyed by learner name."""
    return {}


@pytest.fixture(scope="module")
def alerts(large_dir):
    return compute_reference_features(large_dir)


@pytest.fixture(scope="module")
def training(alerts):
    return ((alerts.sar_flag < 2) & (alerts.day < 333)).to_numpy()


@pytest.fixture(scope="module")
def scaled(alerts, training):
    return brute_force.min_max_scale(brute_force.zero_filled_matrix(alerts), training)


def test_squared_hinge_fit_reaches_soft_margin_optimum(spark):
    model = fit_linear(
        create_vectors_df(spark, [[-1], [1], [9]], [0, 1, 1]), Objective(squared_hinge)
    )
    assert [*model.weights, model.intercept] == pytest.approx([0.8, 0], abs=1e-6)
