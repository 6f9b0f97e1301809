import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from alertrisk.queries.maps import (
    alert_embedding,
    class_embedding,
    map_density,
    positive_anchored_embedding,
)
from tests import brute_force
from tests.support import ConcurrentQueryResults, frame


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return ConcurrentQueryResults(
        spark,
        data_dir,
        [alert_embedding, class_embedding, positive_anchored_embedding, map_density],
    )


def test_alert_embedding_preserves_neighbours(results, alerts):
    embedding = results.frame(alert_embedding)
    assert embedding.alert_key.equals(alerts.alert_key)
    reduced, _ = brute_force.components(
        brute_force.min_max_scale(brute_force.zero_filled_matrix(alerts)), 0.9
    )
    assert (
        brute_force.neighbour_preservation(reduced, embedding[["x", "y"]].to_numpy())
        >= 0.5
    )
    class_counts = (
        results.frame(map_density, "sar_flag").groupby("sar_flag").alerts.sum()
    )
    assert class_counts.to_dict() == alerts.sar_flag.value_counts().to_dict()


def test_class_embedding_preserves_neighbours_in_per_class_pca_space(results, alerts):
    cohorts = pd.merge(results.frame(class_embedding), alerts).groupby("sar_flag")
    assert cohorts.size().to_dict() == alerts.sar_flag.value_counts().to_dict() | {
        0: 1500
    }
    for _, cohort in cohorts:
        reduced, _ = brute_force.components(
            brute_force.min_max_scale(brute_force.zero_filled_matrix(cohort)), 0.9
        )
        assert (
            brute_force.neighbour_preservation(reduced, cohort[["x", "y"]].to_numpy())
            >= 0.5
        )


def test_anchored_embedding_uses_pca_space_of_positive_class(results, alerts):
    cohort = pd.merge(results.frame(positive_anchored_embedding), alerts)
    is_positive = (cohort.sar_flag == 1).to_numpy()
    reduced, _ = brute_force.components(
        brute_force.min_max_scale(brute_force.zero_filled_matrix(cohort), is_positive),
        0.9,
        is_positive,
    )
    np.testing.assert_allclose(cohort.norm, np.linalg.norm(reduced, axis=1))
    assert (
        brute_force.neighbour_preservation(reduced, cohort[["x", "y"]].to_numpy())
        >= 0.5
    )
