import numpy as np
import pytest

from alertrisk.functions import batches
from alertrisk.models.scorer import Scorer
from alertrisk.operators.clipping import exact_percentiles, fit_clip_bounds
from alertrisk.operators.moments import compute_moments
from alertrisk.operators.preprocessing import STANDARD, PreprocessingRecipe, fit_scaler
from alertrisk.queries.preprocessing import (
    pca_by_variance,
    preprocess_fit_apply,
    winsor_bounds_approx,
)
from alertrisk.sources.store import VersionedTableStore
from tests import brute_force
from tests.support import ConcurrentQueryResults, frame, to_matrix, create_vectors_df


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return ConcurrentQueryResults(
        spark, data_dir, [pca_by_variance, preprocess_fit_apply, winsor_bounds_approx]
    )


def test_clip_bounds_are_interpolated(spark):
    df = create_vectors_df(spark, [[1], [2], [3], [4], [100]])
    np.testing.assert_allclose(
        to_matrix(frame(fit_clip_bounds(df).transform(df)).features).ravel(),
        [1.2, 2, 3, 4, 61.6],
    )


@pytest.mark.parametrize("count", [1, 2, 30_011])
def test_exact_percentiles_with_heavy_ties(spark, count):
    rng = np.random.default_rng(0)
    samples = rng.standard_cauchy(count)
    vectors = np.column_stack(
        [
            samples,
            samples * (rng.random(count) < 0.1),
            rng.integers(0, 20, count),
            np.ones(count),
        ]
    )
    probabilities = [0.0, 0.05, 0.9, 1.0]
    actual = exact_percentiles(create_vectors_df(spark, vectors), probabilities)
    np.testing.assert_allclose(
        actual, np.quantile(vectors, probabilities, axis=0).T, atol=1e-12
    )


def test_tree_aggregation_of_moments_preserves_precision(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 2)
    vectors = 1e9 + np.random.default_rng(1).normal(size=(200, 3))
    df = (
        create_vectors_df(spark, vectors, np.arange(200) % 2)
        .repartition(7)
        .checkpoint()
    )
    positive_moments = compute_moments(df, by="sar_flag")[1]
    assert positive_moments.rows == 100
    np.testing.assert_allclose(
        positive_moments.scatter / 99, np.cov(vectors[1::2].T), atol=1e-5
    )


def test_map_batches_returns_all_rows_when_output_exceeds_buffer(spark, monkeypatch):
    monkeypatch.setattr(batches, "HELD_OUTPUT_BYTES", 100_000)
    tripled_df = batches.map_batches(
        spark.range(0, 25_000, 1, 1),
        lambda batch: [{"id": batch["id"]}] * 3,
        "id bigint",
    )
    assert tripled_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        75_000,
        25_000,
    )


def test_constant_features_and_empty_training_sets(spark):
    df = create_vectors_df(spark, [[0.1, 7]] * 3)
    assert (
        to_matrix(frame(fit_scaler(df, STANDARD).transform(df)).features).tolist()
        == [[0, 0]] * 3
    )
    empty_df = df.where("alert_key < 0")
    for fitted in (
        fit_scaler(empty_df),
        fit_clip_bounds(empty_df),
        fit_clip_bounds(empty_df, exact=False),
    ):
        assert fitted.transform(df) is df
    for train_df in (df, empty_df):
        assert to_matrix(
            frame(PreprocessingRecipe().fit(train_df).transform(df)).features
        ).shape == (3, 0)


def test_fitted_stages_save_load_round_trip(spark, tmp_path):
    df = create_vectors_df(spark, np.random.default_rng(2).normal(size=(50, 4)))
    store = VersionedTableStore(spark, str(tmp_path))
    original = Scorer(
        list("abcd"), fit_clip_bounds(df, exact=False), PreprocessingRecipe().fit(df)
    )
    original.save(store)
    before, after = (
        to_matrix(frame(scorer.prepare(df)).features)
        for scorer in (original, Scorer.load(store))
    )
    np.testing.assert_allclose(after, before, atol=1e-14)


def test_pca_components_match_svd(results, alerts):
    expected, variance_ratios = brute_force.components(
        brute_force.min_max_scale(brute_force.zero_filled_matrix(alerts)), 0.9
    )
    actual = results.frame(pca_by_variance, "alert_key", "component")
    np.testing.assert_allclose(actual.value, expected.ravel(), atol=1e-8)
    np.testing.assert_allclose(
        actual.variance_share, np.tile(variance_ratios, len(alerts))
    )


@pytest.mark.parametrize("recipe", ["minmax", "standard", "minmax_standard"])
def test_recipes_fit_on_labelled_alerts_only(results, alerts, recipe):
    is_labelled = (alerts.sar_flag < 2).to_numpy()
    vectors = brute_force.min_max_scale(
        brute_force.zero_filled_matrix(alerts), is_labelled
    )
    if recipe != "minmax":
        std = vectors[is_labelled].std(axis=0)
        vectors /= np.where(std > 0, std, 1)
    expected, _ = brute_force.components(
        vectors, 0.99999 if recipe == "minmax" else 0.9, is_labelled
    )
    actual = results.frame(preprocess_fit_apply).query("preprocess == @recipe")
    assert set(actual.width) == {expected.shape[1]}
    np.testing.assert_allclose(
        np.abs(to_matrix(actual.components)), np.abs(expected), atol=1e-6
    )
    np.testing.assert_allclose(actual.norm, np.linalg.norm(expected, axis=1))


def test_approximate_bounds_are_within_rank_error_tolerance(results, alerts):
    sorted_values = np.sort(
        brute_force.zero_filled_matrix(alerts[alerts.sar_flag < 2]), axis=0
    )
    actual = results.frame(winsor_bounds_approx, "feature")
    assert set(actual.alerts) == {len(sorted_values)}
    for quantile, bound in ((0.05, actual.lower_bound), (0.9, actual.upper_bound)):
        assert (
            bound
            >= sorted_values[int((quantile - 0.001) * len(sorted_values)) - 1] - 1e-6
        ).all()
        assert (
            bound
            <= sorted_values[int((quantile + 0.001) * len(sorted_values)) + 1] + 1e-6
        ).all()
