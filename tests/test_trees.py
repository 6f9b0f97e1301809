from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from alertrisk.functions import split_statistics
from alertrisk.functions.batches import from_block, map_batches
from alertrisk.functions.draws import (
    DEFAULT_SEED,
    poisson_bootstrap_counts,
    random_key_expr,
)
from alertrisk.functions.sparse_rows import from_sparse, to_sparse
from alertrisk.functions.split_statistics import (
    MAX_THRESHOLDS,
    sample_distinct_values,
    histogram,
    merge_partial_histograms,
    sum_partial_histograms,
    tally,
)
from alertrisk.functions.tree_growth import TreeBuilder, find_leaves
from alertrisk.models import tree_shards, trees, trunks
from alertrisk.models.persistence import load_model, save_model
from alertrisk.models.trees import fit_decision_tree, fit_random_forest
from alertrisk.sources.store import VersionedTableStore
from tests import brute_force
from tests.support import compute_reference_features, frame, create_vectors_df


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the number of training rows in each group passed to a task."""
    sizes = Counter()
    original_map_groups = trees.map_groups

    def count_rows(batch):
        yield {
            "lot": batch["lot"],
            "rows": [len(from_block(block)) for block in batch["block"]],
        }

    def spy_map_groups(blocks_df, *args):
        sizes.update(
            dict(
                map_batches(blocks_df, count_rows, "lot int, rows int")
                .groupBy("lot")
                .sum("rows")
                .collect()
            )
        )
        return original_map_groups(blocks_df, *args)

    monkeypatch.setattr(trees, "map_groups", spy_map_groups)
    return sizes


def traverse_tree(nodes, root, vectors, root_mask):
    """Return every node in breadth-first order, with its depth and a mask of the rows that reach it."""
    queue = [(nodes[root], 0, root_mask)]
    for node, depth, mask in queue:
        if node["left"] >= 0:
            goes_left = vectors[:, node["feature"]] <= node["threshold"]
            queue += [
                (nodes[node["left"]], depth + 1, mask & goes_left),
                (nodes[node["left"] + 1], depth + 1, mask & ~goes_left),
            ]
    return queue


def assert_splits_minimize_impurity(nodes, vectors, labels, weights):
    def impurity(*child_masks):
        class_counts = [
            np.bincount(labels[child_mask], weights[child_mask], 2)
            for child_mask in child_masks
        ]
        return sum(counts.prod() / counts.sum() for counts in class_counts)

    for node, _, mask in traverse_tree(nodes, 0, vectors, weights > 0):
        assert node["share"] == pytest.approx(
            np.average(labels[mask], weights=weights[mask])
        )
        if node["left"] >= 0:
            splits = [
                column <= value
                for column in vectors.T
                for value in np.unique(column[mask])[:-1]
            ]
            goes_left = vectors[:, node["feature"]] <= node["threshold"]
            assert impurity(mask & goes_left, mask & ~goes_left) == pytest.approx(
                min(impurity(mask & s, mask & ~s) for s in splits)
            )
    assert (nodes["share"][find_leaves(nodes, 0, vectors)] == labels)[weights > 0].all()


def test_splits_minimize_gini_impurity():
    rng = np.random.default_rng(14)
    vectors = rng.integers(0, 4, (300, 14)) / 3
    labels = rng.integers(0, 2, 300)
    weights = rng.integers(0, 4, 300)
    assert_splits_minimize_impurity(
        TreeBuilder(vectors, labels).grow(weights, rng, per_split=14),
        vectors,
        labels,
        weights,
    )


def test_histogram_splits_minimize_gini_impurity(spark, group_sizes):
    rng = np.random.default_rng(16)
    vectors = rng.integers(0, 4, (400, 14)) / 3
    labels = rng.integers(0, 2, 400)
    tree = fit_decision_tree(create_vectors_df(spark, vectors, labels), branch_rows=40)
    assert_splits_minimize_impurity(tree.nodes, vectors, labels, np.ones(400))
    assert max(group_sizes.values()) <= 40


def test_each_tree_matches_bootstrap_positive_rates_up_to_max_depth(spark):
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(600, 9))
    labels = rng.integers(0, 2, 600)
    df = create_vectors_df(spark, vectors, labels)
    forest = fit_random_forest(df, trees=5, depth=6, branch_rows=100)
    random_keys = frame(
        df.selectExpr(
            "alert_key", f"{random_key_expr(DEFAULT_SEED, 'trees', '*')} AS ticket"
        )
    ).ticket.values
    bootstrap_counts = np.array(
        [poisson_bootstrap_counts(random_keys, tree_id) for tree_id in range(5)]
    )
    assert [bootstrap_counts.mean(), bootstrap_counts.var()] == pytest.approx(
        [1, 1], abs=0.1
    )
    assert np.abs(np.corrcoef(bootstrap_counts) - np.eye(5)).max() < 0.15
    for root, weights in zip(forest.roots, bootstrap_counts):
        for node, depth, mask in traverse_tree(
            forest.nodes, root, vectors, weights > 0
        ):
            assert node["share"] == pytest.approx(
                np.average(labels[mask], weights=weights[mask])
            )
            assert (node["left"] >= 0) == (0 < node["share"] < 1 and depth < 6)


@pytest.mark.parametrize("width", [0, 1, 8, 13, 144])
def test_sparse_round_trip_is_lossless(width):
    rng = np.random.default_rng(31)
    vectors = rng.normal(size=(90, width)) * (
        rng.random((90, width)) < np.repeat([0, 0.1, 1], 30)[:, None]
    )
    sparse = to_sparse(vectors)
    indices = rng.integers(0, 90, 200)
    assert np.array_equal(
        from_sparse(pa.concat_tables(map(sparse.take, np.split(indices, 4))), width),
        vectors[indices],
    )
    assert width < 144 or sparse.nbytes < vectors.nbytes / 2


def test_thresholds_are_independent_of_partitioning():
    rng = np.random.default_rng(18)
    values = rng.normal(size=(2, 9000)) * (rng.random(9000) < [[0.1], [0.01]])
    random_keys = rng.permutation(9000)
    partials = [
        sample_distinct_values(values[:, part], random_keys[part])
        for part in np.split(np.arange(9000), [10, 4000])
    ]
    thresholds, _ = sample_distinct_values(*map(np.hstack, zip(*partials)))
    assert (thresholds == sample_distinct_values(values, random_keys)[0]).all()
    assert len(set(thresholds[0])) == MAX_THRESHOLDS and set(thresholds[1]) == {
        *values[1],
        np.inf,
    }


def test_duplicate_vectors_form_one_leaf_without_grouping_into_one_task(
    spark, group_sizes
):
    """Two rows are so close to the duplicates that thresholds sampled from all rows cannot separate them."""
    rng = np.random.default_rng(19)
    values = np.concatenate([np.zeros(1500), [-1e-9, -2e-9], 1 + rng.random(3000)])
    labels = np.concatenate([np.arange(1500) % 3 == 0, [1, 1], np.zeros(3000)])
    df = create_vectors_df(spark, values[:, None], labels)
    scores = frame(fit_decision_tree(df, branch_rows=200).transform(df))
    assert (
        scores.sar_prob.tolist() == [1 / 3] * 1500 + [1, 1] + [0] * 3000
        and not group_sizes
    )


def test_empty_feature_vectors_predict_base_rate(spark):
    df = create_vectors_df(spark, np.zeros((40, 0)), np.arange(40) < 10)
    for branch_rows in (5, 50):
        assert set(
            frame(fit_decision_tree(df, branch_rows=branch_rows).transform(df)).sar_prob
        ) == {0.25}


@pytest.mark.parametrize(
    ("fit", "least_auc"), [(fit_decision_tree, 0.57), (fit_random_forest, 0.75)]
)
def test_group_sizes_stay_within_row_limit_on_real_alerts(
    spark, large_dir, group_sizes, fit, least_auc
):
    alerts = compute_reference_features(large_dir).query("sar_flag < 2")
    vectors = brute_force.zero_filled_matrix(alerts)
    labels = alerts.sar_flag.values
    is_train = alerts.day.values < 333
    model = fit(
        create_vectors_df(spark, vectors[is_train], labels[is_train]), branch_rows=2_000
    )
    assert max(group_sizes.values()) <= 2_000 < is_train.sum() / 10
    scores = frame(model.transform(create_vectors_df(spark, vectors))).sar_prob
    assert brute_force.auc(scores[is_train], labels[is_train]) >= 0.95
    assert brute_force.auc(scores[~is_train], labels[~is_train]) >= least_auc
    if fit is fit_decision_tree:
        labels_by_vector = pd.Series(labels[is_train]).groupby(
            np.unique(vectors[is_train], axis=0, return_inverse=True)[1]
        )
        np.testing.assert_allclose(scores[is_train], labels_by_vector.transform("mean"))


def test_max_rows_preserves_class_proportions_and_scores_all_rows(spark):
    df = create_vectors_df(spark, np.zeros((1000, 2)), np.arange(1000) % 100 < 13)
    scores = frame(fit_decision_tree(df, max_rows=50).transform(df))
    assert len(scores) == 1000 and set(scores.sar_prob) == {6 / 49}


def test_forest_scores_are_unchanged_by_row_order_and_save_load(spark, tmp_path):
    rng = np.random.default_rng(15)
    df = create_vectors_df(spark, rng.normal(size=(200, 9)), rng.random(200) < 0.3)
    store = VersionedTableStore(spark, str(tmp_path))
    save_model(store, "forest", fit_random_forest(df, trees=7, branch_rows=60))
    refitted = fit_random_forest(
        df.repartition(3).checkpoint(), trees=7, branch_rows=60
    )
    assert frame(load_model(store, "forest").transform(df)).sar_prob.equals(
        frame(refitted.transform(df)).sar_prob
    )


def test_tree_grows_beyond_mllib_depth_limit(spark):
    """Each positive row has its own one-hot feature, so a split can isolate only one of them."""
    df = create_vectors_df(spark, np.eye(200)[:, :45], np.arange(200) < 45)
    scores = frame(fit_decision_tree(df).transform(df))
    assert (
        scores.sar_prob.tolist() == scores.sar_flag.tolist()
        and scores.leaf.nunique() == 46
    )


def test_partial_histograms_sum_to_full_histogram_and_are_bounded_by_input_size():
    rng = np.random.default_rng(26)
    bins, weights, labels = (
        rng.integers(0, 256, (12, 9000), np.uint8),
        *rng.integers([1, 0], [17, 2], (9000, 2)).T,
    )
    full_histogram = histogram(bins, weights, labels)
    partitions = np.split(np.arange(9000), [1, 40, 2673, 5307])
    partials = [
        tally(bins[:, part], weights[part], labels[part]) for part in partitions
    ]
    assert [len(payload) for payload in partials] == [
        min(14 * len(part), full_histogram.nbytes) for part in partitions
    ]
    for count in range(1, 6):
        merged = merge_partial_histograms(partials[:count], 12)
        assert (
            len(merged) <= full_histogram.nbytes
            and (
                sum_partial_histograms([merged, *partials[count:]], 12)
                == full_histogram
            ).all()
        )


def test_multi_stage_histogram_aggregation_produces_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(27)
    df = create_vectors_df(spark, rng.normal(size=(500, 9)), rng.random(500) < 0.3)
    monkeypatch.setattr(trees, "_ROWS_PER_TASK", 100)
    baseline = fit_random_forest(df, trees=3, depth=2, branch_rows=1)
    monkeypatch.setattr(trunks, "MERGE_FAN_IN", 2)
    assert (
        fit_random_forest(df, trees=3, depth=2, branch_rows=1).nodes.tolist()
        == baseline.nodes.tolist()
    )


@pytest.fixture(scope="module")
def crowded_rows(spark):
    """Return skewed training data in which a third of the rows have the same feature vector."""
    rng = np.random.default_rng(28)
    vectors = rng.normal(size=(900, 4)) * (np.arange(900) % 3 > 0)[:, None]
    return create_vectors_df(spark, vectors, vectors[:, 0] + rng.normal(size=900) > 0.5)


@pytest.mark.parametrize(
    "fit",
    [fit_decision_tree, partial(fit_random_forest, trees=6)],
    ids=["tree", "forest"],
)
def test_sharded_model_matches_unsharded_scores_after_save_load(
    spark, crowded_rows, tmp_path, fit
):
    store = VersionedTableStore(spark, str(tmp_path))
    unsharded = fit(crowded_rows, branch_rows=500)
    save_model(store, "trees", fit(crowded_rows, branch_rows=500, shard_bytes=4_000))
    sharded = load_model(store, "trees")
    assert (
        len(set(sharded.trunks["shard"])) > 1
        and len(sharded.trunks) < len(unsharded.nodes) / 5
    )

    expected = frame(unsharded.transform(crowded_rows))
    actual = frame(sharded.transform(crowded_rows))
    assert list(actual) == list(expected) and actual.sar_prob[::3].nunique() == 1
    np.testing.assert_allclose(actual.sar_prob, expected.sar_prob, rtol=1e-14)
    if fit is fit_decision_tree:
        assert (pd.factorize(actual.leaf)[0] == pd.factorize(expected.leaf)[0]).all()


def test_hot_shards_are_replicated_and_rows_are_routed_once_per_shard(
    crowded_rows, monkeypatch
):
    forest = fit_random_forest(crowded_rows, trees=20, shard_bytes=40_000)
    original_map_cogroups = tree_shards.map_cogroups
    group_stats = []

    def spy_map_cogroups(routed_df, replicas_df, keys, *args):
        sizes_df = (
            replicas_df.selectExpr(*keys, "octet_length(nodes) AS size")
            .groupBy(*keys)
            .sum("size")
        )
        group_stats.extend(
            routed_df.groupBy(*keys).count().join(sizes_df, keys).drop(*keys).collect()
        )
        return original_map_cogroups(routed_df, replicas_df, keys, *args)

    monkeypatch.setattr(tree_shards, "map_cogroups", spy_map_cogroups)
    assert (
        replace(forest, visitors_per_server=200)
        .transform(crowded_rows.union(crowded_rows))
        .count()
        == 1800
    )
    (row_counts, byte_sizes), num_shards = zip(*group_stats), len(
        set(forest.trunks["shard"])
    )
    assert (
        max(row_counts) < 260
        and max(byte_sizes) <= 40_000
        and sum(row_counts) == 1800 * num_shards
        and 1 < num_shards < 6
    )
    assert forest.transform(crowded_rows.where("alert_key < 0")).count() == 0


def test_block_size_increases_before_block_count(spark, monkeypatch):
    block_counts = []
    original_grow_trunks = trees.grow_trunks
    rng = np.random.default_rng(32)

    def spy_grow_trunks(blocks, params):
        block_counts.append(blocks.sum(lambda block: [(0, 1)])[0])
        return original_grow_trunks(blocks, params)

    monkeypatch.setattr(trees, "grow_trunks", spy_grow_trunks)
    fit_decision_tree(
        create_vectors_df(
            spark, rng.normal(size=(60_000, 2)), rng.random(60_000) < 0.3
        ),
        depth=1,
    )
    assert block_counts == [spark.sparkContext.defaultParallelism]


def test_training_subtrees_in_batches_produces_same_forest(crowded_rows, monkeypatch):
    baseline = fit_random_forest(crowded_rows, trees=8)
    batch_sizes = []
    original_map_groups = trees.map_groups

    def spy_map_groups(blocks_df, *args):
        batch_sizes.append(
            sum(len(from_block(block)) for block in blocks_df.toArrow()["block"])
        )
        return original_map_groups(blocks_df, *args)

    monkeypatch.setattr(trees, "map_groups", spy_map_groups)
    monkeypatch.setattr(trees, "_COPIES_PER_WAVE", 2_500)
    assert (
        fit_random_forest(crowded_rows, trees=8).nodes.tolist()
        == baseline.nodes.tolist()
    )
    assert max(batch_sizes) <= 2_500 < sum(batch_sizes)


def test_driver_collects_ranges_for_candidate_features_only(spark, monkeypatch):
    ranges = []
    original_measure = trunks._measure_ranges
    vectors = np.zeros((200, 100))
    vectors[:, 7] = np.arange(200)
    monkeypatch.setattr(
        trunks,
        "_measure_ranges",
        lambda *args: ranges.append(original_measure(*args)) or ranges[-1],
    )
    forest = fit_random_forest(
        create_vectors_df(spark, vectors, vectors[:, 7] >= 120),
        trees=4,
        depth=1,
        branch_rows=20,
    )
    assert {
        np.size(leaf_ranges) for level in ranges for leaf_ranges in level.values()
    } == {3}
    assert set(forest.nodes["feature"][forest.roots]) == {7} and set(
        forest.nodes["share"][4:]
    ) == {0, 1}


def test_small_partial_histograms_are_aggregated_in_one_call(monkeypatch):
    rng, calls = np.random.default_rng(34), []
    bins = rng.integers(0, 256, (3, 400), np.uint8)
    weights = rng.integers(1, 17, 400)
    labels = rng.integers(0, 2, 400)
    partials = [
        tally(bins[:, part], weights[part], labels[part])
        for part in np.split(np.arange(400), 40)
    ]
    monkeypatch.setattr(
        split_statistics,
        "histogram",
        lambda *args: calls.append(args) or histogram(*args),
    )
    expected = [
        [
            np.bincount(feature_bins, row_weights, MAX_THRESHOLDS + 1)
            for feature_bins in bins
        ]
        for row_weights in (None, weights, weights * labels)
    ]
    assert (
        np.array_equal(sum_partial_histograms(partials, 3), expected)
        and len(calls) == 1
    )


def test_tree_builder_sorts_only_nonzero_values(monkeypatch):
    rng = np.random.default_rng(35)
    sort_sizes = []
    original_unique = np.unique
    vectors = rng.integers(-3, 4, (300, 6)) / 3 * (rng.random((300, 6)) < 0.3)
    labels = (vectors.sum(axis=1) < -0.1).astype(int)
    weights = np.ones(300, int)
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "unique",
            lambda values, **kwargs: sort_sizes.append(len(values))
            or original_unique(values, **kwargs),
        )
        builder = TreeBuilder(vectors, labels)
    assert sum(sort_sizes) == np.count_nonzero(vectors) + 6
    assert_splits_minimize_impurity(
        builder.grow(weights, rng, per_split=6), vectors, labels, weights
    )


def test_thresholds_are_sampled_from_all_rows_without_full_sort(monkeypatch):
    rng = np.random.default_rng(36)
    sort_sizes = []
    original_lexsort = np.lexsort
    values = rng.normal(size=(3, 50_000)) * (
        rng.random(50_000) < [[1], [0.01], [0.001]]
    )
    random_keys = rng.permutation(50_000)
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    for feature_values, thresholds in zip(
        values[:, np.argsort(random_keys)],
        sample_distinct_values(values, random_keys)[0],
    ):
        assert thresholds[thresholds < np.inf].tolist() == sorted(
            pd.unique(feature_values)[:MAX_THRESHOLDS]
        )
    assert max(sort_sizes) < 5_000


def test_decision_tree_is_not_capped_by_forest_row_limit(spark, monkeypatch):
    num_rows = trees.MAX_TRAINING_ROWS + 2
    train_counts = []
    monkeypatch.setattr(
        trees, "_grow", lambda train_df, *_: train_counts.append(train_df.count())
    )
    fit_decision_tree(
        spark.range(num_rows).selectExpr(
            "id", "array(0D) AS features", "int(id % 2) AS sar_flag"
        )
    )
    assert train_counts == [num_rows]
