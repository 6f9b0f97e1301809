"""Tests for decision tree rules, executed as SQL in Spark and DuckDB."""

import duckdb
import numpy as np
import pytest

from alertrisk.functions.tree_growth import NODE_DTYPE
from alertrisk.models import trees
from alertrisk.models.base import ConstantModel
from alertrisk.models.rules import extract_leaf_rules
from alertrisk.models.trees import Tree, fit_decision_tree
from alertrisk.plans.rules import MAX_DEPTH, run_risk_rules
from alertrisk.sources.store import VersionedTableStore
from tests.support import frame, get_executed_plan, create_vectors_df


def test_rule_keeps_tightest_bounds_per_feature():
    leaf = (-1, 0, 0, 0)
    nodes = np.array(
        [(1, 0, 9.5, 0), (3, 0, 1e-07, 0), (5, 1, -2, 0), leaf, leaf, leaf, leaf],
        NODE_DTYPE,
    )
    assert extract_leaf_rules(Tree(nodes), ["amount", "risk class"]) == {
        3: "coalesce(amount, 0) <= 1e-07",
        4: "coalesce(amount, 0) > 1e-07 AND coalesce(amount, 0) <= 9.5e0",
        5: "coalesce(amount, 0) > 9.5e0 AND coalesce(`risk class`, 0) <= -2.0e0",
        6: "coalesce(amount, 0) > 9.5e0 AND coalesce(`risk class`, 0) > -2.0e0",
    }
    assert (
        extract_leaf_rules(Tree(nodes[3:4]), [])
        == extract_leaf_rules(ConstantModel(0.0), [])
        == {0: "true"}
    )


def test_each_row_matches_only_its_leaf_rule(spark):
    rng = np.random.default_rng(32)
    vectors = rng.normal(size=(600, 3)) * (rng.random((600, 3)) < 0.6)
    df = create_vectors_df(
        spark, vectors, vectors.sum(axis=1) + rng.normal(size=600) > 0
    )
    tree = fit_decision_tree(df, branch_rows=500, depth=3)
    rules = extract_leaf_rules(tree, "abc")
    scored_df = tree.transform(df).selectExpr(
        "*", *(f"nullif(features[{i}], 0D) AS {name}" for i, name in enumerate("abc"))
    )
    matches_sql = ", ".join(f"if({rule}, {leaf}, NULL)" for leaf, rule in rules.items())
    actual = frame(
        scored_df.selectExpr(
            "alert_key", "leaf", f"array_compact(array({matches_sql})) AS met"
        )
    )
    assert 4 < len(rules) <= 8 and [list(matches) for matches in actual.met] == [
        [leaf] for leaf in actual.leaf
    ]


def test_stored_rule_counts_match_selected_rows(spark, odd_dir, tmp_path):
    rules = frame(run_risk_rules(spark, odd_dir, str(tmp_path)), "leaf")
    table = duckdb.read_parquet(
        f"{VersionedTableStore(spark, str(tmp_path)).location('features')}/*.parquet"
    )
    rows_per_rule = [
        table.filter(rule).select("alert_key", "day", "sar_flag").df()
        for rule in rules.rule
    ]
    assert 1 < len(rules) <= 16
    assert sorted(key for rows in rows_per_rule for key in rows.alert_key) == sorted(
        table.df().alert_key
    )
    assert rules.waiting_alerts.tolist() == [
        (rows.sar_flag == 2).sum() for rows in rows_per_rule
    ]
    for period, day_filter in (
        ("training", "day < 333"),
        ("holdout", "333 <= day < 365"),
    ):
        expected = [
            rows.query(f"sar_flag < 2 and {day_filter}").sar_flag.agg(
                ["size", "sum", "mean"]
            )
            for rows in rows_per_rule
        ]
        np.testing.assert_allclose(
            rules[[f"{period}_{name}" for name in ("alerts", "reports", "rate")]],
            expected,
        )


@pytest.mark.parametrize("depth", [0, MAX_DEPTH + 1])
def test_rejects_out_of_range_depth(spark, depth):
    with pytest.raises(ValueError, match="depth"):
        run_risk_rules(spark, "extracts", "results", depth)


def test_rule_training_scans_stored_features_without_copy_or_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans, blocks_cls = [], trees.Blocks
    monkeypatch.setattr(
        trees,
        "Blocks",
        lambda df, *args: plans.append(get_executed_plan(df)) or blocks_cls(df, *args),
    )
    assert run_risk_rules(spark, odd_dir, str(tmp_path)).count() > 1
    (plan,) = plans
    assert "FileScan" in plan and "Exchange" not in plan and "ExistingRDD" not in plan


def test_rules_match_with_and_without_repartitioning(spark):
    rng = np.random.default_rng(47)
    feature_names = list("abcd")
    df = create_vectors_df(spark, rng.integers(0, 9, (900, 4)), rng.random(900) < 0.3)
    shuffled, unshuffled = (
        fit_decision_tree(df, branch_rows=300, depth=4, spread=shuffle)
        for shuffle in (True, False)
    )
    assert extract_leaf_rules(shuffled, feature_names) == extract_leaf_rules(
        unshuffled, feature_names
    )
