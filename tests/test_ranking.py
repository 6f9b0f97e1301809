from pathlib import Path

import re

import numpy as np
import pandas as pd
import pytest

from alertrisk.functions.expressions import top_n_per_group
from alertrisk.operators import joins
from alertrisk.operators.metrics import confusion_matrix, ranking_precision
from alertrisk.operators.ranking import (
    flag_high_scoring_negatives,
    with_row_index,
    compute_score_threshold,
)
from alertrisk.operators.splits import deal_folds, sample_cohort, split_by_class
from alertrisk.queries.alerts import (
    false_alarm_sample,
    random_undersample,
    stratified_kfold,
    stratified_split,
)
from tests import brute_force
from tests.support import ConcurrentQueryResults, frame, get_executed_plan


@pytest.fixture(scope="module")
def scores(spark):
    """Return scored alerts, a third of which have the same score."""
    return spark.range(503).selectExpr(
        "id - 50 AS alert_key",
        "int(id % 7 = 0) AS sar_flag",
        "if(id % 3 = 0, 0.5D, id * 37 % 101 / 101) AS sar_prob",
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return ConcurrentQueryResults(
        spark,
        data_dir,
        [stratified_split, stratified_kfold, false_alarm_sample, random_undersample],
    )


def test_row_index_within_groups(scores):
    indexed = frame(
        with_row_index(scores, ["sar_prob", "alert_key"], by=["sar_flag"]),
        "sar_prob",
        "alert_key",
    )
    assert indexed.idx.tolist() == indexed.groupby("sar_flag").cumcount().tolist()
    assert (
        indexed.group_size.tolist()
        == indexed.groupby("sar_flag").idx.transform("size").tolist()
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95])
def test_prunes_negatives_at_or_above_threshold(scores, share):
    flagged = frame(
        flag_high_scoring_negatives(scores, compute_score_threshold(scores, share))
    )
    assert set(flagged.threshold) == {np.sort(flagged.sar_prob)[int(share * 503)]}
    assert flagged.kept.equals(
        (flagged.sar_flag == 1) | (flagged.sar_prob < flagged.threshold)
    )


def test_precision_variants_and_undefined_cases(spark):
    expected = {
        "10100101": (5, 0.6, 0.8, 0.5),
        "1110": (1, 2.0, 3.0, 1.0),
        "101": (0, None, None, 1.0),
        "010": (None, None, None, None),
    }
    rows = [
        (labels, key, int(label), 1.0 - key // 2)
        for labels in expected
        for key, label in enumerate(labels)
    ]
    df = spark.createDataFrame(
        rows, "labels string, alert_key long, sar_flag int, sar_prob double"
    )
    assert {
        row.labels: row[-4:] for row in ranking_precision(df, ["labels"]).collect()
    } == expected


def test_confusion_matrix_treats_score_at_threshold_as_negative(spark):
    values_sql = "VALUES (0, 1, 0.5), (0, 1, 0.6), (0, 0, 0.6), (0, 0, 0.1), (1, 0, 0.5) AS t(part, sar_flag, sar_prob)"
    actual = sorted(
        confusion_matrix(spark.sql(f"SELECT * FROM {values_sql}"), ["part"]).collect()
    )
    assert actual == [(0, 1, 1, 1, 1, 0.5, 0.5), (1, 0, 0, 0, 1, 1.0, 0.0)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(scores):
    plan = get_executed_plan(
        top_n_per_group(scores, ["sar_flag"], ["sar_prob", "alert_key DESC"], 256)
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*256, Partial", plan, re.DOTALL)


def test_large_lookup_join_skips_salting_without_hot_keys(scores, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined_df = joins.attach(
        scores, scores.selectExpr("alert_key", "sar_prob AS again"), ["alert_key"]
    )
    assert (
        "salt" not in get_executed_plan(joined_df)
        and joined_df.where("again = sar_prob").count() == scores.count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_salts_hot_keys(scores, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    lookup_df = scores.where("sar_prob > 0.2").groupBy("sar_prob").count()
    lookup_df = lookup_df.drop("count") if how.startswith("left_") else lookup_df
    salted_df = joins.attach(scores, lookup_df, ["sar_prob"], how)
    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert frame(salted_df).equals(
        frame(scores.join(lookup_df, "sar_prob", how).select(*salted_df.columns))
    )


@pytest.mark.parametrize(
    "draw",
    [
        split_by_class,
        deal_folds,
        lambda df, **kwargs: sample_cohort(df, {0: 40}, **kwargs),
    ],
)
def test_sampling_depends_on_seed_not_row_order(scores, draw):
    baseline = frame(draw(scores))
    assert baseline.equals(frame(draw(scores.repartition(3, "sar_prob"))))
    assert not baseline.equals(frame(draw(scores, seed=1)))


def test_stratified_split_holds_out_20_percent_of_each_class(results, alerts):
    split = results.frame(stratified_split)
    assert split.alert_key.tolist() == alerts.alert_key[alerts.sar_flag < 2].tolist()
    for _, class_rows in split.groupby("sar_flag"):
        assert (class_rows.split == "val").sum() == round(len(class_rows) / 5)
    assert abs(brute_force.auc(split.alert_key, split.split == "val") - 0.5) < 0.06


def test_folds_are_balanced_per_class_and_overall(results):
    folds = results.frame(stratified_kfold)
    sizes = pd.crosstab(folds.sar_flag, folds.fold).to_numpy()
    assert (
        sizes.shape == (2, 4)
        and np.ptp(sizes, axis=1).max() <= 1
        and np.ptp(sizes.sum(axis=0)) <= 1
    )
    assert abs((folds.fold.diff() == 0).mean() - 0.25) < 0.05


def test_samples_have_exact_sizes_and_consecutive_draw_numbers(results, alerts):
    sample = results.frame(false_alarm_sample, "draw")
    cohort = results.frame(random_undersample, "draw")
    assert sample.draw.tolist() == list(range(1, 1501)) and set(sample.sar_flag) == {0}
    class_counts = alerts.sar_flag.value_counts()
    assert cohort.sar_flag.value_counts().to_dict() == {
        0: 500,
        1: class_counts[1],
        2: min(500, class_counts[2]),
    }
    assert cohort.draw.tolist() == (cohort.groupby("sar_flag").cumcount() + 1).tolist()
    for result in (sample, cohort):
        assert result.alert_key.is_unique and len(result.merge(alerts)) == len(result)
