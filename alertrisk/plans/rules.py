"""Extract interpretable risk rules from a decision tree and evaluate them on a time-based holdout."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import aggregate
from alertrisk.models.rules import extract_leaf_rules
from alertrisk.models.scorer import Scorer
from alertrisk.models.trees import fit_decision_tree
from alertrisk.operators.alerts import IS_LABELLED, REPORTED, UNLABELLED
from alertrisk.operators.feature_sets import ALL_FEATURES, select_features, to_vectors
from alertrisk.operators.features import FeatureSettings
from alertrisk.operators.splits import Holdout
from alertrisk.plans.feature_table import stage_features
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore

# Deeper trees are rejected because they produce too many rules to review; this depth already allows 4,096.
MAX_DEPTH = 12


def run_risk_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    depth: int = 4,
    feature_set: str = ALL_FEATURES,
    holdout: Holdout = Holdout(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write ``rules``: one SQL predicate on the feature table per leaf of a decision tree of the given ``depth``.

    The tree is trained on the alerts before the holdout and saved as ``model``. Every alert matches exactly one
    ``rule``. Each rule includes its alert count, report count and report rate for the training and holdout periods,
    and the number of unlabelled alerts it matches. The rate is null when the alert count is zero.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
    store = VersionedTableStore(spark, output_dir)
    features_df = stage_features(Extracts(spark, input_dir), store, features)
    feature_names = select_features(features_df, feature_set)
    vectors_df = to_vectors(features_df, feature_names)
    tree = fit_decision_tree(
        vectors_df.where(holdout.training_rows), depth=depth, spread=False
    )
    Scorer(feature_names, model=tree, settings=features).save(store)
    conditions = extract_leaf_rules(tree, feature_names)
    rules_df = spark.createDataFrame(
        pa.table({"leaf": list(conditions), "rule": list(conditions.values())})
    )
    return store.publish(
        "rules",
        rules_df.join(
            _aggregate_leaf_stats(tree.transform(vectors_df), holdout), "leaf"
        ),
    )


def _aggregate_leaf_stats(predictions_df: DataFrame, holdout: Holdout) -> DataFrame:
    holdout_predicate = (
        f"{IS_LABELLED} AND day >= {holdout.start} AND day < {holdout.end}"
    )
    agg_exprs = {}
    for period, predicate in (
        ("training", holdout.training_rows),
        ("holdout", holdout_predicate),
    ):
        alert_count = f"count_if({predicate})"
        report_count = f"count_if({predicate} AND sar_flag = {REPORTED})"
        rate = f"try_divide({report_count}, {alert_count})"
        agg_exprs |= {
            f"{period}_alerts": alert_count,
            f"{period}_reports": report_count,
            f"{period}_rate": rate,
        }
    return aggregate(
        predictions_df,
        ["leaf"],
        **agg_exprs,
        waiting_alerts=f"count_if(sar_flag = {UNLABELLED})",
    )
