"""Queries that run the end-to-end jobs with default settings, each writing to a new shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.operators.experiments import leaderboard
from alertrisk.plans.cascade import (
    run_cascade_backtest,
    run_cascade_scoring,
    run_review_list,
)
from alertrisk.plans.clustering import run_cluster_scoring, run_setting_search
from alertrisk.plans.experiments import Grid, run_grid, run_kfold_ensemble
from alertrisk.plans.explanations import (
    run_alert_reasons,
    run_feature_importance,
    run_out_of_bag,
)
from alertrisk.plans.model_search import run_model_search
from alertrisk.plans.new_alerts import fit_two_stage_scorer, score_new_alerts
from alertrisk.plans.rules import run_risk_rules
from alertrisk.plans.training import (
    run_holdout_training,
    run_prune_and_refit,
    score_waiting_alerts,
    train_scorer,
)
from alertrisk.plans.window_search import run_window_search
from alertrisk.session import make_scratch_path


def cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's embedding, cluster and cluster report rate, with the precision on the time holdout."""
    return run_cluster_scoring(spark, data_dir, make_scratch_path(spark, "clusters"))


def cluster_setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each of 28 clustering configurations ranks the holdout on the fitted embedding."""
    return run_setting_search(spark, data_dir, make_scratch_path(spark, "settings"))


def cascade_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final scores: cluster report rate times the prediction of a classifier trained on high-risk clusters."""
    return run_cascade_scoring(spark, data_dir, make_scratch_path(spark, "cascade"))


def cascade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-stage scorer on the time holdout."""
    return run_cascade_backtest(spark, data_dir, make_scratch_path(spark, "backtest"))


def cascade_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unlabelled alerts by cluster report rate times the probability from a saved classifier."""
    return run_review_list(spark, data_dir, make_scratch_path(spark, "review"))


def new_alert_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a two-stage scorer on earlier alerts, then reload it to embed and score new alerts."""
    output_dir = make_scratch_path(spark, "new-alerts")
    fit_two_stage_scorer(spark, data_dir, output_dir)
    return score_new_alerts(spark, data_dir, output_dir)


def rolling_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's logistic regression score for 5-, 7- and 30-day windows, and the best holdout window."""
    return run_window_search(spark, data_dir, make_scratch_path(spark, "windows"))


def best_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout results for 12 preprocessing/classifier pairs, and all alerts scored by the refitted best pair."""
    return run_model_search(spark, data_dir, make_scratch_path(spark, "models"))


def holdout_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation scores of a logistic regression with clipping, scaling, PCA and oversampling."""
    return run_holdout_training(
        spark, data_dir, make_scratch_path(spark, "holdout")
    ).scores


def prune_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores before and after dropping the false alarms most similar to reported alerts."""
    return run_prune_and_refit(
        spark, data_dir, make_scratch_path(spark, "refit")
    ).scores


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled alerts, then reload it to score the unlabelled alerts."""
    output_dir = make_scratch_path(spark, "scoring")
    train_scorer(spark, data_dir, output_dir)
    return score_waiting_alerts(spark, data_dir, output_dir)


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled alert's out-of-bag score from a 100-tree random forest, with precision and AUC."""
    return run_out_of_bag(spark, data_dir, make_scratch_path(spark, "out-of-bag"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag importance of the 144 features, with the size and direction of each effect on scores."""
    return run_feature_importance(
        spark, data_dir, make_scratch_path(spark, "importance")
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features contributing most to each unlabelled alert's random forest score, with their values."""
    return run_alert_reasons(spark, data_dir, make_scratch_path(spark, "reasons"))


def risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 16 SQL predicates that segment all alerts by risk, with their training and holdout report rates."""
    return run_risk_rules(spark, data_dir, make_scratch_path(spark, "rules"))


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 4-fold cross-validation results for 12 feature sets, 8 samplers, 2 linear models and their ensembles."""
    return run_grid(spark, data_dir, make_scratch_path(spark, "grid")).drop("place")


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean cross-validated precision of a linear, a k-NN and three Gaussian classifiers on one feature set."""
    models = (
        "LR",
        "knn",
        "gaussian_nb",
        "linear_discriminant",
        "quadratic_discriminant",
    )
    grid = Grid(feature_sets=("PDA",), samplers=("smote",), models=models)
    return leaderboard(
        run_grid(spark, data_dir, make_scratch_path(spark, "classifiers"), grid)
    )


def kfold_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores of a linear model, boosted trees, a neural network and their mean."""
    return run_kfold_ensemble(spark, data_dir, make_scratch_path(spark, "ensemble"))
