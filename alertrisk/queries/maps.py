"""Queries for 2D embeddings in which similar alerts lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import with_sql_columns, l2_norm_expr
from alertrisk.operators.alerts import REPORTED
from alertrisk.operators.cluster_stats import describe_clusters, label_density
from alertrisk.operators.embedding import embed, embed_components
from alertrisk.operators.preprocessing import PreprocessingRecipe, project
from alertrisk.operators.splits import sample_cohort
from alertrisk.plans.clustering import ClusterSettings, stage_clusters
from alertrisk.queries.alerts import BALANCED_COHORT, INSPECTION_SAMPLE
from alertrisk.queries.preprocessing import alert_vectors
from alertrisk.session import make_scratch_path
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore


def alert_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D embedding of all alerts, computed from their leading principal components."""
    return embed_components(alert_vectors(spark, data_dir)).select(
        "alert_key", "sar_flag", "x", "y"
    )


def map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per label and grid cell of the embedding, to show where reported alerts concentrate."""
    return label_density(alert_embedding(spark, data_dir))


def map_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, label distribution and extent of each density-based cluster in the embedding of all alerts."""
    store = VersionedTableStore(spark, make_scratch_path(spark, "clusters"))
    return describe_clusters(
        stage_clusters(Extracts(spark, data_dir), store, ClusterSettings())
    )


def class_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one embedding per label, with scaling and PCA fitted per label and false alarms downsampled."""
    cohorts_df = with_sql_columns(
        sample_cohort(alert_vectors(spark, data_dir), INSPECTION_SAMPLE),
        space="sar_flag",
    )
    return embed(
        project(cohorts_df, PreprocessingRecipe().fit_spaces(cohorts_df))
    ).select("sar_flag", "draw", "alert_key", "x", "y")


def positive_anchored_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all reported alerts and samples of the other labels, with PCA fitted on the reported alerts only."""
    cohort_df = sample_cohort(alert_vectors(spark, data_dir), BALANCED_COHORT)
    reduced_df = (
        PreprocessingRecipe()
        .fit(cohort_df.where(f"sar_flag = {REPORTED}"))
        .transform(cohort_df)
    )
    return embed(reduced_df).selectExpr(
        "sar_flag", "draw", "alert_key", f"{l2_norm_expr('features')} AS norm", "x", "y"
    )
