"""Find the most similar labelled alerts for each unlabelled alert, as precedents for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.operators.alerts import IS_LABELLED, UNLABELLED
from alertrisk.operators.feature_sets import ALL_FEATURES, select_features, to_vectors
from alertrisk.operators.features import FeatureSettings
from alertrisk.operators.neighbour_graph import approximate_nearest_neighbours
from alertrisk.operators.preprocessing import MINMAX, PreprocessingRecipe
from alertrisk.plans.feature_table import stage_features
from alertrisk.session import materialize
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore


def run_precedents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int = 5,
    recall: float = 1.0,
    feature_set: str = ALL_FEATURES,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write ``precedents``: the ``k`` nearest labelled neighbours of each unlabelled alert, with their labels.

    Min-max scaling is fitted on the labelled alerts. A ``recall`` below 1 runs an approximate search that targets
    that fraction of the true neighbours, at a cost that grows more slowly with the history. The output layout is
    optimized for point lookups by ``alert_key``.
    """
    store = VersionedTableStore(spark, output_dir)
    features_df = stage_features(Extracts(spark, input_dir), store, features)
    vectors_df = to_vectors(features_df, select_features(features_df, feature_set))
    scaled_df = materialize(
        PreprocessingRecipe((MINMAX,), None)
        .fit(vectors_df.where(IS_LABELLED))
        .transform(vectors_df)
    )
    unlabelled_df = scaled_df.where(f"sar_flag = {UNLABELLED}").drop("sar_flag")
    neighbours_df = approximate_nearest_neighbours(
        unlabelled_df, scaled_df.where(IS_LABELLED), k, recall
    ).drop("space")
    return store.publish_by_key("precedents", neighbours_df, "alert_key")
