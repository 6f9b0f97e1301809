"""Feature preprocessing queries: winsorization, scaling and PCA."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import (
    with_sql_columns,
    union_by_name,
    l2_norm_expr,
    vector_literal,
)
from alertrisk.models.ml_stages import ScaleAndReduce
from alertrisk.models.persistence import load_model, save_model
from alertrisk.models.scorer import Scorer
from alertrisk.operators.alerts import IS_LABELLED
from alertrisk.operators.clipping import (
    DEFAULT_QUANTILES,
    fit_clip_bounds,
    sketch_percentiles,
)
from alertrisk.operators.feature_sets import (
    ALL_FEATURES,
    select_features,
    get_feature_names,
    to_vectors,
)
from alertrisk.operators.preprocessing import (
    MINMAX,
    RECIPES,
    STANDARD,
    PreprocessingRecipe,
    fit_scaler,
)
from alertrisk.plans.feature_table import compute_features
from alertrisk.queries.features import FEATURE_VALUES_SQL
from alertrisk.session import materialize, make_scratch_path
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore


def _load_vectors_and_names(
    spark: SparkSession, data_dir: str, feature_set: str
) -> tuple[DataFrame, list[str]]:
    features_df = compute_features(Extracts(spark, data_dir))
    feature_names = select_features(features_df, feature_set)
    return materialize(to_vectors(features_df, feature_names)), feature_names


def alert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the key, day, label and full zero-filled ``features`` vector of every valid alert."""
    return _load_vectors_and_names(spark, data_dir, ALL_FEATURES)[0]


def _feature_transform_sql(
    stats_exprs: str, transform_expr: str, feature_filter: str = "true"
) -> str:
    return f"""
    WITH cells AS MATERIALIZED (FROM ({FEATURE_VALUES_SQL}) WHERE {feature_filter})
    SELECT alert_key, sar_flag, list(coalesce({transform_expr}, x) ORDER BY feature) AS features
    FROM cells LEFT JOIN (SELECT feature, {stats_exprs} FROM cells WHERE sar_flag < 2 GROUP BY feature) USING (feature)
    GROUP BY alert_key, sar_flag"""


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the profile, yearly and difference features to the 5th and 90th percentiles of the labelled alerts."""
    vectors_df, feature_names = _load_vectors_and_names(spark, data_dir, "PDAY_Diff")
    bounds = fit_clip_bounds(vectors_df.where(IS_LABELLED))
    Scorer(feature_names, bounds).save(
        VersionedTableStore(spark, make_scratch_path(spark, "clipping")), "bounds"
    )
    return bounds.transform(vectors_df.drop("day"))


WINSORIZE_SQL = _feature_transform_sql(
    "quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.9) AS high",
    "least(greatest(x, low), high)",
    "feature_group IN ('Profile', 'Year', 'ADateDiff', 'AccumDiff')",
)


def winsor_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clipping bounds for all features in a single pass using quantile sketches."""
    features_df = compute_features(Extracts(spark, data_dir))
    names_df = spark.sql(
        f"SELECT posexplode(array{tuple(get_feature_names(features_df))}) AS (position, feature)"
    )
    percentiles_df = sketch_percentiles(
        to_vectors(features_df.where(IS_LABELLED)), DEFAULT_QUANTILES
    )
    return names_df.join(percentiles_df, "position", "left").selectExpr(
        "feature",
        "coalesce(alerts, 0) AS alerts",
        "estimates[0] AS lower_bound",
        "estimates[1] AS upper_bound",
    )


def _scale_features(spark: SparkSession, data_dir: str, scaling: str) -> DataFrame:
    vectors_df = alert_vectors(spark, data_dir)
    return fit_scaler(vectors_df.where(IS_LABELLED), scaling).transform(
        vectors_df.drop("day")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all features using the range of the labelled alerts."""
    return _scale_features(spark, data_dir, MINMAX)


MINMAX_SCALE_SQL = _feature_transform_sql(
    "min(x) AS low, max(x) AS high", "(x - low) / if(high = low, 1, high - low)"
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features using the mean and standard deviation of the labelled alerts."""
    return _scale_features(spark, data_dir, STANDARD)


STANDARD_SCALE_SQL = _feature_transform_sql(
    "avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread",
    "(x - centre) / spread",
)


def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every alert onto the fewest principal components that explain 90% of the variance."""
    vectors_df = alert_vectors(spark, data_dir)
    projection = PreprocessingRecipe().fit(vectors_df)
    components_df = projection.transform(vectors_df).selectExpr(
        "alert_key", "posexplode(features) AS (position, value)"
    )
    variance_share_expr = (
        f"{vector_literal(projection.variance_shares)}[position] AS variance_share"
    )
    return components_df.selectExpr(
        "alert_key", "position + 1 AS component", "value", variance_share_expr
    )


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each of the three recipes on labelled alerts, save and reload its pipeline, and transform all alerts."""
    vectors_df = alert_vectors(spark, data_dir)
    store = VersionedTableStore(spark, make_scratch_path(spark, "recipes"))
    reduced_dfs = []
    for name, recipe in RECIPES.items():
        pipeline = Pipeline(
            stages=[ScaleAndReduce(scaling=recipe.scaling, variance=recipe.variance)]
        )
        save_model(store, name, pipeline.fit(vectors_df.where(IS_LABELLED)))
        reduced_dfs.append(
            with_sql_columns(
                load_model(store, name).transform(vectors_df), preprocess=f"'{name}'"
            )
        )
    return (
        union_by_name(reduced_dfs)
        .withColumn("features", vector_to_array("components"))
        .selectExpr(
            "alert_key",
            "preprocess",
            "sar_flag",
            "size(features) AS width",
            "features AS components",
            f"{l2_norm_expr('features')} AS norm",
        )
    )
