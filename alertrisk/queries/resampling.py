"""Oversampling and undersampling queries over the scaled feature vectors of labelled alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import with_sql_columns, union_by_name
from alertrisk.operators.alerts import IS_LABELLED
from alertrisk.operators.resampling import Resampler, ResamplingPlan
from alertrisk.queries.preprocessing import MINMAX_SCALE_SQL, minmax_scale
from alertrisk.session import materialize, make_scratch_path
from alertrisk.sources.store import VersionedTableStore

_RESAMPLED_COLUMNS = (
    "origin",
    "row_id",
    "alert_key",
    "neighbour_key",
    "gap",
    "sar_flag",
    "features",
)


def _resampler(spark: SparkSession, data_dir: str, ratio: float = 1.0) -> Resampler:
    return Resampler(
        materialize(minmax_scale(spark, data_dir).where(IS_LABELLED)), ratio
    )


def _resample_training_set(
    spark: SparkSession, data_dir: str, sampler: str, ratio: float = 1.0
) -> DataFrame:
    resampler = _resampler(spark, data_dir, ratio)
    return resampler.training_rows(resampler.plan(sampler))


def _write_training_set(flagged_df: DataFrame) -> DataFrame:
    """Publish the rows flagged as ``kept`` to a ``training_set`` table and return all rows."""
    flagged_df = materialize(flagged_df)
    training_df = flagged_df.where("kept").select(
        "origin", "row_id", "sar_flag", "features"
    )
    VersionedTableStore(
        flagged_df.sparkSession, make_scratch_path(flagged_df.sparkSession, "cleaned")
    ).publish("training_set", training_df)
    return flagged_df


def random_oversample(
    spark: SparkSession, data_dir: str, ratio: float = 1.0
) -> DataFrame:
    """Duplicate positive (SAR) alerts until the positive-to-negative ratio reaches ``ratio``."""
    resampled_df = _resample_training_set(spark, data_dir, "random_oversample", ratio)
    return resampled_df.select("origin", "row_id", "alert_key", "sar_flag", "features")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with synthetic positives interpolated between neighbouring real positives."""
    return _resample_training_set(spark, data_dir, "smote").select(*_RESAMPLED_COLUMNS)


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with synthetic positives generated from real positives near the class boundary."""
    return _resample_training_set(spark, data_dir, "borderline_smote").select(
        *_RESAMPLED_COLUMNS
    )


def svm_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample from support vectors, interpolating in mixed regions and extrapolating (``gap`` < 0) in safe ones."""
    return _resample_training_set(spark, data_dir, "svm_smote").select(
        *_RESAMPLED_COLUMNS
    )


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic positives, concentrated around the real positives that are hardest to classify."""
    resampled_df = with_sql_columns(
        _resample_training_set(spark, data_dir, "adasyn"),
        serial="if(origin = 'added', row_id, 0)",
    )
    return resampled_df.select(
        "alert_key", "serial", "neighbour_key", "gap", "sar_flag", "features"
    )


def smote_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes on binned features; each synthetic row takes the per-feature mode of neighbouring positives."""
    resampler = _resampler(spark, data_dir)
    original_df = resampler.binning().encode(resampler.training_rows(ResamplingPlan()))
    resampled_df = union_by_name(
        [original_df, resampler.added_rows(resampler.smote_nominal())]
    )
    return resampled_df.select(
        "origin", "row_id", "alert_key", "sar_flag", "categories"
    )


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled alert's nearest neighbour and flag negatives in a Tomek link for removal."""
    flagged_df = _write_training_set(_resampler(spark, data_dir).with_tomek_links())
    return flagged_df.selectExpr(
        "alert_key", "sar_flag", "nearest_row_id AS nearest_key", "linked", "kept"
    )


TOMEK_LINKS_SQL = f"""
WITH labelled AS MATERIALIZED (FROM ({MINMAX_SCALE_SQL}) WHERE sar_flag < 2),
     closest AS MATERIALIZED (
         SELECT a.alert_key, a.sar_flag,
                min((round(list_distance(a.features, b.features), 9), b.alert_key))[2] AS nearest_key
         FROM labelled a LEFT JOIN labelled b ON a.alert_key != b.alert_key GROUP BY a.alert_key, a.sar_flag)
SELECT a.*, (b.nearest_key = a.alert_key AND b.sar_flag != a.sar_flag) IS TRUE AS linked,
       NOT linked OR a.sar_flag = 1 AS kept
FROM closest a LEFT JOIN closest b ON b.alert_key = a.nearest_key
"""


def borderline_smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``borderline_smote``, then flag negatives that form a Tomek link with a real or synthetic positive."""
    resampler = _resampler(spark, data_dir)
    flagged_df = _write_training_set(
        resampler.with_tomek_links(resampler.borderline_smote())
    )
    return flagged_df.select(
        *_RESAMPLED_COLUMNS, "nearest_origin", "nearest_row_id", "kept"
    )
