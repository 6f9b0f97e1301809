"""Incrementally refresh a stored feature table, recomputing only the alerts that new data can affect."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertrisk.functions.expressions import (
    aggregate,
    array_expr,
    with_sql_columns,
    union_by_name,
)
from alertrisk.operators.alerts import ALERT_COLUMNS, get_valid_alerts
from alertrisk.operators.feature_sets import get_feature_names
from alertrisk.operators.features import FeatureSettings, build_features
from alertrisk.operators.joins import shuffle_join
from alertrisk.plans.feature_table import compute_features
from alertrisk.session import materialize
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.keyed_table import DEFAULT_BUCKETS, DELETED_COLUMN, KeyedTable

log = logging.getLogger(__name__)

# Feature values within this absolute tolerance are treated as unchanged.
TOLERANCE = 1e-6
# Number of hash buckets used to filter customers, which bounds the size of the broadcast.
CUSTOMER_SLOTS = 1 << 22


def _open_feature_table(
    template_df: DataFrame, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(
        template_df.sparkSession,
        f"{output_dir}/current_features",
        ["alert_key"],
        template_df.schema,
        buckets,
    )


def store_features_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cut: int,
    features: FeatureSettings = FeatureSettings(),
    buckets: int = DEFAULT_BUCKETS,
) -> KeyedTable:
    """Write a ``current_features`` snapshot from the alerts raised and transactions loaded before day ``cut``."""
    extracts = Extracts(spark, input_dir).opened()
    snapshots = {
        source.name: extracts[source.name].where(f"load_date < {cut}")
        for source in features.sources
    }
    alerts = get_valid_alerts(extracts).where(f"day < {cut}")
    features_df = build_features(
        alerts, {**extracts, **snapshots}, features.window, features.sources
    )
    table = _open_feature_table(features_df, output_dir, buckets)
    table.replace(features_df)
    return table


def refresh_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: int,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Merge new alerts, and transactions loaded on or after day ``since``, into ``current_features``.

    A late-arriving transaction can affect any of its customer's alerts on or after the transaction day.
    Those alerts, along with new and relabelled alerts, are recomputed from only their customers' history.
    Account statements are assumed unchanged. Returns ``alert_key`` and ``change`` (``inserted``, ``updated``
    or ``deleted``) for the rows written. The merge is idempotent: rerunning it on the same data writes no rows.
    """
    extracts = Extracts(spark, input_dir)
    table = _open_feature_table(compute_features(extracts, features), output_dir)
    if not table.exists():
        raise FileNotFoundError(f"{output_dir} holds no features to refresh")
    stored = table.read()
    alerts = materialize(get_valid_alerts(extracts))

    new_transactions_df = union_by_name(
        extracts[source.name]
        .where(f"load_date >= {since}")
        .selectExpr("cust_id", f"{source.day} AS day")
        for source in features.sources
    )
    affected_df = materialize(
        alerts.join(
            stored.selectExpr(*ALERT_COLUMNS, "true AS known"), ALERT_COLUMNS, "left"
        )
        .join(
            aggregate(new_transactions_df, ["cust_id"], touched_from="min(day)"),
            "cust_id",
            "left",
        )
        .where("known IS NULL OR day >= touched_from")
        .select(*alerts.columns)
    )
    histories = _load_customer_histories(
        extracts, ["ccba", *(source.name for source in features.sources)], affected_df
    )
    fresh = build_features(affected_df, histories, features.window, features.sources)

    deleted_df = stored.select("alert_key").join(alerts, "alert_key", "left_anti")
    stale_df = stored.join(affected_df.select("alert_key"), "alert_key", "left_semi")
    changes_df = union_by_name(
        [
            _differences(fresh, stale_df),
            with_sql_columns(deleted_df, change="'deleted'"),
        ]
    )
    written_df = table.upsert(
        with_sql_columns(changes_df, **{DELETED_COLUMN: "change = 'deleted'"})
    ).select("alert_key", "change")
    log.info("merged alerts: %s", dict(written_df.groupBy("change").count().collect()))
    return written_df


def _load_customer_histories(
    extracts: Extracts, table_names: list[str], alerts: DataFrame
) -> dict[str, DataFrame]:
    """Filter the named extracts to the customers in ``alerts``, using a broadcast semi join to avoid a shuffle.

    The join key is a hash bucket, so other customers in the same buckets are also returned.
    """
    hash_bucket = F.expr(f"pmod(xxhash64(cust_id), {CUSTOMER_SLOTS})")
    buckets_df = F.broadcast(
        materialize(alerts.select(hash_bucket.alias("slot")).distinct())
    )
    return {
        name: extracts[name].join(buckets_df, hash_bucket == F.col("slot"), "left_semi")
        for name in table_names
    }


def _differences(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``fresh`` that are new or changed relative to ``stored``, with their ``change`` type."""
    values_expr = array_expr(["day", "sar_flag", *get_feature_names(fresh)])
    is_unchanged = f"coalesce(abs(now - was) <= {TOLERANCE}, now <=> was)"
    previous_df = stored.selectExpr("alert_key", f"{values_expr} AS before")
    changed_df = shuffle_join(fresh, previous_df, "alert_key", "left").where(
        f"before IS NULL OR array_contains(zip_with({values_expr}, before, (now, was) -> {is_unchanged}), false)"
    )
    return changed_df.selectExpr(
        "* EXCEPT (before)", "if(before IS NULL, 'inserted', 'updated') AS change"
    )
