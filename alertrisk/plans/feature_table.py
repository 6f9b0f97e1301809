"""Build and store the feature table, with one row per valid alert, from the raw extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from alertrisk.operators.alerts import (
    get_conflicting_alerts,
    resolve_alerts,
    get_unresolved_alerts,
    get_valid_alerts,
)
from alertrisk.operators.feature_sets import get_feature_names, group_features
from alertrisk.operators.features import (
    STRICT_WINDOW,
    FeatureSettings,
    build_features,
    build_strict_features,
)
from alertrisk.session import run_concurrently, materialize
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.schemas import ALERT_TABLES
from alertrisk.sources.store import VersionedTableStore

log = logging.getLogger(__name__)


def compute_features(
    extracts: Extracts,
    settings: FeatureSettings = FeatureSettings(),
    alerts: DataFrame | None = None,
) -> DataFrame:
    """Return the feature table as a lazy DataFrame, validating that the six feature groups cover every feature.

    A caller that already has the result of ``get_valid_alerts`` can pass it as ``alerts``, so that feature tables
    for several windows reuse one shuffle of all transactions. Otherwise the alerts are resolved and materialized
    first, and transactions are prefiltered to those near the alerts before the shuffle.
    """
    prefilter = alerts is None
    alerts = materialize(get_valid_alerts(extracts.opened())) if prefilter else alerts
    features_df = build_features(
        alerts, extracts, settings.window, settings.sources, prefilter=prefilter
    )
    group_features(get_feature_names(features_df))
    return features_df


def compute_strict_features(
    extracts: Extracts, window: int = STRICT_WINDOW
) -> DataFrame:
    """Return the output of ``build_strict_features`` as a lazy DataFrame."""
    extracts.opened(*ALERT_TABLES, "cdtx", "dp", "remit")
    return build_strict_features(get_valid_alerts(extracts), extracts, window)


def stage_features(
    extracts: Extracts,
    store: VersionedTableStore,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the stored ``features`` table, rebuilding it only if the extracts or settings have changed."""
    return store.stage(
        "features",
        (extracts.signature(), settings),
        lambda: compute_features(extracts, settings),
    )


def stage_quarantine(
    get_alerts: Callable[[], DataFrame], store: VersionedTableStore, depends_on: object
) -> int:
    """Write alerts with a missing day or label to ``quarantine``, then log and return their count."""
    count = store.stage(
        "quarantine", depends_on, lambda: get_unresolved_alerts(get_alerts())
    ).count()
    log.info("%d alerts lack a day or a label and are in quarantine", count)
    return count


def report_conflicts(conflicts_df: DataFrame) -> int:
    """Log and return the number of alerts dropped for conflicting labels."""
    count = conflicts_df.count()
    log.info("%d alerts were dropped for conflicting labels", count)
    return count


def run_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the 144 ``features`` of every valid alert, and the rejected alerts to ``quarantine`` and ``conflicts``."""
    extracts = Extracts(spark, input_dir).opened()
    store = VersionedTableStore(spark, output_dir)

    def stage_rejected_alerts() -> None:
        get_alerts = cache(lambda: materialize(resolve_alerts(extracts)))
        signature = extracts.signature(*ALERT_TABLES)
        stage_quarantine(get_alerts, store, signature)
        report_conflicts(
            store.stage(
                "conflicts", signature, lambda: get_conflicting_alerts(get_alerts())
            )
        )

    return run_concurrently(
        spark,
        [lambda: stage_features(extracts, store, features), stage_rejected_alerts],
    )[0]


def run_strict_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str, window: int = STRICT_WINDOW
) -> DataFrame:
    """Write ``strict_features``: 66 exact features whose rolling sums require a history without gaps."""
    features_df = compute_strict_features(Extracts(spark, input_dir), window)
    return VersionedTableStore(spark, output_dir).publish(
        "strict_features", features_df
    )
