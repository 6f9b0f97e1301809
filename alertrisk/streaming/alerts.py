"""Label, deduplicate and score alerts as they arrive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import with_sql_columns
from alertrisk.models.scorer import Scorer
from alertrisk.operators.alerts import (
    CUSTOMER_DAY_KEYS,
    IS_RESOLVED,
    build_alert_lookup,
    aggregate_customer_days,
    unpack_first_alerts,
    get_unresolved_alerts,
)
from alertrisk.session import materialize
from alertrisk.sources.extracts import Tables
from alertrisk.sources.keyed_table import DELETED_COLUMN, KeyedTable
from alertrisk.sources.store import VersionedTableStore, fingerprint
from alertrisk.streaming.runner import StreamSettings, run_update_stream


class AlertTables(NamedTuple):
    """Valid alerts keyed by customer-day, and quarantined alerts (missing a day or label) keyed by ``alert_key``."""

    valid: KeyedTable
    quarantine: KeyedTable


def maintain_valid_alerts(
    custinfo: DataFrame,
    lookups: Tables,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> AlertTables:
    """Upsert one alert per customer-day into ``valid_alerts``, with that day's alert count in ``alerts``.

    ``lookups`` holds the three static tables of alert dates and labels. A later alert with a smaller key
    replaces the stored one. An alert with a conflicting label deletes the customer-day permanently,
    because the conflict persists in the streaming state.
    """
    alerts_df = custinfo.dropDuplicates(["alert_key"]).join(
        materialize(build_alert_lookup(lookups)), "alert_key", "left"
    )
    # Put each unresolved alert in its own group so that a single stream can feed both tables.
    customer_days_df = aggregate_customer_days(
        with_sql_columns(
            alerts_df, unresolved_key=f"if({IS_RESOLVED}, NULL, alert_key)"
        ),
        "unresolved_key",
    )
    updates_df = unpack_first_alerts(
        customer_days_df, "alerts", f"NOT agreed AS {DELETED_COLUMN}"
    )

    def get_quarantined_alerts(df: DataFrame) -> DataFrame:
        return get_unresolved_alerts(df.drop("alerts", DELETED_COLUMN))

    tables = AlertTables(
        settings.table(
            f"{output_dir}/valid_alerts",
            CUSTOMER_DAY_KEYS,
            updates_df.drop(DELETED_COLUMN),
        ),
        settings.table(
            f"{output_dir}/quarantine",
            ["alert_key"],
            get_quarantined_alerts(updates_df),
        ),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        tables.valid.upsert(batch_df.where(IS_RESOLVED))
        tables.quarantine.upsert(get_quarantined_alerts(batch_df))

    run_update_stream(updates_df, upsert_batch, f"{output_dir}/progress", settings)
    return tables


def score_listed_alerts(
    alerts_df: DataFrame,
    model_dir: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Upsert a score for each incoming ``alert_key`` into ``scores``, with status ``scored`` or ``no_features``.

    ``model_dir`` holds the ``features`` and ``model`` written by ``train_scorer``; no training happens here.
    The features are copied to a keyed table once, so each micro-batch reads only the pages for its alerts.
    """
    store = VersionedTableStore(alerts_df.sparkSession, model_dir)
    scorer = Scorer.load(store)
    features_df = store.read("features").drop("cust_id", "sar_flag_nunique")
    features_dir = (
        f"{output_dir}/features_by_key/{fingerprint(store.location('features'))}"
    )
    features_table = settings.table(features_dir, ["alert_key"], features_df)
    if not features_table.exists():
        features_table.replace(features_df)

    def score_batch(keys_df: DataFrame) -> DataFrame:
        scored_df = scorer.score(
            features_table.look_up(keys_df).join(keys_df, "alert_key", "left_semi")
        )
        status_expr = "if(day IS NULL, 'no_features', 'scored') AS status"
        return (
            keys_df.distinct()
            .join(scored_df, "alert_key", "left")
            .selectExpr("alert_key", status_expr, "day", "sar_prob")
        )

    scores_table = settings.table(
        f"{output_dir}/scores",
        ["alert_key"],
        score_batch(features_df.select("alert_key").limit(0)),
    )
    run_update_stream(
        alerts_df.select("alert_key"),
        lambda keys_df: scores_table.upsert(score_batch(keys_df)),
        f"{output_dir}/progress",
        settings,
    )
    return scores_table
