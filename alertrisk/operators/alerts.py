"""Resolve each alert's day and label, and deduplicate to one valid alert per customer-day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.operators.joins import attach
from alertrisk.session import materialize
from alertrisk.sources.extracts import Tables

# Values of sar_flag.
NO_ALERT = -1
FALSE_ALARM = 0
REPORTED = 1
UNLABELLED = 2

IS_LABELLED = f"sar_flag IN ({FALSE_ALARM}, {REPORTED})"
IS_RESOLVED = "day IS NOT NULL AND sar_flag IS NOT NULL"
CUSTOMER_DAY_KEYS = ["cust_id", "day"]
ALERT_COLUMNS = ["alert_key", "cust_id", "day", "sar_flag"]

KEY_ISSUES = {
    "no_day": "profiled AND train_day IS NULL AND public_day IS NULL",
    "no_label": "profiled AND verdict IS NULL AND public_day IS NULL",
    "no_profile": "profiled IS NULL",
    "in_both_lists": "train_day IS NOT NULL AND public_day IS NOT NULL",
    "day_differs": "days_differ",
    "label_differs": "verdicts_differ",
}


def _aggregate_by_alert_key(tables: Tables, *extra_dfs: DataFrame) -> DataFrame:
    """Union the alert date and label tables so that one aggregation by key replaces three joins."""
    dfs = [
        tables["train_alert"].selectExpr("alert_key", "date AS train_day"),
        tables["train_answer"].selectExpr("alert_key", "sar_flag AS verdict"),
        tables["public_alert"].selectExpr("alert_key", "date AS public_day"),
        *extra_dfs,
    ]
    return union_by_name(dfs)


def build_alert_lookup(tables: Tables) -> DataFrame:
    """Return the day and label per alert key. Training tables take precedence; duplicates resolve to the maximum."""
    return aggregate(
        _aggregate_by_alert_key(tables),
        ["alert_key"],
        day="coalesce(max(train_day), max(public_day))",
        sar_flag=f"coalesce(max(verdict), if(max(public_day) IS NULL, NULL, {UNLABELLED}))",
    )


def resolve_alerts(tables: Tables) -> DataFrame:
    """Deduplicate ``custinfo`` by alert key and left join ``day`` and ``sar_flag``, which are null if missing."""
    return (
        tables["custinfo"]
        .dropDuplicates(["alert_key"])
        .join(build_alert_lookup(tables), "alert_key", "left")
    )


def get_unresolved_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts to quarantine for a missing day or label, with a ``reason`` column."""
    reason_sql = "concat_ws(',', if(day IS NULL, 'no_day', NULL), if(sar_flag IS NULL, 'no_label', NULL))"
    return with_sql_columns(
        alerts.where(f"NOT ({IS_RESOLVED})").select(
            *ALERT_COLUMNS, *get_profile_columns(alerts)
        ),
        reason=reason_sql,
    )


def get_profile_columns(alerts: DataFrame) -> list[str]:
    """Return the customer attribute columns: every column that is not a key or label."""
    return [name for name in alerts.columns if name not in ALERT_COLUMNS]


def aggregate_customer_days(alerts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each customer-day's ``first`` alert by key, its number of ``alerts`` and whether their labels agree."""
    attributes_sql = "".join(
        f", `{name}`" for name in get_profile_columns(alerts) if name not in extra_keys
    )
    return aggregate(
        alerts,
        [*CUSTOMER_DAY_KEYS, *extra_keys],
        first=f"min(struct(alert_key, sar_flag{attributes_sql}))",
        alerts="count(*)",
        agreed="min(sar_flag) = max(sar_flag)",
    )


def unpack_first_alerts(customer_days_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the result of ``aggregate_customer_days`` into alert rows, followed by ``extra_cols``."""
    attribute_cols = [
        f"first.`{name}`"
        for name in customer_days_df.schema["first"].dataType.names[1:]
    ]
    return customer_days_df.selectExpr(
        "first.alert_key", *CUSTOMER_DAY_KEYS, *attribute_cols, *extra_cols
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the resolved alert with the smallest key per customer-day, dropping customer-days with conflicting labels."""
    return unpack_first_alerts(
        aggregate_customer_days(alerts.where(IS_RESOLVED)).where("agreed")
    )


def get_valid_alerts(tables: Tables) -> DataFrame:
    """Return the valid alerts from the four alert tables: resolved, free of conflicts, one per customer-day."""
    return deduplicate_alerts(resolve_alerts(tables))


def get_conflicting_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts whose customer-day has conflicting labels, with the distinct count in ``sar_flag_nunique``."""
    resolved_df = alerts.where(IS_RESOLVED).select(*ALERT_COLUMNS)
    label_counts_df = aggregate(
        resolved_df, CUSTOMER_DAY_KEYS, sar_flag_nunique="int(count(DISTINCT sar_flag))"
    )
    return attach(
        resolved_df,
        materialize(label_counts_df.where("sar_flag_nunique > 1")),
        CUSTOMER_DAY_KEYS,
    )


def audit_keys(tables: Tables) -> DataFrame:
    """Return one row per alert key and ``KEY_ISSUES`` entry that applies to it."""
    keys_df = aggregate(
        _aggregate_by_alert_key(
            tables, tables["custinfo"].selectExpr("alert_key", "true AS profiled")
        ),
        ["alert_key"],
        profiled="max(profiled)",
        train_day="max(train_day)",
        public_day="max(public_day)",
        verdict="max(verdict)",
        days_differ="min(train_day) < max(train_day) OR min(public_day) < max(public_day)",
        verdicts_differ="min(verdict) < max(verdict)",
    )
    issues_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in KEY_ISSUES.items()
    )
    return keys_df.selectExpr(
        "alert_key", f"explode(array({issues_sql})) AS issue"
    ).where("issue IS NOT NULL")


def count_labels(alerts: DataFrame) -> DataFrame:
    """Count alerts per label, with ``place`` 1 for the majority class. The global window has only one row per label."""
    counts_df = aggregate(alerts, ["sar_flag"], alerts="count(*)")
    return counts_df.selectExpr(
        "*", "row_number() OVER (ORDER BY alerts DESC, sar_flag) AS place"
    )
