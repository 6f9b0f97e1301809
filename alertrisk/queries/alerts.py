"""Queries that validate, split and sample alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.operators.alerts import (
    ALERT_COLUMNS,
    FALSE_ALARM,
    IS_LABELLED,
    IS_RESOLVED,
    UNLABELLED,
    audit_keys,
    get_conflicting_alerts,
    count_labels,
    resolve_alerts,
    get_valid_alerts,
)
from alertrisk.operators.splits import (
    Holdout,
    deal_folds,
    sample_cohort,
    split_by_class,
)
from alertrisk.plans.feature_table import report_conflicts, stage_quarantine
from alertrisk.session import materialize, make_scratch_path
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.schemas import ALERT_TABLES
from alertrisk.sources.store import VersionedTableStore

# Sample size per label; labels not listed are not downsampled.
INSPECTION_SAMPLE = {FALSE_ALARM: 1500}
BALANCED_COHORT = {FALSE_ALARM: 500, UNLABELLED: 500}


def _load_alert_tables(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir).opened(*ALERT_TABLES)


def _load_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        valid_alerts(spark, data_dir).where(IS_LABELLED).select("alert_key", "sar_flag")
    )


def alert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its day and label, quarantining alerts that are missing either."""
    alerts = materialize(resolve_alerts(_load_alert_tables(spark, data_dir)))
    stage_quarantine(
        lambda: alerts,
        VersionedTableStore(spark, make_scratch_path(spark, "labels")),
        data_dir,
    )
    return alerts.where(IS_RESOLVED).select(*ALERT_COLUMNS)


ALERT_LABELS_SQL = """
SELECT * FROM (
    SELECT alert_key, cust_id,
           coalesce((SELECT max(date) FROM train_alert t WHERE t.alert_key = c.alert_key),
                    (SELECT max(date) FROM public_alert p WHERE p.alert_key = c.alert_key)) AS day,
           coalesce((SELECT max(sar_flag) FROM train_answer a WHERE a.alert_key = c.alert_key),
                    (SELECT max(2) FROM public_alert p WHERE p.alert_key = c.alert_key)) AS sar_flag
    FROM (SELECT DISTINCT alert_key, cust_id FROM custinfo) c)
WHERE day IS NOT NULL AND sar_flag IS NOT NULL
"""


def alert_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert keys with missing or inconsistent records across the four alert tables."""
    return audit_keys(_load_alert_tables(spark, data_dir))


ALERT_KEY_AUDIT_SQL = """
WITH c AS (SELECT alert_key FROM custinfo), t AS (SELECT alert_key FROM train_alert),
     a AS (SELECT alert_key FROM train_answer), p AS (SELECT alert_key FROM public_alert)
SELECT alert_key, 'no_day' AS issue FROM (FROM c EXCEPT FROM t EXCEPT FROM p)
UNION SELECT alert_key, 'no_label' FROM (FROM c EXCEPT FROM a EXCEPT FROM p)
UNION SELECT alert_key, 'no_profile' FROM (FROM t UNION FROM a UNION FROM p EXCEPT FROM c)
UNION SELECT alert_key, 'in_both_lists' FROM (FROM t INTERSECT FROM p)
UNION SELECT alert_key, 'day_differs' FROM train_alert GROUP BY 1 HAVING count(DISTINCT date) > 1
UNION SELECT alert_key, 'day_differs' FROM public_alert GROUP BY 1 HAVING count(DISTINCT date) > 1
UNION SELECT alert_key, 'label_differs' FROM train_answer GROUP BY 1 HAVING count(DISTINCT sar_flag) > 1
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts rejected because their customer-day has conflicting labels."""
    conflicts_df = get_conflicting_alerts(
        materialize(
            resolve_alerts(_load_alert_tables(spark, data_dir)).select(*ALERT_COLUMNS)
        )
    )
    report_conflicts(conflicts_df)
    return conflicts_df


LABEL_CONFLICTS_SQL = f"""
SELECT *, (count(DISTINCT sar_flag) OVER (PARTITION BY cust_id, day))::INT AS sar_flag_nunique
FROM ({ALERT_LABELS_SQL}) QUALIFY sar_flag_nunique > 1
"""


def valid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per customer-day with consistent labels, including the customer's profile at alert time."""
    return get_valid_alerts(_load_alert_tables(spark, data_dir))


VALID_ALERTS_SQL = f"""
SELECT * FROM ({ALERT_LABELS_SQL}) JOIN (SELECT DISTINCT * FROM custinfo) USING (alert_key, cust_id)
WINDOW same_day AS (PARTITION BY cust_id, day)
QUALIFY count(DISTINCT sar_flag) OVER same_day = 1 AND alert_key = min(alert_key) OVER same_day
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the valid alerts."""
    return count_labels(valid_alerts(spark, data_dir))


LABEL_COUNTS_SQL = f"""
SELECT sar_flag, count(*) AS alerts, (row_number() OVER (ORDER BY count(*) DESC, sar_flag))::INT AS place
FROM ({VALID_ALERTS_SQL}) GROUP BY sar_flag
"""


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of the labelled period, with labels masked for its last 32 days."""
    masked_df = Holdout().mask(valid_alerts(spark, data_dir))
    return masked_df.select(
        "alert_key", "cust_id", "day", "data_type", "sar_flag", "sar_flag_raw"
    )


TIME_HOLDOUT_SQL = f"""
SELECT alert_key, cust_id, day, if(day < 333, 'tr', 'ts') AS data_type,
       if(day < 333, v.sar_flag, 2) AS sar_flag, v.sar_flag AS sar_flag_raw
FROM ({VALID_ALERTS_SQL}) v WHERE day < 365
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 80/20 train/validation split of the labelled alerts, stratified by class."""
    return split_by_class(_load_labelled_keys(spark, data_dir))


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled alerts to four stratified folds."""
    return deal_folds(_load_labelled_keys(spark, data_dir))


def false_alarm_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 1,500 false alarms for inspection."""
    false_alarms_df = valid_alerts(spark, data_dir).where(f"sar_flag = {FALSE_ALARM}")
    return sample_cohort(
        materialize(false_alarms_df.select(*ALERT_COLUMNS)), INSPECTION_SAMPLE
    )


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported alerts, plus random samples of 500 false alarms and 500 unlabelled alerts."""
    cohort_df = sample_cohort(
        materialize(valid_alerts(spark, data_dir).select(*ALERT_COLUMNS)),
        BALANCED_COHORT,
    )
    return cohort_df.select("sar_flag", "draw", "alert_key", "cust_id", "day")
