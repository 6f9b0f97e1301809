"""Queries for the feature table and its variants, with each row's features packed into an array in name order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import array_expr
from alertrisk.operators.alerts import (
    ALERT_COLUMNS,
    CUSTOMER_DAY_KEYS,
    get_valid_alerts,
)
from alertrisk.operators.customers import STATEMENT_AMOUNTS
from alertrisk.operators.daily import (
    CARDS,
    DEPOSITS,
    REMITTANCES,
    SOURCES,
    compute_daily_totals,
)
from alertrisk.operators.feature_sets import (
    NON_FEATURE_COLUMNS,
    describe_features,
    expand_feature_sets,
    get_feature_names,
)
from alertrisk.operators.features import build_features
from alertrisk.operators.rolling import with_baselines
from alertrisk.operators.splits import Holdout, with_split_tag
from alertrisk.plans.feature_table import (
    compute_features,
    run_feature_table,
    run_strict_feature_table,
)
from alertrisk.plans.refresh import refresh_features, store_features_as_of
from alertrisk.queries.alerts import VALID_ALERTS_SQL
from alertrisk.queries.transactions import (
    CARD_DAILY_SQL,
    DEPOSIT_DAILY_SQL,
    REMIT_DAILY_SQL,
    STATEMENT_PROFILE_SQL,
    get_baseline_columns,
    baselines_sql,
    strict_sums_sql,
)
from alertrisk.session import materialize, make_scratch_path
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.schemas import ALERT_TABLES

log = logging.getLogger(__name__)

# Names of the 144 features derived from the declared extracts, sorted by code point.
FEATURE_NAMES = sorted(
    [
        "risk_rank_Profile",
        "occupation_code_Profile",
        "total_asset_Profile",
        "AGE_Profile",
    ]
    + [
        f"ccba{name}{suffix}_Year"
        for name in STATEMENT_AMOUNTS
        for suffix in ("Amt", "Cnt")
    ]
    + ["ccbacycamAax_Year", "ccbabyymmCnt_Year"]
    + [name for source in SOURCES for name in get_baseline_columns(source)]
)


def _pack_features(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, f"{array_expr(get_feature_names(df))} AS features")


def alert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 144 model features of every valid alert, read back from the written table."""
    return _pack_features(
        run_feature_table(spark, data_dir, make_scratch_path(spark, "features")),
        *NON_FEATURE_COLUMNS,
    )


def customer_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for every customer-day with an alert or any activity; days without an alert have label -1."""
    extracts = Extracts(spark, data_dir).opened()
    panel_df = build_features(get_valid_alerts(extracts), extracts, alerts_only=False)
    return _pack_features(
        panel_df, *CUSTOMER_DAY_KEYS, "alert_key", "sar_flag", "sar_flag_nunique"
    )


CUSTOMER_DAY_PANEL_SQL = f"""
SELECT cust_id, day, alert_key, coalesce(sar_flag, -1) AS sar_flag, sar_flag_nunique,
       [{", ".join(f"{name}::DOUBLE" for name in FEATURE_NAMES)}] AS features
FROM (SELECT *, 1 AS sar_flag_nunique, risk_rank AS risk_rank_Profile, occupation_code AS occupation_code_Profile,
             total_asset AS total_asset_Profile, age AS AGE_Profile
      FROM ({VALID_ALERTS_SQL}) LEFT JOIN ({STATEMENT_PROFILE_SQL}) USING (cust_id))
FULL JOIN ({baselines_sql(CARD_DAILY_SQL, CARDS)}) USING (cust_id, day)
FULL JOIN ({baselines_sql(DEPOSIT_DAILY_SQL, DEPOSITS)}) USING (cust_id, day)
FULL JOIN ({baselines_sql(REMIT_DAILY_SQL, REMITTANCES)}) USING (cust_id, day)
"""
ALERT_FEATURES_SQL = f"""
SELECT alert_key, cust_id, day, sar_flag, sar_flag_nunique, features
FROM ({CUSTOMER_DAY_PANEL_SQL}) WHERE alert_key IS NOT NULL
"""
FEATURE_VALUES_SQL = f"""
SELECT *, coalesce(value, 0) AS x, split_part(feature, '_', -1) AS feature_group
FROM (SELECT alert_key, day, sar_flag, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value
      FROM ({ALERT_FEATURES_SQL}))
"""


def alert_features_refresh(
    spark: SparkSession, data_dir: str, cutoff_day: int = Holdout().end
) -> DataFrame:
    """Snapshot the feature table as of ``cutoff_day``, refresh it, and return each row with its ``change`` type."""
    output_dir = make_scratch_path(spark, "refresh")
    table = store_features_as_of(spark, data_dir, output_dir, cutoff_day)
    changes_df = refresh_features(spark, data_dir, output_dir, since=cutoff_day)
    merged_df = _pack_features(table.read(), *NON_FEATURE_COLUMNS).join(
        changes_df, "alert_key", "left"
    )
    return merged_df.selectExpr(
        "alert_key",
        "coalesce(change, 'unchanged') AS change",
        *NON_FEATURE_COLUMNS[1:],
        "features",
    )


ALERT_FEATURES_REFRESH_SQL = f"""
WITH merged AS ({ALERT_FEATURES_SQL}),
     cards AS (FROM cdtx), deposits AS (FROM dp), remittances AS (FROM remit),
     stored AS (WITH cdtx AS (FROM cards WHERE load_date < 365), dp AS (FROM deposits WHERE load_date < 365),
                     remit AS (FROM remittances WHERE load_date < 365)
                SELECT alert_key, features AS old FROM ({ALERT_FEATURES_SQL}))
SELECT alert_key,
       CASE WHEN day >= 365 THEN 'inserted'
            WHEN list_bool_or([coalesce(abs(pair[1] - pair[2]) > 1e-6, pair[1] IS DISTINCT FROM pair[2])
                               FOR pair IN list_zip(features, old)]) THEN 'updated'
            ELSE 'unchanged' END AS change,
       cust_id, day, sar_flag, sar_flag_nunique, features
FROM merged JOIN stored USING (alert_key)
"""


def alert_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 66 exact features per valid alert, with 30-day rolling sums that require a history without gaps."""
    features_df = run_strict_feature_table(
        spark, data_dir, make_scratch_path(spark, "strict")
    )
    measure_columns = [
        name
        for name in get_feature_names(features_df)
        if name.startswith(tuple(f"{s.name}_" for s in SOURCES))
    ]
    return features_df.selectExpr(
        *(name for name in features_df.columns if name not in measure_columns),
        f"{array_expr(name for name in measure_columns if '_amt' in name)} AS amounts",
        f"{array_expr(name for name in measure_columns if '_amt' not in name)} AS counts",
    )


_STRICT_FEATURE_NAMES = sorted(
    (
        name
        for source in SOURCES
        for name in get_baseline_columns(source)
        if not name.endswith("Diff")
    ),
    key=lambda name: name.removesuffix("_ADate"),
)
ALERT_FEATURES_STRICT_SQL = f"""
SELECT v.*, [{", ".join(name for name in _STRICT_FEATURE_NAMES if "Amt" in name)}] AS amounts,
       [{", ".join(name for name in _STRICT_FEATURE_NAMES if "Amt" not in name)}] AS counts
FROM ({VALID_ALERTS_SQL}) v
LEFT JOIN ({strict_sums_sql(CARD_DAILY_SQL, CARDS, 30)}) USING (cust_id, day)
LEFT JOIN ({strict_sums_sql(DEPOSIT_DAILY_SQL, DEPOSITS, 30)}) USING (cust_id, day)
LEFT JOIN ({strict_sums_sql(REMIT_DAILY_SQL, REMITTANCES, 30)}) USING (cust_id, day)
"""


def alert_card_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, return the deviation of that day's card spending from the customer's prior-week baseline."""
    extracts = Extracts(spark, data_dir).opened(*ALERT_TABLES, "cdtx")
    spending_df = compute_daily_totals(extracts["cdtx"], CARDS).select(
        *CUSTOMER_DAY_KEYS, "cdtxAmt_ADate"
    )
    joined_df = get_valid_alerts(extracts).join(
        with_baselines(spending_df), CUSTOMER_DAY_KEYS, "left"
    )
    return joined_df.select(
        *ALERT_COLUMNS, "cdtxAmt_ADate", "cdtxAmt_Accum", "cdtxAmt_ADateDiff"
    )


ALERT_CARD_DEVIATION_SQL = f"""
SELECT alert_key, cust_id, day, sar_flag, cdtxAmt_ADate, cdtxAmt_Accum, cdtxAmt_ADateDiff
FROM ({VALID_ALERTS_SQL}) LEFT JOIN ({baselines_sql(CARD_DAILY_SQL, CARDS)}) USING (cust_id, day)
"""


def model_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and scoring rows for each of the 12 named feature sets."""
    features_df = materialize(compute_features(Extracts(spark, data_dir)))
    split_counts = dict(
        with_split_tag(features_df.select("sar_flag"))
        .groupBy("data_type")
        .count()
        .collect()
    )
    log.info(
        "%d alerts to train on, %d to score",
        split_counts.get("tr", 0),
        split_counts.get("ts", 0),
    )
    return with_split_tag(expand_feature_sets(features_df)).selectExpr(
        "alert_key",
        "feature_set",
        "data_type",
        "sar_flag",
        "size(features) AS width",
        "features",
    )


MODEL_DATASETS_SQL = f"""
WITH bases(base, plain, diff) AS (VALUES
         ('D', ['ADate'], ['ADateDiff']),
         ('PD', ['Profile', 'ADate'], ['Profile', 'ADateDiff']),
         ('PDA', ['Profile', 'ADate', 'Accum'], ['Profile', 'ADateDiff', 'AccumDiff']),
         ('PDAY', ['Profile', 'ADate', 'Accum', 'Year'], ['Profile', 'ADateDiff', 'AccumDiff', 'Year'])),
     members AS (SELECT base AS feature_set, unnest(plain) AS feature_group FROM bases
                 UNION SELECT base || '_Diff', unnest(diff) FROM bases
                 UNION SELECT base || '_Composite', unnest(plain || diff) FROM bases)
SELECT alert_key, feature_set, if(sar_flag = 2, 'ts', 'tr') AS data_type, sar_flag, count(*)::INT AS width,
       list(x ORDER BY feature) AS features
FROM ({FEATURE_VALUES_SQL}) JOIN members USING (feature_group) GROUP BY alert_key, feature_set, sar_flag
"""


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's group, non-null and null counts, and value range."""
    return describe_features(compute_features(Extracts(spark, data_dir)))


FEATURE_CATALOG_SQL = f"""
SELECT feature, feature_group, count(value) AS filled, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value
FROM ({FEATURE_VALUES_SQL}) GROUP BY feature, feature_group
"""
