"""Daily aggregates, rolling windows and per-customer views of the transaction tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from alertrisk.functions.expressions import array_expr
from alertrisk.operators.alerts import CUSTOMER_DAY_KEYS
from alertrisk.operators.customers import (
    STATEMENT_AMOUNTS,
    compute_activity_spans,
    customer_history,
    get_most_alerted_customer,
    build_statement_features,
)
from alertrisk.operators.daily import (
    CARDS,
    DAILY_SUFFIX,
    DEPOSITS,
    REMITTANCES,
    TransactionSource,
    compute_daily_totals,
    make_deposit_source,
)
from alertrisk.operators.feature_sets import get_feature_names
from alertrisk.operators.rolling import fill_idle_days, with_baselines, with_strict_sums
from alertrisk.session import make_scratch_path
from alertrisk.sources.deliveries import load_deliveries
from alertrisk.sources.extracts import Extracts


def _segment_totals_sql(
    prefix: str, amount_expr: str, sql_type: str, segments: dict[str, str]
) -> str:
    return ",\n".join(
        f"(sum(coalesce({amount_expr}, 0)) FILTER ({predicate}))::{sql_type} AS {prefix}Amt{name}_ADate, "
        f"nullif(count(*) FILTER ({predicate}), 0) AS {prefix}Cnt{name}_ADate"
        for name, predicate in segments.items()
    )


def _date_spine_sql(daily_sql: str) -> str:
    return f"""
    WITH daily AS ({daily_sql})
    SELECT * FROM (SELECT cust_id, unnest(range(min(day), max(day) + 1))::INT AS day FROM daily GROUP BY cust_id)
    LEFT JOIN (SELECT *, true AS active FROM daily) USING (cust_id, day)"""


def _trailing_aggregates_sql(
    daily_sql: str, source: TransactionSource, select_template: str
) -> str:
    measures = (name.removesuffix(DAILY_SUFFIX) for name in source.measures())
    return f"""
    SELECT cust_id, day, {", ".join(select_template.format(x=name) for name in measures)} FROM ({_date_spine_sql(daily_sql)})
    WINDOW by_day AS (PARTITION BY cust_id ORDER BY day) QUALIFY active"""


def baselines_sql(daily_sql: str, source: TransactionSource) -> str:
    """Build reference SQL for the baselines by joining to a date spine and averaging over the preceding rows."""
    avg_7d, avg_14d = (
        f"avg(coalesce({{x}}_ADate, 0)) OVER (by_day ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"
        for days in (7, 14)
    )
    select_template = f"""{{x}}_ADate::DOUBLE AS {{x}}_ADate, coalesce({{x}}_ADate, 0) - {avg_7d} AS {{x}}_ADateDiff,
        {avg_7d} AS {{x}}_Accum, 2 * {avg_7d} - {avg_14d} AS {{x}}_AccumDiff"""
    return _trailing_aggregates_sql(daily_sql, source, select_template)


def strict_sums_sql(daily_sql: str, source: TransactionSource, window_days: int) -> str:
    """Build reference SQL for trailing sums that are null unless every day in the window has a value."""
    over_clause = f"OVER (by_day ROWS BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"
    sum_expr = f"if(count({{x}}_ADate) {over_clause} = {window_days}, sum({{x}}_ADate) {over_clause}, NULL)"
    return _trailing_aggregates_sql(
        daily_sql,
        source,
        f"{{x}}_ADate, cast_to_type({sum_expr}, {{x}}_ADate) AS {{x}}_Accum",
    )


def card_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card purchases per customer-day, split by domestic and foreign currency and country."""
    return compute_daily_totals(Extracts(spark, data_dir)["cdtx"], CARDS)


_CARD_SEGMENTS = {
    "": "true",
    "NTD": "cur_type = 47",
    "FC": "cur_type IS DISTINCT FROM 47",
    "TW": "country = 130",
    "F": "country IS DISTINCT FROM 130",
}
CARD_DAILY_SQL = f"""
SELECT cust_id, date AS day, {_segment_totals_sql("cdtx", "amt", "DECIMAL(28, 2)", _CARD_SEGMENTS)}
FROM cdtx GROUP BY cust_id, date
"""


def deposit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account transactions per customer-day by direction and channel, and count distinct branches."""
    return compute_daily_totals(Extracts(spark, data_dir)["dp"], DEPOSITS)


_DEPOSIT_SEGMENTS = {
    "": "true",
    "CR": "debit_credit = 'CR'",
    "DB": "debit_credit = 'DB'",
    "CC": "tx_type = 1 AND info_asset_code = 12",
    "NCC": "(tx_type = 1 AND info_asset_code = 12) IS NOT TRUE",
    "CBank": "cross_bank = 1",
    "InBank": "cross_bank = 0",
    "ATM": "atm = 1",
    "NATM": "atm = 0",
}
DEPOSIT_DAILY_SQL = f"""
SELECT cust_id, tx_date AS day, {_segment_totals_sql("dp", "tx_amt", "DECIMAL(28, 2)", _DEPOSIT_SEGMENTS)},
       count(DISTINCT txbranch) AS dpBranchNunique_ADate
FROM dp GROUP BY cust_id, tx_date
"""


def deposit_daily_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily account totals in domestic currency and count the amounts with no exchange rate."""
    unconverted_measure = {
        "Unconverted": "count_if(tx_amt IS NOT NULL AND exchg_rate IS NULL)"
    }
    source = replace(
        make_deposit_source(convert_fx=True), other_measures=unconverted_measure
    )
    daily_df = compute_daily_totals(Extracts(spark, data_dir)["dp"], source)
    amount_columns = [name for name in daily_df.columns if name.startswith("dpAmt")]
    return daily_df.selectExpr(
        *CUSTOMER_DAY_KEYS, *amount_columns, "dpUnconverted_ADate AS unconverted"
    )


DEPOSIT_DAILY_CONVERTED_SQL = f"""
SELECT cust_id, day, COLUMNS('dpAmt'), unconverted FROM (
    SELECT cust_id, tx_date AS day, count(tx_amt) FILTER (exchg_rate IS NULL) AS unconverted,
           {_segment_totals_sql("dp", "tx_amt::DECIMAL(24, 2) * exchg_rate", "DECIMAL(38, 8)", _DEPOSIT_SEGMENTS)}
    FROM dp GROUP BY cust_id, tx_date)
"""


def remit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate foreign remittances per customer-day."""
    return compute_daily_totals(Extracts(spark, data_dir)["remit"], REMITTANCES)


REMIT_DAILY_SQL = """
SELECT cust_id, trans_date AS day, coalesce(sum(trade_amount_usd), 0)::DECIMAL(28, 2) AS remitAmt_ADate,
       count(trans_no) AS remitCnt_ADate
FROM remit GROUP BY cust_id, trans_date
"""


def remit_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily remittance series with inactive days zero-filled."""
    return fill_idle_days(remit_daily(spark, data_dir))


REMIT_DATE_SPINE_SQL = f"""
SELECT cust_id, day, active IS TRUE AS active, coalesce(remitAmt_ADate, 0) AS remitAmt_ADate,
       coalesce(remitCnt_ADate, 0) AS remitCnt_ADate
FROM ({_date_spine_sql(REMIT_DAILY_SQL)})
"""


def _compute_rolling_features(
    spark: SparkSession, data_dir: str, source: TransactionSource
) -> DataFrame:
    rolling_df = with_baselines(
        compute_daily_totals(Extracts(spark, data_dir)[source.name], source)
    )
    return rolling_df.selectExpr(
        *CUSTOMER_DAY_KEYS, f"{array_expr(get_feature_names(rolling_df))} AS features"
    )


def get_baseline_columns(source: TransactionSource) -> list[str]:
    """Return the column names that ``with_baselines`` produces for a source, sorted by code point."""
    suffixes = ("_ADate", "_ADateDiff", "_Accum", "_AccumDiff")
    return sorted(
        name.replace(DAILY_SUFFIX, suffix)
        for name in source.measures()
        for suffix in suffixes
    )


def _rolling_features_sql(daily_sql: str, source: TransactionSource) -> str:
    column_list = ", ".join(get_baseline_columns(source))
    return f"SELECT cust_id, day, [{column_list}] AS features FROM ({baselines_sql(daily_sql, source)})"


def deposit_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 account measures with their 7-day baseline, trend and deviation per active customer-day."""
    return _compute_rolling_features(spark, data_dir, DEPOSITS)


DEPOSIT_ROLLING_SQL = _rolling_features_sql(DEPOSIT_DAILY_SQL, DEPOSITS)


def card_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10 card measures with their 7-day baseline, trend and deviation per active customer-day."""
    return _compute_rolling_features(spark, data_dir, CARDS)


CARD_ROLLING_SQL = _rolling_features_sql(CARD_DAILY_SQL, CARDS)


def remit_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2 remittance measures with their 7-day baseline, trend and deviation per active customer-day."""
    return _compute_rolling_features(spark, data_dir, REMITTANCES)


REMIT_ROLLING_SQL = _rolling_features_sql(REMIT_DAILY_SQL, REMITTANCES)


def card_trailing_sum_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum card activity over the previous five days; a sum is null if any of those days is missing."""
    return with_strict_sums(card_daily(spark, data_dir), window=5).drop(
        *CARDS.measures()
    )


CARD_TRAILING_SUM_STRICT_SQL = f"""
SELECT cust_id, day, COLUMNS('_Accum') FROM ({strict_sums_sql(CARD_DAILY_SQL, CARDS, 5)})
"""


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's monthly card statements into 16 yearly features."""
    return build_statement_features(Extracts(spark, data_dir)["ccba"])


_STATEMENT_MEAN_EXPRS = [
    f"avg(nullif({name}, 0)) AS ccba{name}Amt_Year" for name in STATEMENT_AMOUNTS
]
_STATEMENT_COUNT_EXPRS = [
    f"count(*) FILTER ({c} IS DISTINCT FROM 0) AS ccba{c}Cnt_Year"
    for c in (*STATEMENT_AMOUNTS, "byymm")
]
STATEMENT_PROFILE_SQL = f"""
SELECT cust_id, {", ".join(_STATEMENT_MEAN_EXPRS[:2])}, max(nullif(cycam, 0))::DOUBLE AS ccbacycamAax_Year,
       {", ".join(_STATEMENT_MEAN_EXPRS[2:] + _STATEMENT_COUNT_EXPRS)}
FROM ccba GROUP BY cust_id
"""


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day, last day and number of active days per transaction source and customer."""
    return compute_activity_spans(
        Extracts(spark, data_dir).opened("cdtx", "dp", "remit")
    )


ACTIVE_CUSTOMERS_SQL = """
SELECT source, cust_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
FROM (SELECT 'cdtx' AS source, cust_id, date AS day FROM cdtx
      UNION ALL SELECT 'dp', cust_id, tx_date FROM dp
      UNION ALL SELECT 'remit', cust_id, trans_date FROM remit)
GROUP BY source, cust_id
"""


def customer_drilldown(
    spark: SparkSession, data_dir: str, cust_id: str | None = None
) -> DataFrame:
    """Return all raw rows for one customer, defaulting to the customer with the most alerts."""
    extracts = Extracts(spark, data_dir).opened(
        "custinfo", "ccba", "cdtx", "dp", "remit"
    )
    return customer_history(
        extracts,
        get_most_alerted_customer(extracts["custinfo"]) if cust_id is None else cust_id,
    )


CUSTOMER_DRILLDOWN_SQL = """
SELECT source, cust_id, day, * EXCLUDE (source, cust_id, day, load_date), load_date FROM (
    SELECT 'custinfo' AS source, * FROM custinfo
    UNION ALL BY NAME SELECT 'ccba' AS source, * RENAME (byymm AS day) FROM ccba
    UNION ALL BY NAME SELECT 'cdtx' AS source, * RENAME (date AS day) FROM cdtx
    UNION ALL BY NAME SELECT 'dp' AS source, * RENAME (tx_date AS day) FROM dp
    UNION ALL BY NAME SELECT 'remit' AS source, * RENAME (trans_date AS day) FROM remit)
WHERE cust_id = (SELECT cust_id FROM custinfo GROUP BY cust_id ORDER BY count(DISTINCT alert_key) DESC, cust_id LIMIT 1)
"""


def dp_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered account-transaction files, returning each line's status and, if valid, its typed columns."""
    return (
        load_deliveries(spark, data_dir, make_scratch_path(spark, "deliveries"))
        .lines()
        .drop("text")
    )
