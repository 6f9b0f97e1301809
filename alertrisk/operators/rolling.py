"""Trailing-window baselines over each customer's daily totals.

The windows use range frames over calendar days on the sparse daily rows, so idle days need not be generated.
They run after the daily aggregation, so even the busiest customer has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import to_select_exprs, with_sql_columns
from alertrisk.operators.alerts import CUSTOMER_DAY_KEYS
from alertrisk.operators.daily import get_daily_measures

DEFAULT_WINDOW = 7

CUSTOMER_WINDOW_SPEC = "PARTITION BY cust_id ORDER BY day"


def _trailing_window_sql(days: int) -> str:
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    return f"({CUSTOMER_WINDOW_SPEC} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def days_since_first_sql(is_active: str = "true") -> str:
    """Return SQL for the number of days since the customer's first row that satisfies ``is_active``."""
    return f"day - min(if({is_active}, day, NULL)) OVER ({CUSTOMER_WINDOW_SPEC})"


def with_baselines(
    daily_df: DataFrame,
    window: int = DEFAULT_WINDOW,
    history_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add three baseline columns for every ``_ADate`` measure ``x``, and cast all four to double.

    Let ``m(w)`` be the mean of ``x`` over the previous ``w`` days, counting idle days as 0 and
    excluding days before the customer's first:

    * ``_Accum`` is the baseline ``m(window)``,
    * ``_AccumDiff`` is the baseline extrapolated by its trend, ``2 m(window) - m(2 window)``,
    * ``_ADateDiff`` is the day's deviation from the baseline.

    Sums and differences keep the measures' exact types; only the final division uses doubles, so a very large
    amount and its reversal cancel exactly.

    The new columns are null on the customer's first day. If ``daily_df`` mixes sources or omits early days,
    ``history_cols`` maps each measure to a column holding ``days_since_first_sql`` for its source, null on
    days when that source is idle.
    """
    measures = get_daily_measures(daily_df)
    if history_cols is None:
        daily_df, history_cols = with_sql_columns(
            daily_df, history=days_since_first_sql()
        ), dict.fromkeys(measures, "history")
    spans = {"short": window, "long": 2 * window}
    window_exprs = {
        f"{history_col}_{span}": f"if({history_col} > 0, least({history_col}, {length}), NULL)"
        for history_col in history_cols.values()
        for span, length in spans.items()
    }
    feature_exprs = {}
    for name in measures:
        for span, length in spans.items():
            window_exprs[f"{name}_{span}"] = (
                f"sum({name}_ADate) OVER {_trailing_window_sql(length)}"
            )
        current_value, short_sum, long_sum = (
            f"coalesce({name}_{suffix}, 0)" for suffix in ("ADate", *spans)
        )
        short_days, long_days = (f"{history_cols[name]}_{span}" for span in spans)
        trend_numerator = f"{short_sum} * (2 * {long_days}) - {long_sum} * {short_days}"
        feature_exprs[f"{name}_ADate"] = f"double({name}_ADate)"
        feature_exprs[f"{name}_ADateDiff"] = (
            f"double({current_value} * {short_days} - {short_sum}) / {short_days}"
        )
        feature_exprs[f"{name}_Accum"] = f"double({short_sum}) / {short_days}"
        feature_exprs[f"{name}_AccumDiff"] = (
            f"double({trend_numerator}) / ({short_days} * {long_days})"
        )
    passthrough_cols = [
        f"`{name}`"
        for name in daily_df.columns
        if name not in (*feature_exprs, *history_cols.values())
    ]
    return with_sql_columns(daily_df, **window_exprs).selectExpr(
        *passthrough_cols, *to_select_exprs(feature_exprs)
    )


def with_strict_sums(
    daily_df: DataFrame, window: int = 5, history_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``_Accum``, each measure's exact sum over the previous ``window`` days, or null if any day is missing.

    See ``with_baselines`` for ``history_cols``.
    """
    window_spec = _trailing_window_sql(window)
    dtypes = dict(daily_df.dtypes)
    sum_exprs = {}
    for name in get_daily_measures(daily_df):
        value_col = f"{name}_ADate"
        is_complete = f"count({value_col}) OVER {window_spec} = {window}"
        if history_cols:
            is_complete += f" AND {history_cols[name]} IS NOT NULL"
        sum_exprs[f"{name}_Accum"] = (
            f"if({is_complete}, CAST(sum({value_col}) OVER {window_spec} AS {dtypes[value_col]}), NULL)"
        )
    return with_sql_columns(daily_df, **sum_exprs).drop(
        *set((history_cols or {}).values())
    )


def fill_idle_days(daily_df: DataFrame) -> DataFrame:
    """Add a row of zeros for each idle day between a customer's first and last ``active`` day."""
    last_idle_day = f"lead(day - 1) OVER ({CUSTOMER_WINDOW_SPEC})"
    gaps_df = daily_df.selectExpr(
        "*", "day AS active_day", f"coalesce({last_idle_day}, day) AS until"
    ).drop("day")
    days_df = gaps_df.selectExpr("*", "explode(sequence(active_day, until)) AS day")
    value_exprs = {
        name: f"if(day = active_day, {name}, 0)"
        for name in daily_df.columns
        if name not in CUSTOMER_DAY_KEYS
    }
    return days_df.selectExpr(
        *CUSTOMER_DAY_KEYS, "day = active_day AS active", *to_select_exprs(value_exprs)
    )
