"""Build the feature table, combining profile, statement and daily features for each alert.

Alerts and the transactions of all sources are shuffled by customer once. The daily aggregation, the
alignment of sources, the trailing windows and the statement join all reuse that partitioning, so the
wide rows are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import (
    aggregate,
    to_select_exprs,
    with_sql_columns,
    union_by_name,
)
from alertrisk.operators.alert_periods import AlertPeriodBitmap
from alertrisk.operators.alerts import (
    ALERT_COLUMNS,
    CUSTOMER_DAY_KEYS,
    NO_ALERT,
    get_profile_columns,
)
from alertrisk.operators.customer_tasks import CustomerPartitioner, hash_customer_ids
from alertrisk.operators.customers import build_statement_features
from alertrisk.operators.daily import (
    CARDS,
    DAILY_SUFFIX,
    REMITTANCES,
    SOURCES,
    TransactionSource,
    compute_daily_totals,
    make_deposit_source,
)
from alertrisk.operators.rolling import (
    CUSTOMER_WINDOW_SPEC,
    DEFAULT_WINDOW,
    days_since_first_sql,
    with_baselines,
    with_strict_sums,
)
from alertrisk.sources.extracts import Tables

STRICT_WINDOW = 30

# Profile columns whose feature name differs from the column name.
_PROFILE_COLUMN_ALIASES = {"age": "AGE"}
# Holds the original customer ID while ``cust_id`` holds its hash.
_RAW_ID_COLUMN = "plain_cust_id"


@dataclass(frozen=True)
class FeatureSettings:
    """The baseline ``window`` in days, and options for reading account transactions (see ``make_deposit_source``)."""

    window: int = DEFAULT_WINDOW
    convert_fx: bool = False
    debit_code: str = "DB"

    @property
    def sources(self) -> tuple[TransactionSource, ...]:
        return CARDS, make_deposit_source(self.convert_fx, self.debit_code), REMITTANCES


def _filter_to_customers(
    totals_df: DataFrame, customers: DataFrame | None
) -> DataFrame:
    """Semi-join aggregated totals to ``customers``, if given.

    Totals have no hot keys. Spark pushes the join below the aggregation only if it needs no shuffle there.
    """
    return (
        totals_df
        if customers is None
        else totals_df.join(customers, "cust_id", "left_semi")
    )


def _encode_segment_bitmask(source: TransactionSource) -> tuple[str, TransactionSource]:
    """Return SQL for a bitmask of a transaction's segments, and a source that reads it from the ``segments`` column.

    The bitmask is shuffled instead of all the code columns it is derived from.
    """
    bits = {name: 1 << position for position, name in enumerate(source.segments)}
    bitmask_sql = " + ".join(
        ["0", *(f"if({source.segments[name]}, {bit}, 0)" for name, bit in bits.items())]
    )
    return bitmask_sql, replace(
        source,
        segments={name: f"(segments & {bit}) != 0" for name, bit in bits.items()},
    )


def _build_measure_exprs(
    source: TransactionSource, amount_col: str
) -> tuple[dict[str, str], dict[str, str]]:
    """Return a source's aggregates over the unioned rows with ``amount_col`` set, and the columns to add first.

    Distinct counts use a window function, because a distinct aggregate would re-sort the already sorted rows.
    """
    measures = {}
    distinct_counts = {}
    source_filter = f"{amount_col} IS NOT NULL"
    for name, sql in source.measures(amount_col).items():
        if match := re.fullmatch(r"count\(DISTINCT (\w+)\)", sql):
            values_sql = f"collect_set(if({source_filter}, {match[1]}, NULL)) OVER (PARTITION BY cust_id, day)"
            distinct_counts[name], sql = f"bigint(size({values_sql}))", f"max({name})"
        measures[name] = f"{sql} FILTER (WHERE {source_filter})"
    return measures, distinct_counts


def _get_first_active_days(
    transactions: DataFrame, source: TransactionSource
) -> DataFrame:
    """Return each customer's hashed ID and first active day in a source, with the source name as ``opening``."""
    days_df = hash_customer_ids(
        transactions.selectExpr("cust_id", f"`{source.day}` AS day")
    )
    first_days_df = aggregate(days_df, ["cust_id"], day="min(day)").where(
        "day IS NOT NULL"
    )
    return with_sql_columns(first_days_df, opening=f"'{source.name}'")


def _build_timeline(
    alerts: DataFrame,
    tables: Tables,
    sources: Sequence[TransactionSource],
    lookback_days: int | None,
    customers: DataFrame | None,
    prefilter: bool = False,
) -> tuple[DataFrame, dict[str, str], CustomerPartitioner]:
    """Return the full outer join of alerts and daily totals, each measure's history column, and the partitioner.

    Days with no alert in the next ``lookback_days`` days are dropped before aggregation, so wide rows are built
    only for relevant days. With ``prefilter``, most of them are also dropped before the shuffle. They are only
    needed to find the start of a customer's history, which one row per customer and source provides instead.
    """
    transaction_dfs = [tables[source.name] for source in sources]
    partitioner = CustomerPartitioner.of(transaction_dfs or [alerts])
    pre_aggregate = partitioner.is_busy if customers is None else F.lit(True)
    # Keep the raw ID in its own column so it is pruned before the shuffle when callers do not read it.
    input_dfs = [
        alerts.selectExpr(
            *CUSTOMER_DAY_KEYS,
            "struct(* EXCEPT (cust_id, day)) AS alert",
            f"cust_id AS {_RAW_ID_COLUMN}",
        )
    ]
    daily_aggs = {"alert": "first(alert, true)"}
    history_exprs = {}
    distinct_exprs = {}
    first_day_dfs = []
    alert_periods = (
        AlertPeriodBitmap.of(alerts, lookback_days)
        if prefilter and lookback_days is not None
        else None
    )
    for source, df in zip(sources, transaction_dfs):
        name, amount_col = source.name, f"{source.name}_amount"
        is_active = f"{amount_col} IS NOT NULL OR {name} IS NOT NULL"
        if alert_periods:
            first_day_dfs.append(_get_first_active_days(df, source))
            df, is_active = (
                alert_periods.within(df, source.day),
                f"{is_active} OR opening = '{name}'",
            )
        totals_df = _filter_to_customers(
            compute_daily_totals(df.where(pre_aggregate), source), customers
        )
        bitmask_sql, bitmask_source = _encode_segment_bitmask(source)
        input_dfs += [
            with_sql_columns(
                source.prepared(df.where(~pre_aggregate), amount_col),
                segments=bitmask_sql,
            ),
            totals_df.selectExpr(
                *CUSTOMER_DAY_KEYS, f"struct(* EXCEPT (cust_id, day)) AS {name}"
            ),
        ]
        measures, distinct_counts = _build_measure_exprs(bitmask_source, amount_col)
        distinct_exprs |= distinct_counts
        daily_aggs[name] = (
            f"if(count({amount_col}) > 0, struct({', '.join(to_select_exprs(measures))}), first({name}, true))"
        )
        history_exprs[f"{name}_history"] = days_since_first_sql(is_active)

    has_upcoming_alert = f"count(alert) OVER ({CUSTOMER_WINDOW_SPEC} RANGE BETWEEN CURRENT ROW AND {lookback_days} FOLLOWING) > 0"
    partitioned_df = partitioner.place(
        union_by_name(input_dfs).where("day IS NOT NULL"), *first_day_dfs
    )
    filtered_df = with_sql_columns(
        partitioned_df,
        **history_exprs,
        needed="true" if lookback_days is None else has_upcoming_alert,
    ).where("needed")
    passthrough_aggs = {name: f"max({name})" for name in history_exprs} | {
        _RAW_ID_COLUMN: f"first({_RAW_ID_COLUMN}, true)"
    }
    grouped = with_sql_columns(filtered_df, **distinct_exprs).groupBy(
        *CUSTOMER_DAY_KEYS
    )
    timeline_df = grouped.agg(
        *map(F.expr, to_select_exprs(daily_aggs | passthrough_aggs))
    ).selectExpr(
        *CUSTOMER_DAY_KEYS,
        _RAW_ID_COLUMN,
        *(f"{name}.*" for name in daily_aggs),
        *(
            f"if({s.name} IS NULL, NULL, {s.name}_history) AS {s.name}_history"
            for s in sources
        ),
    )
    if lookback_days is None and transaction_dfs:
        # Alert rows already have the raw customer ID; only days without an alert need the lookup.
        ids_df = union_by_name(
            df.select("cust_id") for df in transaction_dfs
        ).distinct()
        id_lookup_df = partitioner.place(
            ids_df.selectExpr("cust_id", "cust_id AS active_id")
        )
        timeline_df = timeline_df.join(id_lookup_df.hint("merge"), "cust_id", "left")
        timeline_df = with_sql_columns(
            timeline_df, **{_RAW_ID_COLUMN: f"coalesce({_RAW_ID_COLUMN}, active_id)"}
        ).drop("active_id")
    history_cols = {
        measure.removesuffix(DAILY_SUFFIX): f"{source.name}_history"
        for source in sources
        for measure in source.measures()
    }
    return timeline_df, history_cols, partitioner


def _compute_activity(
    alerts: DataFrame,
    tables: Tables,
    window: int,
    sources: Sequence[TransactionSource],
    alerts_only: bool,
    customers: DataFrame | None,
    prefilter: bool = False,
) -> tuple[DataFrame, CustomerPartitioner]:
    lookback_days = 2 * window if alerts_only else None
    timeline_df, history_cols, partitioner = _build_timeline(
        alerts, tables, sources, lookback_days, customers, prefilter
    )
    timeline_df = with_baselines(timeline_df, window, history_cols)
    return (
        timeline_df.where("alert_key IS NOT NULL") if alerts_only else timeline_df
    ), partitioner


def _restore_customer_ids(df: DataFrame) -> DataFrame:
    return with_sql_columns(df, cust_id=_RAW_ID_COLUMN).drop(_RAW_ID_COLUMN)


def build_activity_features(
    alerts: DataFrame,
    tables: Tables,
    window: int = DEFAULT_WINDOW,
    sources: Sequence[TransactionSource] = SOURCES,
    alerts_only: bool = True,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build only the transaction features of ``build_features``: daily totals and their baselines."""
    return _restore_customer_ids(
        _compute_activity(alerts, tables, window, sources, alerts_only, customers)[0]
    )


def build_features(
    alerts: DataFrame,
    tables: Tables,
    window: int = DEFAULT_WINDOW,
    sources: Sequence[TransactionSource] = SOURCES,
    alerts_only: bool = True,
    customers: DataFrame | None = None,
    prefilter: bool = False,
) -> DataFrame:
    """Build one row per alert with one column per feature. ``alerts`` must be unique by customer and day.

    If ``alerts_only`` is false, days with transactions but no alert are also kept, labelled ``NO_ALERT``
    and without profile or statement features. Pass a ``customers`` table that covers the alerts to skip
    all other customers. ``prefilter`` returns the same rows, but drops most transactions outside every alert's
    lookback window before the shuffle. It scans ``alerts`` several times, so materialize them first.
    """
    activity_df, partitioner = _compute_activity(
        alerts, tables, window, sources, alerts_only, customers, prefilter
    )
    statements_df = partitioner.place(
        _filter_to_customers(
            build_statement_features(tables["ccba"]).where("cust_id IS NOT NULL"),
            customers,
        )
    )

    feature_exprs = {
        name: name
        for name in activity_df.columns
        if name not in (*alerts.columns, _RAW_ID_COLUMN)
    }
    for name in get_profile_columns(alerts):
        feature_exprs[f"{_PROFILE_COLUMN_ALIASES.get(name, name)}_Profile"] = (
            f"double(`{name}`)"
        )
    for name in statements_df.columns[1:]:
        feature_exprs[name] = f"if(alert_key IS NULL, NULL, double({name}))"
    return _restore_customer_ids(
        activity_df.join(statements_df.hint("merge"), "cust_id", "left")
    ).selectExpr(
        "alert_key",
        *CUSTOMER_DAY_KEYS,
        f"coalesce(sar_flag, {NO_ALERT}) AS sar_flag",
        "if(alert_key IS NULL, NULL, 1) AS sar_flag_nunique",
        *to_select_exprs(dict(sorted(feature_exprs.items()))),
    )


def build_strict_features(
    alerts: DataFrame,
    tables: Tables,
    window: int = STRICT_WINDOW,
    sources: Sequence[TransactionSource] = SOURCES,
) -> DataFrame:
    """Return the alerts with exact daily totals and trailing sums that require a history without gaps.

    Columns are named like ``dp_amtCR`` and ``dp_amtCR_Accum``, so they cannot be mistaken for the
    trailing means of ``build_features``.
    """
    timeline_df, history_cols, _ = _build_timeline(
        alerts, tables, sources, window, None
    )
    timeline_df = _restore_customer_ids(
        with_strict_sums(timeline_df, window, history_cols)
    )
    feature_exprs = {
        _to_strict_column_name(name): name
        for name in timeline_df.columns
        if name not in alerts.columns
    }
    return timeline_df.where("alert_key IS NOT NULL").selectExpr(
        *ALERT_COLUMNS,
        *(f"`{name}`" for name in get_profile_columns(alerts)),
        *to_select_exprs(dict(sorted(feature_exprs.items()))),
    )


def _to_strict_column_name(name: str) -> str:
    return re.sub(
        "[A-Z]",
        lambda match: f"_{match[0].lower()}",
        name.removesuffix(DAILY_SUFFIX),
        count=1,
    )
