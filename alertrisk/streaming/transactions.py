"""Incrementally update daily totals and rolling baselines as transactions arrive.

There is no watermark: a transaction may arrive months late and must still update its day's totals. The
state is one row of totals per customer-day, stored in RocksDB.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate
from alertrisk.operators.alerts import CUSTOMER_DAY_KEYS
from alertrisk.operators.daily import TransactionSource, compute_daily_totals
from alertrisk.operators.rolling import DEFAULT_WINDOW, with_baselines
from alertrisk.sources.keyed_table import KeyedTable
from alertrisk.streaming.runner import StreamSettings, run_update_stream


def _compute_running_totals(
    transactions: DataFrame, source: TransactionSource
) -> DataFrame:
    """Compute daily totals on a stream.

    Streaming does not support ``count(DISTINCT)``, so it is rewritten to use ``collect_set``. Each set is
    bounded by the number of bank branches.
    """
    streaming_measures = {
        name: re.sub(
            r"count\(DISTINCT (\w+)\)", r"bigint(size(collect_set(\1)))", measure
        )
        for name, measure in source.other_measures.items()
    }
    return compute_daily_totals(
        transactions, replace(source, other_measures=streaming_measures)
    )


def maintain_daily_totals(
    transactions: DataFrame,
    source: TransactionSource,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Upsert the customer-days updated by each micro-batch into ``daily``."""
    totals_df = _compute_running_totals(transactions, source)
    daily_table = settings.table(f"{output_dir}/daily", CUSTOMER_DAY_KEYS, totals_df)
    run_update_stream(totals_df, daily_table.upsert, f"{output_dir}/progress", settings)
    return daily_table


def maintain_baselines(
    transactions: DataFrame,
    source: TransactionSource,
    output_dir: str,
    window: int = DEFAULT_WINDOW,
    settings: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Update ``daily`` and recompute each affected customer's ``baselines`` from their earliest changed day onward."""
    totals_df = _compute_running_totals(transactions, source)
    daily_table = settings.table(f"{output_dir}/daily", CUSTOMER_DAY_KEYS, totals_df)
    baselines_table = settings.table(
        f"{output_dir}/baselines", CUSTOMER_DAY_KEYS, with_baselines(totals_df, window)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        affected_customers_df = aggregate(
            daily_table.upsert(batch_df), ["cust_id"], touched_from="min(day)"
        )
        recomputed_df = with_baselines(
            daily_table.look_up(affected_customers_df).join(
                affected_customers_df, "cust_id"
            ),
            window,
        )
        baselines_table.upsert(
            recomputed_df.where("day >= touched_from").drop("touched_from")
        )

    run_update_stream(totals_df, upsert_batch, f"{output_dir}/progress", settings)
    return baselines_table
