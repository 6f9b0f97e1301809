"""Exact row numbering and order statistics without sorting a whole table or class in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate, with_sql_columns, double_literal
from alertrisk.operators.alerts import REPORTED
from alertrisk.operators.joins import attach
from alertrisk.session import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``idx``, a row's 0-based position in its ``by`` group, and ``group_size``.

    Rows are range-partitioned and numbered within partitions; the window runs only over per-partition
    row counts. ``order_by`` should end in a unique key, which also lets a run of equal values span
    several partitions. The input is read twice, so materialize it if it is expensive to compute.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by)
    sorted_df = materialize(
        with_sql_columns(
            partitioned_df.sortWithinPartitions(*by, *order_by),
            slice="spark_partition_id()",
            sequence="monotonically_increasing_id()",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets_df = aggregate(
        sorted_df, [*by, "slice"], size="count(*)", start="min(sequence)"
    ).selectExpr(
        *by,
        "slice",
        f"sum(size) OVER ({partition_clause} ORDER BY slice) - size - start AS shift",
        f"sum(size) OVER ({partition_clause}) AS group_size",
    )
    joined_df = attach(sorted_df, materialize(offsets_df), [*by, "slice"])
    return joined_df.selectExpr(*df.columns, "sequence + shift AS idx", "group_size")


def rank_alerts(scores_df: DataFrame) -> DataFrame:
    """Sort by descending ``sar_prob``, then ascending ``alert_key``, and add the 0-based position as ``idx``."""
    return with_row_index(scores_df, [F.desc("sar_prob"), "alert_key"]).drop(
        "group_size"
    )


def compute_score_threshold(
    scores_df: DataFrame, quantile: float = 0.95
) -> float | None:
    """Return the ``sar_prob`` at 0-based ascending position ``floor(quantile * n)``, without interpolation."""
    fraction = Fraction(str(quantile))
    ranked_df = with_row_index(
        scores_df.select("alert_key", "sar_prob"), ["sar_prob", "alert_key"]
    )
    position_expr = f"least(group_size * {fraction.numerator} DIV {fraction.denominator}, group_size - 1)"
    return (
        ranked_df.where(f"idx = {position_expr}").selectExpr("max(sar_prob)").first()[0]
    )


def flag_high_scoring_negatives(
    scores_df: DataFrame, threshold: float | None
) -> DataFrame:
    """Add ``threshold`` and a ``kept`` flag that is false for negatives scoring at or above the threshold."""
    threshold_expr = double_literal(threshold)
    return with_sql_columns(
        scores_df,
        threshold=threshold_expr,
        kept=f"sar_flag = {REPORTED} OR sar_prob < {threshold_expr}",
    )
