"""Control totals for reconciling tables before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import union_by_name
from alertrisk.sources.extracts import Tables


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute each column's row count, null count and exact ``total`` in one scan per table; strings sum their lengths."""
    return union_by_name(_compute_table_totals(name, df) for name, df in tables.items())


def _compute_table_totals(table_name: str, df: DataFrame) -> DataFrame:
    totals_sql = ", ".join(
        f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count(`{name}`),
            'total', CAST(coalesce(sum({_control_value_sql(f"`{name}`", dtype)}), 0) AS decimal(38, 6)))"""
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        f"'{table_name}' AS table_name", "inline(totals)"
    )


def _control_value_sql(column: str, dtype: str) -> str:
    return {
        "string": f"length({column})",
        "bigint": f"CAST({column} AS decimal(28, 0))",
    }.get(dtype, column)
