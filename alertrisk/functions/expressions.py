"""Build wide projections and aggregations from SQL expressions.

The feature table has about 150 columns. Passing their expressions to Spark as strings in one call is much
cheaper than building each from ``Column`` objects, which costs a JVM round trip per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into ``selectExpr`` arguments."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Like ``withColumns``, but with SQL expressions: replace existing columns in place and append new ones."""
    return rows.selectExpr(
        *to_select_exprs({name: f"`{name}`" for name in rows.columns} | expressions)
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Like ``groupBy(keys).agg(...)``, but with SQL expressions."""
    agg_struct = F.expr(f"struct({', '.join(to_select_exprs(agg_exprs))}) AS measures")
    return rows.groupBy(*keys).agg(agg_struct).selectExpr(*keys, "measures.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so a skewed group is never sent to one task in full.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_sql_columns(rows, rank=rank_expr).where(f"rank <= {n}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def array_expr(columns: Iterable[str], template: str = "{}") -> str:
    """Return SQL for an array of ``columns``, each formatted with ``template``."""
    return f"array({', '.join(template.format(f'`{name}`') for name in columns)})"


def any_of_expr(predicates: Sequence[str]) -> str:
    """Combine ``predicates`` with OR as a balanced tree, so the SQL stays shallow even with hundreds of them."""
    mid = len(predicates) // 2
    return (
        f"({any_of_expr(predicates[:mid])} OR {any_of_expr(predicates[mid:])})"
        if mid
        else predicates[0]
    )


def double_literal(value: float | None) -> str:
    """Return a lossless SQL literal for a double, or a typed null for ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def vector_literal(values: Iterable[float]) -> str:
    """Return lossless SQL for an array of doubles, encoded as a single token that Spark constant-folds."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def l2_norm_expr(column: str) -> str:
    """Return SQL for the L2 norm of an array column."""
    return f"sqrt(aggregate({column}, 0D, (total, x) -> total + x * x))"
