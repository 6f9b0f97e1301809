"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from alertrisk.functions.batches import to_lists
from alertrisk.queries.features import ALERT_FEATURES_SQL
from alertrisk.sources.schemas import EXTRACT_SCHEMAS


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_extract_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named extract's schema, filling omitted columns with nulls."""
    schema = to_arrow_schema(EXTRACT_SCHEMAS[name].schema)
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all eight extracts to ``folder`` and return its path. Omitted extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            build_extract_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_vectors_df(
    spark: SparkSession, vectors: np.ndarray, labels=None, **columns
) -> DataFrame:
    """Create a DataFrame with one alert per matrix row, keyed by row index unless ``alert_key`` is given."""
    data = {
        "alert_key": np.arange(len(vectors)),
        "features": to_lists(np.asarray(vectors, float)),
        **columns,
    }
    if labels is not None:
        data["sar_flag"] = np.asarray(labels, np.int32)
    return spark.createDataFrame(pa.table(data)).checkpoint()


def frame(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by ``sort_columns`` (``alert_key`` by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or ["alert_key"]), ignore_index=True)
    )


class ConcurrentQueryResults:
    """Run queries concurrently on one data directory. Errors are raised in the test that requests the failed query."""

    def __init__(self, spark: SparkSession, data_dir: str, queries: Iterable[Callable]):
        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
                for query in queries
            }

    def table(self, query: Callable) -> pa.Table:
        return self._futures[query].result()

    def frame(self, query: Callable, *sort_columns: str) -> pd.DataFrame:
        return (
            self.table(query)
            .to_pandas()
            .sort_values(list(sort_columns or ["alert_key"]), ignore_index=True)
        )


def to_matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans. It must not have been executed before."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over plan nodes matching ``node_prefix``. It must not have been executed before."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def compute_reference_features(data_dir: str) -> pd.DataFrame:
    """Compute the feature table in DuckDB, independently of Spark, and sort it by alert key."""
    return (
        run_sql(ALERT_FEATURES_SQL, data_dir)
        .to_pandas()
        .sort_values("alert_key", ignore_index=True)
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floating-point values may differ by ``tolerance``."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-10,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
