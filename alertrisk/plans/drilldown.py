"""Export a single customer's full history for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertrisk.operators.customers import customer_history
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore


def run_drilldown(
    spark: SparkSession, input_dir: str, output_dir: str, cust_id: str
) -> DataFrame:
    """Write ``customer_history``: one customer's raw rows from all five customer tables, sorted by source and day.

    On tables written by ``load_extracts``, this scans little more than that customer's own rows.
    """
    history_df = customer_history(Extracts(spark, input_dir), cust_id)
    return VersionedTableStore(spark, output_dir).publish(
        "customer_history", history_df.orderBy("source", "day")
    )
