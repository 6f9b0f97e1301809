"""Entry points for the streaming jobs. Each reads Parquet files as they arrive in ``input_dir``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from alertrisk.operators.daily import SOURCES
from alertrisk.operators.rolling import DEFAULT_WINDOW
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.keyed_table import KeyedTable
from alertrisk.streaming.alerts import (
    AlertTables,
    maintain_valid_alerts,
    score_listed_alerts,
)
from alertrisk.streaming.runner import StreamSettings, read_extract_stream
from alertrisk.streaming.transactions import maintain_baselines, maintain_daily_totals

_SOURCES_BY_NAME = {source.name: source for source in SOURCES}


def stream_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: str = "dp",
    pace: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Incrementally update the ``daily`` totals of one transaction source."""
    return maintain_daily_totals(
        read_extract_stream(spark, source, input_dir, pace),
        _SOURCES_BY_NAME[source],
        output_dir,
        pace,
    )


def stream_baselines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: str = "cdtx",
    window: int = DEFAULT_WINDOW,
    pace: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Incrementally update the ``daily`` totals and ``baselines`` of one transaction source."""
    return maintain_baselines(
        read_extract_stream(spark, source, input_dir, pace),
        _SOURCES_BY_NAME[source],
        output_dir,
        window,
        pace,
    )


def stream_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lists_dir: str,
    pace: StreamSettings = StreamSettings(),
) -> AlertTables:
    """Incrementally update ``valid_alerts`` from the ``custinfo`` stream and the alert lists in ``lists_dir``."""
    custinfo_stream = read_extract_stream(spark, "custinfo", input_dir, pace)
    return maintain_valid_alerts(
        custinfo_stream, Extracts(spark, lists_dir), output_dir, pace
    )


def stream_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: StreamSettings = StreamSettings(),
) -> KeyedTable:
    """Incrementally update ``scores`` from the ``public_alert`` stream, using the model saved in ``model_dir``."""
    return score_listed_alerts(
        read_extract_stream(spark, "public_alert", input_dir, pace),
        model_dir,
        output_dir,
        pace,
    )
