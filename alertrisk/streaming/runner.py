"""Read a landing directory as a file stream and process each micro-batch with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from alertrisk.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from alertrisk.sources.schemas import EXTRACT_SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Late rows must not be dropped, so state is unbounded. RocksDB keeps it off-heap, and each batch uploads only a changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, state and output table settings for a streaming query.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped; otherwise it processes
    the available files and exits. ``state_partitions`` is fixed permanently on the first run, and 0 uses the
    session's shuffle partition count. Every micro-batch writes files for each state partition. The first run
    also fixes the output tables' ``buckets``; a micro-batch compacts only the buckets it modifies. For
    ``retention``, see ``KeyedTable``.
    """

    interval: str = ""
    files_per_batch: int = 1000
    state_partitions: int = 0
    buckets: int = DEFAULT_BUCKETS
    retention: int = 0

    def table(
        self, path: str, keys: Sequence[str], template_df: DataFrame
    ) -> KeyedTable:
        """Return a ``KeyedTable`` at ``path`` with these settings and the schema of ``template_df``."""
        return KeyedTable(
            template_df.sparkSession,
            path,
            keys,
            template_df.schema,
            self.buckets,
            self.retention,
        )


def read_extract_stream(
    spark: SparkSession,
    extract_name: str,
    input_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the named extract's schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[extract_name].schema)
    return reader.option("maxFilesPerTrigger", settings.files_per_batch).parquet(
        input_dir
    )


def run_update_stream(
    updates_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    settings: StreamSettings,
) -> None:
    """Call ``process_batch`` with each micro-batch's updated rows, storing progress and state in ``checkpoint_dir``.

    On restart, Spark replays the unfinished batch from the same state, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        updates_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _override_state_settings(updates_df.sparkSession, settings.state_partitions):
        query = writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
    query.awaitTermination()


@contextmanager
def _override_state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the state store config. A query copies the session config on start, so it can then be restored."""
    overrides = _STATE_STORE_CONF | (
        {_SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}
    )
    with _STREAM_START_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
