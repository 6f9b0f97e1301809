"""Helpers for persisting intermediate results across executor loss and for joining on skewed keys."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from alertrisk.functions.expressions import with_sql_columns
from alertrisk.session import make_scratch_path, get_shared_dir, get_task_count

_CHECKPOINT_SPARK_CONF = {
    # Free disk space: shuffle files are no longer needed once the result is checkpointed to the shared directory.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_settings_lock = threading.Lock()
_active_checkpoints: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory with skew join optimisation, then clean up its shuffle files.

    The session config is overridden only while checkpoints are running; the last one to finish restores it.
    """
    get_shared_dir(spark := df.sparkSession)
    with _settings_lock:
        ref_count, original_conf = _active_checkpoints.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in _CHECKPOINT_SPARK_CONF},
        )
        _active_checkpoints[spark] = ref_count + 1, original_conf
        _set_spark_conf(spark, _CHECKPOINT_SPARK_CONF)
    try:
        # The shuffle cleanup mode is read from the config when a DataFrame is created, so create a new one.
        return df.select("*").checkpoint()
    finally:
        with _settings_lock:
            ref_count, original_conf = _active_checkpoints.pop(spark)
            if ref_count > 1:
                _active_checkpoints[spark] = ref_count - 1, original_conf
            else:
                _set_spark_conf(spark, original_conf)


def _set_spark_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    for name, value in conf.items():
        spark.conf.set(name, value)


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Ensure that every attempt of a task reads its partition of ``df`` in the same order.

    Tasks that process blocks of rows rely on this: a retried task must send each reducer the same data as
    before. DataFrames read from files or checkpoints are returned unchanged. Shuffle output has no guaranteed
    order, so a DataFrame whose plan contains a shuffle is checkpointed first.
    """
    has_shuffle = re.search(
        r"\bExchange ", df._jdf.queryExecution().executedPlan().toString()
    )
    return checkpoint_and_cleanup(df) if has_shuffle else df


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join of ``df`` to ``lookup_df``, allowing a hot key to be split across tasks.

    Adaptive query execution splits a skewed partition only if both join sides read directly from a shuffle. An
    aggregate on the join key does not, so ``lookup_df`` is repartitioned first. Only the join keys are hashed:
    round-robin partitioning would depend on the element order of collected lists, which can change on task retry.
    """
    return df.join(lookup_df.repartition(F.xxhash64(*keys)), list(keys), how)


def compute_bucket_count(
    spark: SparkSession, total_size: float, size_per_bucket: int
) -> int:
    """Return the bucket count for ``total_size``, rounded up to a multiple of the ``group_by_bucket`` task count."""
    min_buckets = get_task_count(spark, total_size, size_per_bucket)
    num_tasks = _get_bucket_task_count(spark, min_buckets)
    return math.ceil(min_buckets / num_tasks) * num_tasks


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows by ``bucket``. Buckets are assigned to tasks round-robin, as hash partitioning would cause skew."""
    num_tasks = _get_bucket_task_count(df.sparkSession, num_buckets)
    return (
        with_sql_columns(df, task=f"int(bucket % {num_tasks})")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
    )


def _get_bucket_task_count(spark: SparkSession, num_buckets: int) -> int:
    return min(num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


class SpillDirectory:
    """Context manager for temporary Parquet tables under the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_scratch_path(spark, "spill")
        self._tables = 0

    def __enter__(self) -> SpillDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        spill_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        spill_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            spill_path, True
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Unlike a checkpoint, the result supports column pruning."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)
