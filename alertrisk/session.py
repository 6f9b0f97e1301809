"""The Spark session, its shared scratch space, and ways to size and overlap jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
VECTOR_ELEMENTS_PER_TASK = 1_500_000

_TEMP_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary tables")


def build_session(
    app_name: str = "alertrisk", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and shuffle width are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The wide feature plans alone overflow the default cache of 100 generated classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Otherwise every adaptive step formats its whole plan, and every call records its Python stack.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Faster than TCP between executor and Python worker, and free of its stalls.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder and context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="alertrisk-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the shared folder, for output that the caller gives no place of its own."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where they outlive any executor."""
    get_shared_dir(rows.sparkSession)
    stored = run_and_release_shuffles(rows, lambda own: own.checkpoint())
    _TEMP_TABLES.get([]).append(stored)
    return stored


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the checkpoints that ``materialize`` wrote within the block, also ``concurrently``, when it ends."""
    outer = _TEMP_TABLES.set(made := [])
    try:
        yield
    finally:
        _TEMP_TABLES.reset(outer)
        for table in made:
            spark, checkpoint = (
                table.sparkSession,
                table._jdf.queryExecution().logical().rdd().getCheckpointFile(),
            )
            own_folder = spark._jvm.org.apache.hadoop.fs.Path(checkpoint.get())
            own_folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                own_folder, True
            )


def run_and_release_shuffles(rows: DataFrame, action: Callable[[DataFrame], T]) -> T:
    """Run an ``action`` whose result no longer needs ``rows``, and have Spark free the shuffles behind them.

    Spark would keep their files until the driver happens to collect garbage, so those of all steps of a job
    would pile up. The action gets a plan of its own, which leaves ``rows`` usable.
    """
    own = rows.select("*")
    result = action(own)
    own.rdd.cleanShuffleDependencies()
    return result


def get_task_count(
    spark: SparkSession, items: float = 0, items_per_task: int = 1
) -> int:
    """Tasks for a compute-heavy stage: one per core at least, and more as the work grows.

    Adaptive execution sizes stages by bytes and would fold such a stage into too few tasks.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(items / items_per_task))


def get_vector_task_count(spark: SparkSession, numbers: float) -> int:
    """Tasks for a stage that takes vectors with this many ``numbers`` in all through Python."""
    return get_task_count(spark, numbers, VECTOR_ELEMENTS_PER_TASK)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent chains of Spark jobs side by side and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def computed_once(method: Callable[[Any], T]) -> Callable[[Any], T]:
    """Remember a method's result per object; threads that ask meanwhile wait for it."""

    @wraps(method)
    def remembered(self: Any) -> T:
        lock, result = vars(self).setdefault(
            f"once {method.__name__}", (threading.Lock(), [])
        )
        with lock:
            if not result:
                result.append(method(self))
        return result[0]

    return remembered
