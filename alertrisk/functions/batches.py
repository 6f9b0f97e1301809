"""Run NumPy on Arrow batches of vector rows, for the linear algebra that SQL cannot express.

Vectors are stored in an ``array<double>`` column named ``features``. A ``space`` column of small
integers identifies independent datasets, such as the folds and feature sets of an experiment, so that
one Spark job can process all of them. All vectors in a space have the same dimension.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import cached_property, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertrisk.session import materialize

Summary = TypeVar("Summary")
Output = TypeVar("Output", pa.RecordBatch, pa.Array)
Columns = Mapping[str, Any]

# Maximum number of partial aggregates per key merged at one node of the tree aggregation.
MERGE_FAN_IN = 48
# A task buffers up to this much output while reading its input. On some Linux kernels the TCP
# connection to a Python worker can deadlock when the buffers in both directions are full.
HELD_OUTPUT_BYTES = 128 << 20


def with_default_space(rows: DataFrame) -> DataFrame:
    """Add a ``space`` column set to 0 if the DataFrame has none."""
    return rows if "space" in rows.columns else rows.selectExpr("0 AS space", "*")


def space_lookup_expr(values: Mapping[int, str | int]) -> str:
    """Return SQL that looks up the row's ``space`` in ``values``, giving null if it is missing."""
    elements = ", ".join(
        str(values.get(space, "NULL")) for space in range(max(values, default=0) + 1)
    )
    return f"get(array({elements}), space)"


def to_schema_ddl(rows: DataFrame, prefix: str = "") -> str:
    """Return the schema of ``rows`` as a DDL string."""
    return ", ".join(f"`{prefix}{name}` {dtype}" for name, dtype in rows.dtypes)


def get_arrow_columns(table: pa.Table, prefix: str = "") -> dict[str, pa.ChunkedArray]:
    """Return the columns of an Arrow table, keyed by name."""
    return {f"{prefix}{name}": table[name] for name in table.column_names}


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_block(
    table: pa.Table, compression: str | pa.Codec | None = None
) -> bytes:
    """Serialize a table to a single Arrow IPC blob, which Spark transfers much faster than individual values."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_block(block: pa.Scalar) -> pa.Table:
    """Deserialize a block written by ``serialize_block``."""
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def partition_by_column(
    table: pa.Table, column: str = "space"
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct value of an integer column with its matching rows."""
    values = table[column].to_numpy()
    distinct_values = np.unique(values)
    for value in distinct_values:
        yield int(value), (
            table if len(distinct_values) == 1 else table.filter(values == value)
        )


def buffer_outputs(outputs: Iterable[Output]) -> Iterator[Output]:
    """Buffer Arrow batches or arrays, flushing whenever the buffer exceeds ``HELD_OUTPUT_BYTES``."""
    buffer, buffered_bytes = [], 0
    for output in outputs:
        buffer.append(output)
        buffered_bytes += output.nbytes
        if buffered_bytes > HELD_OUTPUT_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def fill_missing_columns(block: Columns, arrow_schema: pa.Schema) -> Columns:
    """Add a null column for each field of ``arrow_schema`` that is missing from ``block``."""
    num_rows = len(next(iter(block.values())))
    return {
        **block,
        **{
            field.name: pa.nulls(num_rows, field.type)
            for field in arrow_schema
            if field.name not in block
        },
    }


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition; it takes an iterator of batches and yields blocks of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = transform(map(pa.table, batches))
        return buffer_outputs(
            batch
            for block in blocks
            for batch in pa.table(dict(block), schema=arrow_schema).to_batches()
        )

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame, transform: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each batch; it takes an Arrow table and yields blocks of columns."""
    return map_partitions(
        rows,
        lambda batches: (block for batch in batches for block in transform(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame, key: str, transform: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``transform`` to each group to get one block of columns. The caller must bound the group size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(dict(transform(group)), schema=arrow_schema),
        spark_schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each bounded ``left`` group and its matching ``right`` group; omitted columns are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        blocks = transform(left_group, right_group) if len(left_group) else []
        tables = (
            pa.table(fill_missing_columns(block, arrow_schema), schema=arrow_schema)
            for block in blocks
        )
        return pa.concat_tables([arrow_schema.empty_table(), *tables])

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, spark_schema)
    )


def aggregate_batches(
    rows: DataFrame,
    aggregate_fn: Callable[[pa.Table], Iterable[tuple[Hashable, Summary]]],
    merge: Callable[[Summary, Summary], Summary] = np.add,
) -> dict[Hashable, Summary]:
    """Reduce ``rows`` in one pass to a few aggregates whose size does not depend on the row count.

    ``aggregate_fn`` yields a batch's keyed partial aggregates, made of arrays and tuples. They are merged
    within each task and then by tree aggregation, so no single task or the driver receives too many.
    """

    def reduce_by_key(
        pairs: Iterable[tuple[Hashable, Summary]],
    ) -> dict[Hashable, Summary]:
        totals: dict[Hashable, Summary] = {}
        for key, summary in pairs:
            totals[key] = merge(totals[key], summary) if key in totals else summary
        return totals

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for pair in reduce_by_key(
            pair for batch in batches for pair in aggregate_fn(pa.table(batch))
        ).items():
            yield pa.record_batch(
                {
                    "key": [repr(pair[0])],
                    "task": [partition_id],
                    "pair": [pickle.dumps(pair)],
                }
            )

    def merge_branch(group: pa.Table) -> Columns:
        keys, summaries = zip(*map(pickle.loads, group["pair"].to_pylist()))
        return get_arrow_columns(group.slice(0, 1)) | {
            "pair": [pickle.dumps((keys[0], reduce(merge, summaries)))]
        }

    schema = "key string, task bigint, pair binary"
    partials_df, num_tasks = (
        rows.mapInArrow(aggregate_partition, schema),
        rows.rdd.getNumPartitions(),
    )
    while num_tasks > MERGE_FAN_IN:
        parent_expr = f"task DIV {MERGE_FAN_IN}"
        branches_df = partials_df.selectExpr(
            "key",
            f"{parent_expr} AS task",
            "pair",
            f"concat({parent_expr}, ':', key) AS branch",
        )
        partials_df, num_tasks = map_groups(
            branches_df, "branch", merge_branch, schema
        ), math.ceil(num_tasks / MERGE_FAN_IN)
    return reduce_by_key(pickle.loads(row.pair) for row in partials_df.collect())


class Blocks:
    """Rows materialized once as serialized Arrow blocks, for iterative algorithms.

    Each task coalesces its batches until they have ``min_rows`` rows. The row count of every block except the
    task's last is divisible by ``multiple``.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_rows: int = 0,
        compression: str | None = None,
        multiple: int = 1,
    ):
        def serialize_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
            return (
                {"block": [serialize_block(block, compression)]}
                for block in _coalesce_batches(batches, min_rows, multiple)
            )

        self._blocks = materialize(
            map_partitions(rows, serialize_partition, "block binary")
        )

    @cached_property
    def tasks(self) -> int:
        """The number of tasks per pass, one for each partition."""
        return self._blocks.rdd.getNumPartitions()

    def sum(
        self,
        aggregate_fn: Callable[[pa.Table], Iterable[tuple[Hashable, Summary]]],
        merge: Callable[[Summary, Summary], Summary] = np.add,
    ) -> dict[Hashable, Summary]:
        """Run ``aggregate_batches`` on the deserialized blocks, summing arrays by default."""
        return aggregate_batches(
            self._blocks, _with_block_deserialization(aggregate_fn), merge
        )

    def map(
        self, transform: Callable[[pa.Table], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Run ``map_batches`` on the deserialized blocks."""
        return map_batches(self._blocks, _with_block_deserialization(transform), schema)

    def prepared(
        self, preprocess: Callable[[pa.Table], pa.Table], compression: str | None = None
    ) -> Blocks:
        """Apply ``preprocess`` to each block and materialize the result, to avoid recomputing it on every pass."""
        blocks_df = self.map(
            lambda block: [
                {"block": [serialize_block(preprocess(block), compression)]}
            ],
            "block binary",
        )
        result = copy(self)
        result._blocks = materialize(blocks_df)
        return result


def _coalesce_batches(
    batches: Iterable[pa.Table], min_rows: int, multiple: int = 1
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max(min_rows, multiple):
            combined = pa.concat_tables(buffer)
            aligned_size = len(combined) - len(combined) % multiple
            yield combined.slice(0, aligned_size).combine_chunks()
            buffer = (
                [combined.slice(aligned_size)] if aligned_size < len(combined) else []
            )
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _with_block_deserialization(
    func: Callable[[pa.Table], Iterable],
) -> Callable[[pa.Table], Iterator]:
    return lambda batch: (
        result for block in batch["block"] for result in func(from_block(block))
    )
