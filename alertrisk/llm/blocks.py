"""Run NumPy kernels on size-limited blocks of text to bound memory usage.

Spark's Arrow batches can reach tens of megabytes, and a kernel may need dozens of bytes per byte of
text. These helpers pass it ``BLOCK_BYTES`` at a time; only a single oversized row exceeds that limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from alertrisk.functions.batches import Columns, buffer_outputs, map_partitions
from alertrisk.llm.ragged import find_runs

BLOCK_BYTES = 1 << 20
# Fixed per-row overhead, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def iter_block_bounds(
    column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over the start row and row count of each block of a text or list column."""
    if pa.types.is_list(column.type):
        sizes = (
            pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts, counts = find_runs(
        np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // block_bytes
    )
    return zip(starts.tolist(), counts.tolist())


def iter_blocks(
    batches: Iterable[pa.Table], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Split each batch into blocks based on the byte size of ``column``."""
    for batch in batches:
        for start, count in iter_block_bounds(batch[column], block_bytes):
            yield batch.slice(start, count)


def map_blocks(
    rows: DataFrame,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each block of rows, sized by the ``text`` column, and return its output as a DataFrame."""
    return map_partitions(
        rows,
        lambda batches: map(kernel, iter_blocks(batches, "text", block_bytes)),
        schema,
    )


def make_block_udf(
    kernel: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF of DDL type ``return_type``, evaluated in blocks sized by its first argument."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return buffer_outputs(
            kernel(*batch.slice(start, count).flatten()).cast(arrow_type)
            for batch in batches
            for start, count in iter_block_bounds(batch.field(0), block_bytes)
        )

    udf = F.arrow_udf(apply_kernel, spark_type)
    return lambda *columns: udf(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def map_sorted_groups(
    rows: DataFrame,
    order: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete, sorted groups. The first column of ``order`` is the grouping key.

    With millions of tiny groups this is far cheaper than one call per group. The caller must bound the group size.
    Spark picks the partition count by data size, so set ``tasks`` when the kernel is compute-heavy on small inputs.
    """
    group_key = order[0]

    def process_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        pending = []
        for block in iter_blocks(batches, "text", block_bytes):
            table = pa.concat_tables([*pending, block])
            last_group_start = find_runs(table[group_key].to_numpy())[0][-1]
            if last_group_start:
                yield kernel(table.slice(0, last_group_start))
            pending = [table.slice(last_group_start)]
        yield from map(kernel, pending)

    partitioned_df = (
        rows.repartition(tasks, group_key) if tasks else rows.repartition(group_key)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*order), process_partition, schema
    )
