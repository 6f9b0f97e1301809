"""Pack tokenized documents into training sequences of several context sizes.

Each task packs pools of ``POOL_BYTES`` of text independently, so no shuffle is needed. Within a pool:

1. Each document is split into full windows of the longest size. The remainder, or the whole document if it
   is shorter, is routed to the shortest tier that fits it.
2. Tiers are packed from longest to shortest, longest item first. Remaining space in a window is filled with
   the longest pending items that fit, which come from shorter tiers; if none fits, the shortest is split.
3. Sequences are assigned to steps of equal token count, balancing attention cost across steps.

Every sequence is exactly full, except for the last one in each pool.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, map_partitions
from alertrisk.llm.blocks import iter_blocks
from alertrisk.llm.bpe import CORPUS_BYTES, Encoder
from alertrisk.llm.documents import whole_text
from alertrisk.llm.ragged import RaggedArray
from alertrisk.llm.shuffles import with_deterministic_order
from alertrisk.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH_TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 65_536
POOL_BYTES = CORPUS_BYTES

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    tier int, step_id bigint, ids binary"""


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_token_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    A document's pieces cover its token ids, followed by ``end_token_id``, exactly once. Each piece holds
    ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian unsigned 32-bit
    ``ids``. It is placed at ``offset`` in sequence ``sequence_id``, which has context size ``tier`` and belongs
    to step ``step_id``. Each tier must divide the next, and the longest must divide ``step_tokens``.

    Every row is packed, including duplicates and rows with a null id; a null or empty text yields only
    ``end_token_id``. Ties in length are broken by input position. Sequence and step ids are unique but not
    consecutive, depend on the input partitioning, and are stable across task retries. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    tiers = sorted(tiers)
    if (
        not tiers
        or tiers[0] < 1
        or any(
            longer % shorter
            for shorter, longer in zip(tiers, [*tiers[1:], step_tokens])
        )
    ):
        raise ValueError(
            "each tier must divide the next, and the longest must divide step_tokens"
        )
    encoder = Encoder(vocabulary)

    def pack_pools(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        next_sequence = next_step = 0
        for pool in iter_blocks(batches, "text", pool_bytes):
            token_ids = _append_end_token(encoder.encode(pool["text"]), end_token_id)
            pieces, sequence_sizes = plan_packing(token_ids.lengths, tiers)
            row, start, length, sequence, offset = pieces.T
            steps = balance_steps(
                sequence_sizes, np.bincount(sequence, length**2), step_tokens
            )
            piece_offsets = np.append(
                token_ids.offsets[row] + start, token_ids.offsets[-1]
            )
            base_id = pool["partition"][0].as_py() << 32
            yield {
                "doc_id": pool["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": token_ids.lengths[row],
                "sequence_id": base_id + next_sequence + sequence,
                "offset": offset,
                "tier": sequence_sizes[sequence],
                "step_id": base_id + next_step + steps[sequence],
                "ids": RaggedArray(
                    token_ids.values.view(np.uint8), 4 * piece_offsets
                ).to_binary(),
            }
            next_sequence = next_sequence + len(sequence_sizes)
            next_step = next_step + int(steps.max()) + 1

    columns = (
        F.col("doc_id").cast("long"),
        whole_text().alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    return map_partitions(
        with_deterministic_order(docs.select("doc_id", "text")).select(*columns),
        pack_pools,
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its ``ids`` and the piece start offsets as ``boundaries``."""
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
    )
    grouped = pieces.groupBy("sequence_id", "step_id", "tier").agg(sorted_parts)
    return grouped.selectExpr(
        "sequence_id", "step_id", "tier", "parts.offset AS boundaries", concat_ids_expr
    )


def _append_end_token(token_ids: RaggedArray, end_token_id: int) -> RaggedArray:
    values = np.insert(token_ids.values, token_ids.offsets[1:], end_token_id).astype(
        "<i4", copy=False
    )
    return RaggedArray(values, token_ids.offsets + np.arange(len(token_ids) + 1))


def plan_packing(
    lengths: np.ndarray, tiers: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document, start, length, sequence, offset) rows sorted by document and start, and each sequence's tier."""
    pieces = []
    sequence_sizes = []
    pending = []
    max_size = tiers[-1]
    for doc_index, length in enumerate(lengths.tolist()):
        for start in range(0, length - max_size + 1, max_size):
            pieces.append((doc_index, start, max_size, len(sequence_sizes), 0))
            sequence_sizes.append(max_size)
        if remainder := length % max_size:
            pending.append((remainder, doc_index, length - remainder))

    # Sorting by length makes each tier's items contiguous, with the longest tier last.
    pending.sort()
    while pending:
        size = tiers[bisect_left(tiers, pending[-1][0])]
        filled = 0
        while pending and filled < size:
            free_space = size - filled
            length, doc_index, start = pending.pop(
                max(0, bisect_right(pending, (free_space, len(lengths))) - 1)
            )
            if length > free_space:
                insort(pending, (length - free_space, doc_index, start + free_space))
            pieces.append(
                (doc_index, start, min(length, free_space), len(sequence_sizes), filled)
            )
            filled += min(length, free_space)
        sequence_sizes.append(size)
    return np.array(sorted(pieces), np.int64).reshape(-1, 5), np.array(
        sequence_sizes, np.int32
    )


def balance_steps(
    sequence_sizes: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Assign each sequence, in descending order of size and cost, to the least loaded step with spare capacity.

    Because every size divides the larger ones, all steps except the last are exactly full.
    """
    num_full_steps = int(sequence_sizes.sum(dtype=np.int64)) // step_tokens
    open_steps = [(0.0, step, step_tokens) for step in range(num_full_steps)]
    steps = np.full(len(sequence_sizes), num_full_steps)
    order = np.lexsort((-costs, -sequence_sizes))
    for sequence, size, cost in zip(
        order.tolist(), sequence_sizes[order].tolist(), costs[order].tolist()
    ):
        if not open_steps:
            break
        load, step, capacity = heapq.heappop(open_steps)
        steps[sequence] = step
        if capacity > size:
            heapq.heappush(open_steps, (load + cost, step, capacity - size))
    return steps
