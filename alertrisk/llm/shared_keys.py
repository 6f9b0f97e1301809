"""Find duplicate signatures in a large set of mostly unique ones.

Similarity joins generate dozens or hundreds of hashed signatures per text, nearly all of them unique.
They are shuffled as packed 16-byte records instead of rows, and only shared signatures are expanded into
rows. Each map task sends only a few records per key to that key's bucket, so no reducer receives all the
records of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, map_partitions
from alertrisk.llm.blocks import iter_blocks
from alertrisk.llm.hashing import HashSet, hash_columns, hash_to_bucket
from alertrisk.llm.ragged import RaggedArray, run_start_mask, find_runs
from alertrisk.llm.shuffles import compute_bucket_count, group_by_bucket

RECORDS_PER_BUCKET = 500_000
# A key with more records than this in one map task is flagged as shared map-side, without a reduce-side check.
_MAX_SMALL_GROUP_SIZE = 4
# The two lowest bits of a packed key are flags.
_PASSIVE = np.uint64(1)
_KNOWN_SHARED = np.uint64(2)
_FLAG_BITS = 2


class Signatures(NamedTuple):
    """Hashed keys and their 64-bit owner ids. Two passive signatures do not count as a match."""

    keys: np.ndarray
    owners: np.ndarray
    passive: np.ndarray | bool = False


def find_shared_keys(
    rows: DataFrame,
    signature_fn: Callable[[pa.Table], Iterable[Signatures]],
    expected_count: float,
    *,
    within_owner: bool = False,
) -> DataFrame:
    """Return each ``owner`` and the ``keys`` it shares with another owner, omitting owners that share none.

    ``signature_fn`` generates signatures for a block of rows; blocks are sized by the ``text`` column.
    ``expected_count`` is the estimated total number of signatures. With ``within_owner``, a key repeated
    within one owner also counts as shared. There are no false negatives, but hash collisions can cause
    false positives, so callers must verify the results.
    """
    buckets = compute_bucket_count(
        rows.sparkSession, expected_count, RECORDS_PER_BUCKET
    )

    def bucket_signatures(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        buffer, count = [], 0
        for keys, owners, passive in (
            signatures
            for block in iter_blocks(batches)
            for signatures in signature_fn(block)
        ):
            buffer.append(
                np.column_stack(
                    [
                        keys >> _FLAG_BITS << _FLAG_BITS | passive,
                        owners.astype(np.uint64),
                    ]
                )
            )
            count += len(keys)
            if count >= RECORDS_PER_BUCKET:
                yield _pack(
                    _sort_records(np.concatenate(buffer), within_owner), buckets
                )
                buffer, count = [], 0
        if count:
            yield _pack(_sort_records(np.concatenate(buffer), within_owner), buckets)

    def filter_shared_keys(bucket: pa.Table) -> pa.Table:
        packed = np.frombuffer(
            RaggedArray.from_texts(bucket["records"]).values, np.uint64
        )
        keys, owners = _sort_records(packed.reshape(-1, 2), within_owner).T
        run_starts, counts = find_runs(keys >> _FLAG_BITS)
        any_active = np.bitwise_and.reduceat(keys, run_starts) & _PASSIVE == 0
        known_shared = np.bitwise_or.reduceat(keys, run_starts) & _KNOWN_SHARED != 0
        is_shared = np.repeat(known_shared | (any_active & (counts > 1)), counts)
        return pa.table(
            {
                "owner": owners[is_shared].view(np.int64),
                "key": to_shared_key_format(keys[is_shared]),
            }
        )

    packed_df = map_partitions(rows, bucket_signatures, "bucket bigint, records binary")
    shared_df = group_by_bucket(packed_df, buckets).applyInArrow(
        filter_shared_keys, "owner bigint, key bigint"
    )
    return shared_df.groupBy("owner").agg(F.collect_set("key").alias("keys"))


def to_shared_key_format(keys: np.ndarray) -> np.ndarray:
    """Convert keys to the format returned by ``find_shared_keys``: int64 with the flag bits dropped."""
    return (keys >> _FLAG_BITS).view(np.int64)


def is_shared_key(
    keys: np.ndarray, rows: np.ndarray, shared_key_lists: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of the keys that appear in their row's list of shared keys."""
    shared_keys = RaggedArray.from_lists(shared_key_lists)
    return HashSet(hash_columns(shared_keys.values, shared_keys.rows())).holds(
        hash_columns(to_shared_key_format(keys), rows)
    )


def _sort_records(records: np.ndarray, keep_duplicates: bool) -> np.ndarray:
    """Sort records by key and, unless ``keep_duplicates`` is set, deduplicate them on (key, owner)."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    if keep_duplicates:
        return records
    _, counts = find_runs(records[:, 0])
    tied = np.flatnonzero(np.repeat(counts > 1, counts))
    records[tied, 1] = records[
        tied[np.lexsort((records[tied, 1], records[tied, 0]))], 1
    ]
    return records.compress(run_start_mask(*records.T), axis=0)


def _pack(records: np.ndarray, buckets: int) -> Columns:
    """Pack records into one row per bucket. For a hot key, one goes to the key's bucket and the rest are salted."""
    keys, owners = records.T
    run_starts, counts = find_runs(keys >> _FLAG_BITS)
    is_hot = np.repeat(counts > _MAX_SMALL_GROUP_SIZE, counts)
    keys[is_hot] |= _KNOWN_SHARED
    is_hot[run_starts] = False
    bucket_ids = hash_to_bucket(keys, buckets)
    bucket_ids[is_hot] = hash_to_bucket(
        hash_columns(np.flatnonzero(is_hot), owners[is_hot]), buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    run_starts, _ = find_runs(bucket_ids[order])
    data = records.take(order, axis=0).ravel().view(np.uint8)
    return {
        "bucket": bucket_ids[order[run_starts]],
        "records": RaggedArray(
            data, np.append(run_starts, len(order)) * 16
        ).to_binary(),
    }
