"""Exact deduplication using Grace hash partitioning.

Records are partitioned by content hash and spilled to shared storage. Buckets too large for memory are
recursively repartitioned with a different hash until each fits in an open-addressing hash table. Hashes
are used only for lookup: two texts are duplicates only if their full contents compare equal.

The same hash table also serves as a map-side combiner for each input block. This limits skew: a text that
makes up a third of the corpus reaches its bucket as one record per block and occupies a single slot there.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.llm.blocks import map_blocks
from alertrisk.llm.documents import whole_text
from alertrisk.llm.hashing import WHITESPACE
from alertrisk.llm.ragged import find_runs
from alertrisk.llm.shuffles import (
    SpillDirectory,
    compute_bucket_count,
    group_by_bucket,
    checkpoint_and_cleanup,
)
from alertrisk.operators.joins import attach

BUCKET_BYTES = 32 << 20
MAX_FAN_OUT = 1 << 16
_COMBINE_BLOCK_BYTES = 16 << 20
_SLOT_BYTES = 96

_RECORD_SCHEMA = "content binary, text_sha256 string, n_bytes bigint, chars int, members array<bigint>"
_DEDUP_RESULT_SCHEMA = (
    "record bigint, keep_id bigint, group_size bigint, holds_kept boolean"
)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are duplicates if they are identical after removing ASCII whitespace (space, and tab through carriage
    return); ``text_sha256`` is the digest of this normalised text. Each group keeps the text with the most code
    points, breaking ties by smallest id, nulls last. Null, empty and blank texts form one group. Repeated rows
    each count towards ``group_size``, and exactly one row per group is ``kept``. Texts of any length are
    compared in full, other columns are ignored, and empty input returns an empty DataFrame.

    Each bucket holds at most ``bucket_bytes`` of distinct content, unless it holds a single text. Each
    partitioning level splits a bucket into at most ``max_fan_out`` sub-buckets.
    """
    if max_fan_out < 2:
        raise ValueError("max_fan_out must be at least 2")
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    texts = texts.selectExpr("doc_id", "length(text) AS chars", "binary(text) AS text")
    records = map_blocks(
        texts, _combine_duplicates, _RECORD_SCHEMA, _COMBINE_BLOCK_BYTES
    )
    with SpillDirectory(docs.sparkSession) as spill:
        records = spill.write(
            with_sql_columns(
                records, record="monotonically_increasing_id()", bucket="0L"
            )
        )
        results = union_by_name(
            _deduplicate_by_level(records, spill, bucket_bytes, max_fan_out)
        )
        members = records.join(results, "record").select(
            "*", F.posexplode("members").alias("place", "doc_id")
        )
        kept_expr = "holds_kept AND place = 0 AS kept"
        return checkpoint_and_cleanup(
            members.selectExpr(
                "doc_id", "keep_id", "group_size", kept_expr, "text_sha256"
            )
        )


def _deduplicate_by_level(
    records: DataFrame, spill: SpillDirectory, bucket_bytes: int, max_fan_out: int
) -> Iterator[DataFrame]:
    """At each level, yield the results for buckets that fit in memory, then spill and repartition the rest."""
    size_expr = f"sum(n_bytes + {_SLOT_BYTES})"
    max_size = records.selectExpr(size_expr).first()[0] or 0
    num_buckets = 1
    for level in itertools.count():
        fan_out = min(
            max_fan_out,
            compute_bucket_count(records.sparkSession, 2 * max_size, bucket_bytes),
        )
        records = with_sql_columns(
            records,
            bucket=f"bucket * {fan_out} + pmod(xxhash64({level}, text_sha256), {fan_out})",
        )
        num_buckets *= fan_out
        distinct_contents = records.select(
            "bucket", "text_sha256", "n_bytes"
        ).distinct()
        bucket_sizes = aggregate(
            distinct_contents, ["bucket"], load=size_expr, contents="count(*)"
        )
        oversized = checkpoint_and_cleanup(
            bucket_sizes.where(f"load > {bucket_bytes} AND contents > 1")
        )
        count, max_size = oversized.selectExpr("count(*)", "max(load)").first()
        if not count:
            yield _deduplicate_buckets(records, num_buckets)
            return
        yield _deduplicate_buckets(
            attach(
                records, oversized.select("bucket"), ["bucket"], "anti", at_most=count
            ),
            num_buckets,
        )
        records = spill.write(
            attach(
                records, oversized.select("bucket"), ["bucket"], "semi", at_most=count
            )
        )


def _deduplicate_buckets(records: DataFrame, num_buckets: int) -> DataFrame:
    priority_cols = "chars", "members[0] AS doc_id"
    candidates = records.selectExpr(
        "bucket", "record", "content", *priority_cols, "bigint(size(members)) AS copies"
    )
    return group_by_bucket(candidates, num_buckets).applyInArrow(
        _deduplicate_bucket, _DEDUP_RESULT_SCHEMA
    )


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns sequential ids, from 0, to distinct contents."""

    def __init__(self, hash_function=xxhash.xxh3_64_intdigest):
        self._hash = hash_function
        self._contents: list[bytes] = []
        self._slots = [-1] * 1024

    def number(self, content: bytes) -> int:
        """Return the id of ``content``, inserting it with a new id if no byte-identical entry exists."""
        slot = self._probe(content)
        if self._slots[slot] >= 0:
            return self._slots[slot]
        self._slots[slot] = len(self._contents)
        self._contents.append(content)
        if 2 * len(self._contents) > len(self._slots):
            self._slots = [-1] * (4 * len(self._slots))
            for content_id, stored in enumerate(self._contents):
                self._slots[self._probe(stored)] = content_id
        return len(self._contents) - 1

    def _probe(self, content: bytes) -> int:
        slot = self._hash(content) % len(self._slots)
        while self._slots[slot] >= 0 and self._contents[self._slots[slot]] != content:
            slot = (slot + 1) % len(self._slots)
        return slot


def _sort_by_keep_priority(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort by ``number`` with each group's row to keep first; return the sorted rows, group starts and group sizes."""
    rows = rows.sort_by(
        [("number", "ascending"), ("chars", "descending"), ("doc_id", "ascending")]
    )
    return rows, *find_runs(rows["number"].to_numpy())


def _combine_duplicates(block: pa.Table) -> Columns:
    """Return one record per distinct content in a block, listing its document ids in keep-priority order."""
    hash_table = ContentHashTable()
    contents = [text.as_py().translate(None, WHITESPACE) for text in block["text"]]
    with_ids = block.drop_columns("text").append_column(
        "number", [list(map(hash_table.number, contents))]
    )
    rows, group_starts, _ = _sort_by_keep_priority(
        with_ids.append_column("position", [np.arange(len(block))])
    )
    distinct_contents = [
        contents[position] for position in rows["position"].to_numpy()[group_starts]
    ]
    offsets = pa.array(np.append(group_starts, len(rows)), pa.int32())
    return {
        "content": distinct_contents,
        "text_sha256": [
            hashlib.sha256(content).hexdigest() for content in distinct_contents
        ],
        "n_bytes": list(map(len, distinct_contents)),
        "chars": rows["chars"].take(group_starts),
        "members": pa.ListArray.from_arrays(offsets, rows["doc_id"].combine_chunks()),
    }


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a bucket through a hash table that stores each content once, and emit one result row per record."""
    hash_table = ContentHashTable()
    batches_with_ids = []
    for batch in batches:
        content_ids = pa.array(
            [hash_table.number(content.as_py()) for content in batch["content"]],
            pa.int64(),
        )
        # ``take`` copies the rows, so the buffer they share with the content column can be freed.
        metadata = batch.drop_columns("content").take(np.arange(len(batch)))
        batches_with_ids.append(metadata.append_column("number", content_ids))
    rows, group_starts, counts = _sort_by_keep_priority(
        pa.Table.from_batches(batches_with_ids)
    )
    canonical_rows = rows.take(np.repeat(group_starts, counts))
    results = {
        "record": rows["record"],
        "keep_id": canonical_rows["doc_id"],
        "group_size": np.repeat(
            np.add.reduceat(rows["copies"].to_numpy(), group_starts), counts
        ),
        "holds_kept": pc.equal(rows["record"], canonical_rows["record"]),
    }
    yield from pa.table(results).to_batches()
