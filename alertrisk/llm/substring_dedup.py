"""Exact substring deduplication: remove every byte of a long substring that also occurs elsewhere in the corpus.

A full suffix array would be many times the size of the corpus, so a sparse one is built instead:

1. Each window of ``min_length`` bytes selects an anchor (a minimizer): its lowest-hash substring of one third
   that length. Identical windows select the same anchor, as do most adjacent windows.
2. For each anchor that occurs more than once, the windows that selected it are extracted as one fragment.
3. Fragments are grouped by anchor. A task sorts their suffixes from the anchor onwards, and their reversed
   prefixes, using mergesort with hash-based comparisons, and finds the duplicate windows from the two arrays.

A hot anchor, one with too many fragments, is salted across several tasks. Its fragments are then split into
narrower ones, which share more bytes and so form smaller groups, and are sorted again. Hashes are only used to
find candidates: a byte is removed only after its window has been compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, get_arrow_columns
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.llm.blocks import make_block_udf, map_blocks, map_sorted_groups
from alertrisk.llm.documents import (
    KEY_COLUMNS,
    select_keyed_rows,
    select_keyed_texts,
    total,
    unpacked,
    whole_text,
)
from alertrisk.llm.hashing import SubstringHashes, hash_columns
from alertrisk.llm.ragged import (
    RaggedArray,
    merge_spans,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from alertrisk.llm.shared_keys import Signatures, is_shared_key, find_shared_keys
from alertrisk.llm.shuffles import (
    skew_aware_join,
    with_deterministic_order,
    checkpoint_and_cleanup,
)
from alertrisk.llm.suffix_sort import mark_duplicate_windows
from alertrisk.operators.joins import attach

MIN_LENGTH = 200
MAX_GROUP_SIZE = 2_000
_NARROWING_FACTOR = 6
_STRIDE = 1 << 16
_CUT_BYTES, _SORTED_BYTES = 4 << 20, 2 << 20

# A row with non-null ``text`` is a fragment still to be sorted, with its anchor at byte offset ``reach``. A row
# with null ``text`` is a confirmed duplicate span.
_FINDING_SCHEMA = "id bigint, tag bigint, start bigint, end bigint, key bigint, reach bigint, text binary"
_REMOVAL_RESULT_TYPE = (
    "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans as ``start`` and ``end``, and ``kept``, the remaining bytes.

    A byte of UTF-8 text is a duplicate if it is part of a ``min_length``-byte substring that also occurs at
    another position, in the same document or a different one. All occurrences are removed, including the first.
    ``kept`` is binary because a span may end in the middle of a character.

    Nothing is removed from null, empty or shorter texts. Duplicate rows are treated like any other duplicate
    text, and ids are ignored. On average, at most ``max_group`` fragments are sorted per group, regardless of
    text length. Existing ``removed`` and ``kept`` columns are overwritten, other columns are preserved, and
    empty input produces empty output.
    """
    if min_length < 2 or max_group < 2:
        raise ValueError("min_length and max_group must be at least 2")
    docs = with_deterministic_order(docs)
    spans = _find_duplicate_spans(
        select_keyed_texts(docs), _WindowKernels(min_length), max_group
    )
    spans = checkpoint_and_cleanup(
        aggregate(
            spans, KEY_COLUMNS, starts="collect_list(start)", ends="collect_list(end)"
        )
    )
    remove_spans_udf = make_block_udf(_remove_spans, _REMOVAL_RESULT_TYPE)
    result = remove_spans_udf(
        whole_text("row.text"), F.col("starts"), F.col("ends")
    ).alias("outcome")
    rows = (
        select_keyed_rows(docs).join(spans, KEY_COLUMNS, "left").select("row", result)
    )
    kept_bytes = F.coalesce("outcome.kept", whole_text("row.text").cast("binary"))
    return unpacked(rows, {"removed": F.col("outcome.removed"), "kept": kept_bytes})


def _find_duplicate_spans(
    texts: DataFrame, kernels: _WindowKernels, max_group: int
) -> DataFrame:
    """Return ``id``, ``tag``, ``start`` and ``end`` for spans that together cover all duplicate bytes."""
    estimated_anchors = 2 * total(texts, F.octet_length("text")) / kernels.choices
    shared_anchors = find_shared_keys(
        texts, kernels.sign, estimated_anchors, within_owner=True
    ).withColumnRenamed("owner", "tag")
    results = [
        checkpoint_and_cleanup(
            map_blocks(
                skew_aware_join(texts, shared_anchors, ["tag"]),
                kernels.cut,
                _FINDING_SCHEMA,
                _CUT_BYTES,
            )
        )
    ]
    width, hot_key_count = kernels.choices, None
    while hot_key_count != 0:
        fragments = results[-1].where("text IS NOT NULL")
        hot_keys = checkpoint_and_cleanup(
            aggregate(fragments, ["key"], salts=f"ceil(count(*) / {max_group})").where(
                "salts > 1"
            )
        )
        hot_key_count = hot_keys.count()
        width = math.ceil(width / _NARROWING_FACTOR)
        # The fragments are read from a checkpoint, so the generated ids are stable across task retries.
        fragments = with_sql_columns(
            fragments, ticket="xxhash64(monotonically_increasing_id())"
        )
        salted = attach(fragments, hot_keys, ["key"], "left", at_most=hot_key_count)
        salted = with_sql_columns(
            salted, key="xxhash64(key, pmod(ticket, salts))", salted="salts IS NOT NULL"
        )
        salted = salted.drop("ticket", "salts")
        results.append(
            checkpoint_and_cleanup(
                map_sorted_groups(
                    salted,
                    ["key"],
                    kernels.sorter(width),
                    _FINDING_SCHEMA,
                    _SORTED_BYTES,
                )
            )
        )
    return union_by_name(results).where("text IS NULL")


class _Fragments(NamedTuple):
    """Byte ranges within a block, each contained in a single row."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


class _WindowKernels:
    """Batch kernels for a fixed window length."""

    def __init__(self, length: int):
        self.length = length
        self.anchor_length = max(1, length // 3)
        self.choices = length - self.anchor_length + 1

    def sign(self, block: pa.Table) -> Iterator[Signatures]:
        """Yield the anchor key and document tag of every fragment."""
        tags = block["tag"].to_numpy()
        return (
            Signatures(fragments.keys, tags[fragments.rows])
            for fragments in self._fragments(RaggedArray.from_texts(block["text"]))
        )

    def cut(self, block: pa.Table) -> Columns:
        """Extract the fragments whose anchors are in their document's ``keys``."""
        texts = RaggedArray.from_texts(block["text"])
        fragments = _Fragments(*map(np.concatenate, zip(*self._fragments(texts))))
        is_shared = is_shared_key(fragments.keys, fragments.rows, block["keys"])
        origins = block.select(KEY_COLUMNS).append_column(
            "start", [np.zeros(len(block), np.int64)]
        )
        return get_arrow_columns(
            _deduplicate_fragments(
                texts, origins, _Fragments(*(column[is_shared] for column in fragments))
            )
        )

    def sorter(self, next_width: int):
        """Return a kernel that finds duplicate spans within each group and narrows the fragments of salted groups."""

        def sort_groups(groups: pa.Table) -> Columns:
            texts = RaggedArray.from_texts(groups["text"])
            anchor_offsets = groups["reach"].to_numpy()
            is_duplicate = mark_duplicate_windows(
                texts, anchor_offsets, groups["key"].to_numpy(), self.length
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            rows = np.searchsorted(texts.offsets, run_starts, "right") - 1
            spans = _to_document_spans(
                texts, groups, rows, run_starts, run_ends - 1 + self.length
            )
            salted = groups.filter(groups["salted"])
            texts = RaggedArray.from_texts(salted["text"])
            narrowed = _deduplicate_fragments(
                texts,
                salted,
                self._narrow(texts, salted["reach"].to_numpy(), next_width),
            )
            return get_arrow_columns(
                pa.concat_tables([narrowed, spans], promote_options="default")
            )

        return sort_groups

    def _fragments(self, texts: RaggedArray) -> Iterator[_Fragments]:
        """Yield runs of consecutive windows that share an anchor, one ``_STRIDE``-sized chunk at a time."""
        boundaries = np.union1d(texts.offsets, texts.offsets - self.length + 1)
        for chunk_start in range(
            0, max(1, len(texts.values) - self.length + 1), _STRIDE
        ):
            chunk = texts.values[chunk_start : chunk_start + _STRIDE + self.length - 1]
            hashes = SubstringHashes(chunk).windows(self.anchor_length)
            anchors = _sliding_argmin(hashes, self.choices)
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(is_run_start))
                ]
                - chunk_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            starts = chunk_start + run_starts
            ends = (
                chunk_start
                + run_starts
                + np.diff(run_starts, append=len(is_run_start))
                - 1
                + self.length
            )
            rows = np.searchsorted(texts.offsets, starts, "right") - 1
            within_row = ends <= texts.offsets[rows + 1]
            anchors = anchors[run_starts[within_row]].astype(np.int64)
            yield _Fragments(
                hash_columns(hashes[anchors]),
                rows[within_row],
                starts[within_row],
                chunk_start + anchors,
                ends[within_row],
            )

    def _narrow(
        self, texts: RaggedArray, anchor_offsets: np.ndarray, width: int
    ) -> _Fragments:
        """Split windows into buckets of ``width`` by anchor offset, keying each bucket by its windows' common bytes."""
        min_offsets = self.length - (texts.lengths - anchor_offsets)
        bucket_counts = anchor_offsets // width - min_offsets // width + 1
        rows = np.repeat(np.arange(len(texts)), bucket_counts)
        buckets = ranges(min_offsets // width, bucket_counts)
        anchors = texts.offsets[rows] + anchor_offsets[rows]
        bucket_min = buckets * width
        bucket_max = buckets * width + width - 1
        keys = hash_columns(
            SubstringHashes(texts.values)(
                anchors - bucket_min, anchors - bucket_max + self.length
            ),
            buckets,
        )
        starts = anchors - np.minimum(bucket_max, anchor_offsets[rows])
        return _Fragments(
            keys,
            rows,
            starts,
            anchors,
            anchors - np.maximum(bucket_min, min_offsets[rows]) + self.length,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width``, comparing the high 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _deduplicate_fragments(
    texts: RaggedArray, origins: pa.Table, fragments: _Fragments
) -> pa.Table:
    """Return the first copy of each distinct fragment, plus duplicate spans fully covering any identical fragments."""
    data, first_seen = texts.values.tobytes(), {}
    bounds = zip(fragments.starts.tolist(), fragments.ends.tolist())
    first_indices = np.array(
        [
            first_seen.setdefault(data[start:end], i)
            for i, (start, end) in enumerate(bounds)
        ],
        np.int64,
    )
    counts = np.bincount(first_indices, minlength=len(first_indices))

    keys, rows, starts, anchors, ends = (column[counts > 0] for column in fragments)
    fragment_columns = {
        "key": keys.view(np.int64),
        "reach": anchors - starts,
        "text": pa.array(first_seen, pa.binary()),
    }
    distinct = pa.table(
        get_arrow_columns(_to_document_spans(texts, origins, rows, starts, ends))
        | fragment_columns
    )

    # Offset each span by its row index so that spans from adjacent rows are not merged.
    _, rows, starts, _, ends = (
        column[counts[first_indices] > 1] for column in fragments
    )
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = (
        np.searchsorted(texts.offsets + np.arange(len(texts) + 1), starts, "right") - 1
    )
    duplicate_spans = _to_document_spans(
        texts, origins, rows, starts - rows, ends - rows
    )
    return pa.concat_tables([distinct, duplicate_spans], promote_options="default")


def _to_document_spans(
    texts: RaggedArray,
    origins: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Convert block-relative spans to document-relative ones, using each row's key and ``start`` in ``origins``."""
    shift = origins["start"].to_numpy()[rows] - texts.offsets[rows]
    return pa.table(
        get_arrow_columns(origins.select(KEY_COLUMNS).take(rows))
        | {"start": starts + shift, "end": ends + shift}
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.StructArray:
    """Return each text's merged spans and remaining bytes. The bytes are null for a text with no spans."""
    texts = RaggedArray.from_texts(texts)
    starts = RaggedArray.from_lists(starts)
    ends = RaggedArray.from_lists(ends)
    kept_bytes = [None] * len(texts)
    span_counts = np.zeros(len(texts), np.int64)
    merged_spans = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(starts.lengths).tolist():
        text, spans = texts[row].tobytes(), np.array(
            merge_spans(starts[row], ends[row])
        )
        bounds = [0, *spans.T.ravel().tolist(), len(text)]
        kept_bytes[row], span_counts[row] = (
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            spans.shape[1],
        )
        merged_spans.append(spans)
    spans = pa.StructArray.from_arrays(list(np.hstack(merged_spans)), ["start", "end"])
    removed = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(span_counts), pa.int32()), spans
    )
    return pa.StructArray.from_arrays(
        [removed, pa.array(kept_bytes, pa.binary())], ["removed", "kept"]
    )
