"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are found by aggregating on 128-bit line hashes. Distinct lines go through a partition-based edit
distance join: a line that allows k edits is indexed by k + 1 segments, and probes the segments of lines of equal
or slightly shorter length. This stage shuffles only hashes. Text is then fetched for the few lines that share a
key, and candidates are verified with banded bit-parallel edit distance.

Hot keys, such as those produced by variants of a template, are not compared pairwise. Their lines are stripped of
common substrings and the remainders are segmented again. Once the remainders are too short to segment, all
indexed lines under the key are near duplicates of each other, and an aggregation selects the one to keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, get_arrow_columns
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.llm.blocks import make_block_udf, map_blocks, map_sorted_groups
from alertrisk.llm.documents import (
    KEY_COLUMNS,
    select_keyed_rows,
    select_keyed_texts,
    build_text_updates,
    unpacked,
    whole_text,
)
from alertrisk.llm.edit_distance import (
    MAX_SUPPORTED_EDITS,
    EditDistanceFilter,
    generate_segments_and_probes,
    is_within_edit_distance,
)
from alertrisk.llm.hashing import WHITESPACE, hash_columns
from alertrisk.llm.ragged import RaggedArray, find_runs
from alertrisk.llm.shared_keys import Signatures, is_shared_key, find_shared_keys
from alertrisk.llm.shuffles import (
    skew_aware_join,
    with_deterministic_order,
    checkpoint_and_cleanup,
)
from alertrisk.llm.tiles import replicate_to_tiles
from alertrisk.operators.joins import attach
from alertrisk.session import get_task_count

MAX_EDITS = 2
# Scale the edit budget with line length, since two edits are enough to turn "Yes." into "Ten."
CHARS_PER_EDIT = 10
MAX_BUCKET_SIZE = 2_000
MEMBERS_PER_TASK = 200_000

_LINE_KEY_COLUMNS = [*KEY_COLUMNS, "number"]
_LINE_KEY_EXPR = f"struct({', '.join(_LINE_KEY_COLUMNS)})"
_OCCURRENCE_SCHEMA = "id bigint, tag bigint, number int, owner bigint, check bigint"
# One row per line and key. The key represents ``cut_length`` characters of ``rest`` (of ``text`` if ``rest`` is null).
_MEMBER_SCHEMA = """key bigint, id bigint, tag bigint, number int, text string, rest string, surplus int, indexed boolean,
    edits int, cut_start int, cut_length int"""


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
    max_bucket: int = MAX_BUCKET_SIZE,
    *,
    as_filter: bool = False,
) -> DataFrame:
    """Remove duplicate lines from ``text``, update ``n_chars`` if present, and add ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and compared with surrounding whitespace trimmed. A line is
    removed if any earlier line, even a removed one, is within the edit budget: one edit per ``chars_per_edit``
    code points of the shorter line, capped at ``max_edits``. Lines are ordered by ``doc_id`` and then position;
    rows with the same id are ordered by text hash. Blank lines are always kept.

    Rows with the same id and text are treated as one document and get the same result. Rows with no removed
    lines are unchanged. Null and empty texts have no lines, and texts and lines are never truncated. Existing
    columns with the two output names are overwritten, others are preserved, and empty input gives empty output.

    With ``as_filter``, no columns are added, and documents that lost all their non-blank lines are dropped.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or chars_per_edit < 1:
        raise ValueError(
            f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}, and chars_per_edit must be positive"
        )
    docs = with_deterministic_order(docs)
    duplicates = _find_duplicate_lines(
        select_keyed_texts(docs),
        _EditDistanceJoin(max_edits, chars_per_edit),
        max_bucket,
    )
    removals = checkpoint_and_cleanup(
        aggregate(duplicates, KEY_COLUMNS, removed="array_sort(collect_set(number))")
    )
    rows = (
        select_keyed_rows(docs)
        .join(removals, KEY_COLUMNS, "left")
        .withColumn("lines", F.split(whole_text("row.text"), "\n"))
    )
    # Avoid referencing ``lines`` inside a lambda: filter pushdown would then split the text once per line.
    mask_padding_expr = (
        "array_repeat(false, number - 1 - coalesce(get(removed, n - 1), -1))"
    )
    removal_mask_expr = f"flatten(transform(removed, (number, n) -> array_append({mask_padding_expr}, true)))"
    kept_lines_expr = f"array_compact(zip_with(lines, {removal_mask_expr}, (line, gone) -> if(gone, NULL, line)))"
    rows = with_sql_columns(rows, kept=f"if(removed IS NULL, NULL, {kept_lines_expr})")
    outputs = build_text_updates(docs, F.array_join("kept", "\n"), "row.")
    if as_filter:
        has_text = F.exists(
            "kept", lambda line: F.btrim(line, F.lit(WHITESPACE.decode())) != ""
        )
        rows = rows.where(F.col("removed").isNull() | has_text)
    else:
        outputs["n_lines"] = (
            F.when(F.col("row.text") != "", F.size("lines")).otherwise(0).cast("long")
        )
        outputs["removed_lines"] = F.coalesce("removed", F.array().cast("array<int>"))
    return unpacked(rows, outputs)


def _find_duplicate_lines(
    texts: DataFrame, edit_join: _EditDistanceJoin, max_bucket: int
) -> DataFrame:
    """Return the ``id``, ``tag`` and ``number`` of each line to remove. A line may appear more than once."""
    occurrences = checkpoint_and_cleanup(
        map_blocks(texts, edit_join.occurrences, _OCCURRENCE_SCHEMA)
    )
    shared_keys = checkpoint_and_cleanup(
        find_shared_keys(
            texts, edit_join.sign, occurrences.count() * edit_join.keys_per_line
        )
    )
    distinct_lines = aggregate(
        occurrences,
        ["owner", "check"],
        first=f"min({_LINE_KEY_EXPR})",
        copies="count(*)",
    )
    distinct_lines = checkpoint_and_cleanup(
        distinct_lines.join(shared_keys, "owner", "left").where(
            "copies > 1 OR keys IS NOT NULL"
        )
    )
    duplicate_groups = distinct_lines.where("copies > 1").select(
        "owner", "check", "first"
    )
    exact_duplicates = (
        skew_aware_join(occurrences, duplicate_groups, ["owner", "check"])
        .where(f"{_LINE_KEY_EXPR} != first")
        .select(_LINE_KEY_COLUMNS)
    )

    candidates = distinct_lines.where("keys IS NOT NULL").select("first.*", "keys")
    candidates = aggregate(
        candidates, KEY_COLUMNS, numbers="collect_list(struct(number, keys))"
    )
    members = map_blocks(
        skew_aware_join(texts, candidates, KEY_COLUMNS),
        edit_join.first_members,
        _MEMBER_SCHEMA,
    )
    return union_by_name(
        [exact_duplicates, *_find_near_duplicate_lines(members, edit_join, max_bucket)]
    )


def _find_near_duplicate_lines(
    members: DataFrame, edit_join: _EditDistanceJoin, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield, for each level of splitting, the lines that share a key with an earlier near duplicate."""
    # Stop splitting once a key's indexed lines can differ in no more characters than the edit budget allows.
    stop_condition = "length(rest) - surplus <= edits"
    template_members = []
    while True:
        members = checkpoint_and_cleanup(members)
        hot_keys = aggregate(members, ["key"], size="count(*)", useful="any(indexed)")
        hot_keys = checkpoint_and_cleanup(
            hot_keys.where(f"size > {max_bucket}").select("key", "useful")
        )
        hot_key_count = hot_keys.count()
        cold_members = (
            attach(members, hot_keys, ["key"], "anti", at_most=hot_key_count)
            if hot_key_count
            else members
        )
        yield _verify_candidates(cold_members, edit_join, members.count())
        if not hot_key_count:
            break
        hot_members = checkpoint_and_cleanup(
            _strip_common_substrings(
                attach(
                    members,
                    hot_keys.where("useful"),
                    ["key"],
                    "semi",
                    at_most=hot_key_count,
                )
            )
        )
        template_members.append(hot_members.where(stop_condition))
        members = map_blocks(
            hot_members.where(f"NOT ({stop_condition})"),
            edit_join.next_members,
            _MEMBER_SCHEMA,
        )
    if template_members:
        yield from _find_template_duplicates(
            union_by_name(template_members), edit_join, max_bucket
        )


def _verify_candidates(
    members: DataFrame, edit_join: _EditDistanceJoin, count: int
) -> DataFrame:
    num_tasks = get_task_count(members.sparkSession, count, MEMBERS_PER_TASK)
    members = members.select("key", *_LINE_KEY_COLUMNS, "text", "indexed")
    return map_sorted_groups(
        members,
        ["key", *_LINE_KEY_COLUMNS],
        edit_join.verify,
        "id bigint, tag bigint, number int",
        tasks=num_tasks,
    )


def _find_template_duplicates(
    members: DataFrame, edit_join: _EditDistanceJoin, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield duplicates under hot keys whose indexed lines all match each other, so that only the first can be kept.

    Probes must still be compared with the indexed lines. The characters of a probe's ``rest`` that are not edited
    form a subsequence of any matching line. Lines are grouped by up to two such characters and compared in salted tiles.
    """
    indexed_members = members.where("indexed")
    first_lines = aggregate(
        indexed_members, ["key"], first=f"min(struct({_LINE_KEY_EXPR} AS line, text))"
    )
    duplicate_condition = (
        f"{_LINE_KEY_EXPR} != first.line AND levenshtein(text, first.text, edits) >= 0"
    )
    yield skew_aware_join(indexed_members, first_lines, ["key"]).where(
        duplicate_condition
    ).select(_LINE_KEY_COLUMNS)

    char_pairs_expr = "flatten(transform(ones, (a, n) -> transform(slice(ones, n + 2, size(ones)), b -> a || b)))"
    subsequences_expr = f"array(array(''), ones, {char_pairs_expr})"
    blocking_keys_expr = f"if(indexed, flatten({subsequences_expr}), {subsequences_expr}[least(greatest(length(rest) - edits, 0), 2)])"
    members = with_sql_columns(
        with_sql_columns(members, ones="split(rest, '')"),
        shared=f"explode(array_distinct({blocking_keys_expr}))",
    )
    tiling_exprs = (
        "xxhash64(key, shared) AS place",
        "int(NOT indexed) AS down",
        "int(indexed) AS across",
    )
    tiles = checkpoint_and_cleanup(
        replicate_to_tiles(
            members.selectExpr(*_LINE_KEY_COLUMNS, "text", "indexed", *tiling_exprs),
            max(max_bucket // 3, 1),
            _LINE_KEY_EXPR,
        )
    )
    yield _verify_candidates(
        tiles.withColumnRenamed("tile", "key"), edit_join, tiles.count()
    )


def _strip_common_substrings(members: DataFrame) -> DataFrame:
    """Strip the key's substring from ``rest``, then the key's common prefix and suffix. Edit distances never increase."""
    remainder_expr = "overlay(coalesce(rest, text), '', cut_start + 1, cut_length)"
    members = (
        with_sql_columns(members, rest=remainder_expr)
        .drop("cut_start", "cut_length")
        .distinct()
    )
    min_max_exprs = {
        "a": "min(rest)",
        "b": "max(rest)",
        "c": "min(reverse(rest))",
        "d": "max(reverse(rest))",
    }
    affixes = aggregate(members, ["key"], shortest="min(length(rest))", **min_max_exprs)
    affix_lengths_udf = make_block_udf(
        _common_affix_lengths, "struct<head: int, tail: int>"
    )
    affixes = affixes.select(
        "key",
        affix_lengths_udf(*map(F.col, [*min_max_exprs, "shortest"])).alias("common"),
    )
    remainder_expr = (
        "substring(rest, common.head + 1, length(rest) - common.head - common.tail)"
    )
    return with_sql_columns(
        skew_aware_join(members, affixes, ["key"]), rest=remainder_expr
    ).drop("common")


def _common_affix_lengths(
    a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array, shortest: pa.Array
) -> pa.StructArray:
    """Return common prefix and suffix lengths. A group's common prefix is that of its minimum and maximum strings."""
    prefix_lengths, suffix_lengths = (
        np.array(
            [
                len(commonprefix(pair))
                for pair in zip(min_strings.to_pylist(), max_strings.to_pylist())
            ]
        )
        for min_strings, max_strings in ((a, b), (c, d))
    )
    return pa.StructArray.from_arrays(
        [
            prefix_lengths,
            np.minimum(suffix_lengths, shortest.to_numpy() - prefix_lengths),
        ],
        ["head", "tail"],
    )


@dataclass(frozen=True)
class _EditDistanceJoin:
    """Arrow batch kernels for the edit distance join."""

    max_edits: int
    chars_per_edit: int

    def budget(self, shorter_length: np.ndarray | int) -> np.ndarray | int:
        """Return the number of edits allowed between two lines, given the length of the shorter one."""
        return np.minimum(shorter_length // self.chars_per_edit, self.max_edits)

    @property
    def keys_per_line(self) -> int:
        return sum(
            (self.max_edits**2 - length_diff**2) // 2 + self.max_edits + 1
            for length_diff in range(self.max_edits + 1)
        )

    def occurrences(self, block: pa.Table) -> Columns:
        """Return the document key, line number and both 64-bit hash halves of every non-blank line."""
        rows, line_numbers, lines = self._lines(block)
        owner_hashes, check_hashes = _hash_lines(lines).T
        return get_arrow_columns(block.select(KEY_COLUMNS).take(rows)) | {
            "number": line_numbers,
            "owner": owner_hashes,
            "check": check_hashes,
        }

    def sign(self, block: pa.Table) -> Iterator[Signatures]:
        """Yield each line's segment and probe signatures. Identical lines share an owner hash, so they never match."""
        lines = self._lines(block)[2]
        owner_hashes = _hash_lines(lines)[:, 0]
        for substrings in generate_segments_and_probes(
            RaggedArray.from_texts(lines).code_points(), self._budgets(lines)
        ):
            yield Signatures(
                substrings.keys, owner_hashes[substrings.rows], not substrings.indexed
            )

    def first_members(self, block: pa.Table) -> Columns:
        """Return the lines listed in ``numbers``, with one row for each of their shared keys."""
        candidates = block["numbers"].combine_chunks()
        rows, (line_numbers, keys) = (
            pc.list_parent_indices(candidates),
            candidates.flatten().flatten(),
        )
        split_texts = pc.split_pattern(block["text"].combine_chunks(), "\n")
        lines = pc.ascii_trim_whitespace(
            split_texts.values.take(
                pc.add(split_texts.offsets.take(rows), line_numbers)
            )
        )
        line_columns = get_arrow_columns(block.select(KEY_COLUMNS).take(rows)) | {
            "number": line_numbers,
            "text": lines,
        }
        substrings = self._substrings(lines, self._budgets(lines))
        substrings = substrings.filter(
            is_shared_key(
                substrings["key"].to_numpy().view(np.uint64),
                substrings["row"].to_numpy(),
                keys,
            )
        )
        remainder_column = {"rest": pa.nulls(len(substrings), pa.string())}
        return (
            get_arrow_columns(pa.table(line_columns).take(substrings["row"]))
            | get_arrow_columns(substrings)
            | remainder_column
        )

    def next_members(self, block: pa.Table) -> Columns:
        """Re-key members by substrings of ``rest``, carrying over the parent's key, length, budget and index/probe role."""
        budgets = np.full((self.max_edits + 1, len(block)), -1)
        budgets[block["surplus"].to_numpy(), np.arange(len(block))] = block[
            "edits"
        ].to_numpy()
        substrings = self._substrings(block["rest"], budgets)
        parents = block.take(substrings["row"])
        key = hash_columns(
            substrings["key"].to_numpy(), parents["key"].to_numpy()
        ).view(np.int64)
        is_indexed = pc.and_(substrings["indexed"], parents["indexed"])
        return (
            get_arrow_columns(parents)
            | get_arrow_columns(substrings)
            | {"key": key, "indexed": is_indexed}
        )

    def verify(self, members: pa.Table) -> Columns:
        """Return members with an earlier near duplicate under the same key. Each backward scan stops at its first match."""
        texts = members["text"].to_pylist()
        is_indexed = members["indexed"].to_numpy()
        prefilter = EditDistanceFilter(
            RaggedArray.from_texts(members["text"]).code_points(), self.max_edits
        )
        budgets = self._budgets(members["text"])[0].tolist()
        group_starts, group_sizes = find_runs(members["key"].to_numpy())
        group_start_by_row = np.repeat(group_starts, group_sizes)
        is_duplicate = np.zeros(len(members), bool)
        active_rows = np.flatnonzero(
            np.repeat(np.logical_or.reduceat(is_indexed, group_starts), group_sizes)
        )
        for lag in range(1, group_sizes.max()):
            active_rows = active_rows[
                (active_rows - lag >= group_start_by_row[active_rows])
                & ~is_duplicate[active_rows]
            ]
            if not len(active_rows):
                break
            candidate_rows = active_rows[
                is_indexed[active_rows] | is_indexed[active_rows - lag]
            ]
            for row in candidate_rows[
                prefilter.passes(candidate_rows, candidate_rows - lag)
            ].tolist():
                text, earlier_text = texts[row], texts[row - lag]
                is_duplicate[row] = text != earlier_text and is_within_edit_distance(
                    text, earlier_text, min(budgets[row], budgets[row - lag])
                )
        return get_arrow_columns(members.select(_LINE_KEY_COLUMNS).filter(is_duplicate))

    def _budgets(self, lines: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return self.budget(
            pc.utf8_length(lines).to_numpy() - np.arange(self.max_edits + 1)[:, None]
        )

    @staticmethod
    def _lines(block: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the row index, line number and trimmed text of every non-blank line."""
        split_texts = pc.split_pattern(block["text"].combine_chunks(), "\n")
        lines = pc.ascii_trim_whitespace(split_texts.values)
        offsets = split_texts.offsets.to_numpy()
        non_blank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
        rows = np.searchsorted(offsets, non_blank_indices, "right") - 1
        return rows, non_blank_indices - offsets[rows], lines.take(non_blank_indices)

    @staticmethod
    def _substrings(
        strings: pa.Array | pa.ChunkedArray, budgets: np.ndarray
    ) -> pa.Table:
        tables = [
            {
                "key": substrings.keys.view(np.int64),
                "row": substrings.rows,
                "edits": np.full(len(substrings.rows), substrings.edits, np.int32),
                "surplus": np.full(len(substrings.rows), substrings.surplus, np.int32),
                "indexed": np.full(len(substrings.rows), substrings.indexed),
                "cut_start": substrings.starts,
                "cut_length": substrings.lengths,
            }
            for substrings in generate_segments_and_probes(
                RaggedArray.from_texts(strings).code_points(), budgets
            )
        ]
        return pa.concat_tables(map(pa.table, tables)).combine_chunks()


def _hash_lines(lines: pa.Array) -> np.ndarray:
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)
