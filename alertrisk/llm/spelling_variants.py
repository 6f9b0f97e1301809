"""Group rare spelling variants in a corpus under much more frequent words at edit distance 1.

A single edit leaves the prefix before it and the suffix after it unchanged, which allows blocking: the positions
of a word are split into a few windows, and a block holds the words that match outside one window. Each word is
assigned to the blocks for its own length and for length + 1, and a pair of neighbours is counted only in the
block whose window contains their first difference. Oversized blocks, such as those caused by a common stem, are
split by narrowing the window. Tasks compare the words of each block in dense tiles and return a neighbour count
and best match per word, never the pairs. With a large alphabet, a block can still be oversized when its window
is a single position. Its words then form a clique of neighbours, so an aggregation gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.llm.blocks import map_sorted_groups
from alertrisk.llm.documents import whole_text
from alertrisk.llm.ragged import RaggedArray, find_runs
from alertrisk.llm.shuffles import skew_aware_join, checkpoint_and_cleanup
from alertrisk.llm.single_edits import Blocks, find_single_edit_neighbours
from alertrisk.operators.joins import attach
from alertrisk.session import get_task_count

# ASCII letters plus the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
WORDS_PER_TASK = 100_000

_WINDOWS = 3
_BLOCK_COLUMNS = ["block", "width", "start", "end"]
_COMPARE_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its canonical form must be
    at least ``ratio`` times as frequent. ``max_block`` affects only the query plan: it caps the number of words
    in any block sent to a task, regardless of the alphabet.
    """

    min_length: int = MIN_LENGTH
    min_count: int = 2
    ratio: int = 10
    max_block: int = 1_000

    def __post_init__(self):
        if self.min_length < 1 or self.ratio < 2:
            raise ValueError("min_length must be positive, and ratio at least 2")


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows. Texts and words are never truncated. Duplicate rows and rows with
    a null id are processed normally. Other columns are ignored, and empty input produces empty output.
    """
    matches = F.regexp_extract_all(
        whole_text(), F.lit(f"{letters}{{{min_length},}}"), 0
    )
    word = F.col("word")
    # ``lower`` is much faster, but would also change non-ASCII capitals, so it is only used for ASCII words.
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(translated)
    # With a plain ``explode``, Spark would evaluate the regex a second time to filter out texts without words.
    exploded = docs.select("doc_id", F.explode_outer(matches).alias("word")).where(
        word.isNotNull()
    )
    return exploded.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per distinct ``word``, with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is
    the neighbour count. ``form`` is the most frequent neighbour, with ties broken by code-point order. If that
    neighbour is not frequent enough, ``form`` and its count ``form_n`` are null. ``root`` is the end of the
    chain of forms, and may be the word itself.

    Null, short and rare words are filtered out. ``n`` counts a word's rows in ``occurrences``, and there is no
    maximum word length. Other columns are ignored, and empty input produces empty output.
    """
    words = occurrences.select(whole_text("word").alias("word"))
    words = aggregate(words, ["word"], n="count(*)")
    # A single predicate is not pushed down below the aggregation, so it runs only once per distinct word.
    words = checkpoint_and_cleanup(
        words.where(
            f"if(n < {settings.min_count}, false, length(word) >= {settings.min_length})"
        )
    )

    small_blocks, cliques = _blocks(words, settings.max_block)
    matches = map_sorted_groups(
        union_by_name(small_blocks),
        [*_BLOCK_COLUMNS, "rarity", "text"],
        partial(_find_block_matches, ratio=settings.ratio),
        "word string, n_near bigint, rarity bigint, form string",
        _COMPARE_BLOCK_BYTES,
        get_task_count(words.sparkSession, words.count(), WORDS_PER_TASK),
    )
    if cliques:
        matches = matches.unionByName(
            checkpoint_and_cleanup(
                _find_clique_matches(
                    checkpoint_and_cleanup(union_by_name(cliques)), settings.ratio
                )
            )
        )
    matches = aggregate(
        matches,
        ["word"],
        n_near="sum(n_near)",
        best="min(if(form IS NULL, NULL, struct(rarity, form)))",
    )
    variants = words.join(matches, "word", "left")
    variants = checkpoint_and_cleanup(
        variants.selectExpr(
            "word",
            "best.form",
            "n",
            "nvl(n_near, 0) AS n_near",
            "-best.rarity AS form_n",
        )
    )
    with_roots = variants.join(_resolve_roots(variants), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _blocks(
    words: DataFrame, max_block: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Narrow the windows iteratively, returning members of small blocks and of unsplittable oversized blocks."""
    width_expr = "explode(array(length(word), length(word) + 1)) AS width"
    members = with_sql_columns(
        words.selectExpr("word AS text", "-n AS rarity", width_expr),
        start="0",
        end="width",
    )
    small_blocks, cliques = [], []
    while True:
        members = _split_blocks(members)
        block_sizes = aggregate(members, ["block"], size="count(*)")
        oversized = checkpoint_and_cleanup(
            block_sizes.where(f"size > {max_block}").select("block")
        )
        if not (oversized_count := oversized.count()):
            return [*small_blocks, members], cliques
        small_blocks.append(
            attach(members, oversized, ["block"], "anti", at_most=oversized_count)
        )
        members = checkpoint_and_cleanup(
            attach(members, oversized, ["block"], "semi", at_most=oversized_count)
        )
        if not (unsplittable := members.where("end - start = 1")).isEmpty():
            cliques.append(unsplittable)
        members = members.where("end - start > 1")


def _split_blocks(members: DataFrame) -> DataFrame:
    """Emit one row per member and sub-window, with a ``block`` key hashed from the text outside the sub-window."""
    bounds = [
        f"int(start + (end - start) * {i}L DIV {_WINDOWS})" for i in range(_WINDOWS + 1)
    ]
    sub_windows = ", ".join(f"{start}, {end}" for start, end in zip(bounds, bounds[1:]))
    members = members.selectExpr(
        "text", "rarity", "width", f"stack({_WINDOWS}, {sub_windows}) AS (start, end)"
    )
    affix_exprs = "left(text, start), right(text, width - end)"
    return with_sql_columns(
        members.where("start < end"),
        block=f"xxhash64(width, start, end, {affix_exprs})",
    )


def _find_block_matches(members: pa.Table, ratio: int) -> Columns:
    """Return the members with a neighbour in their block. Each block must be sorted by descending frequency."""
    keys = [members[name].to_numpy() for name in _BLOCK_COLUMNS]
    block_starts, block_sizes = find_runs(*keys)
    blocks = Blocks(
        block_starts, block_sizes, *(column[block_starts] for column in keys[1:])
    )
    n_near, best_indices = find_single_edit_neighbours(
        RaggedArray.from_texts(members["text"]).code_points(), blocks
    )
    rows = np.flatnonzero(n_near)
    frequencies = -members["rarity"].to_numpy()
    best = members.take(
        pa.array(
            best_indices[rows],
            mask=frequencies[best_indices[rows]] < ratio * frequencies[rows],
        )
    )
    return {
        "word": members["text"].take(rows),
        "n_near": n_near[rows],
        "rarity": best["rarity"],
        "form": best["text"],
    }


def _find_clique_matches(members: DataFrame, ratio: int) -> DataFrame:
    """Compute the ``_find_block_matches`` result by aggregation, for blocks whose words differ in one position.

    The ``twin`` column flags the word that omits that position and the word that doubles the next letter in it.
    The two are also neighbours, but their first difference comes later, so another block counts the pair.
    """
    members = with_sql_columns(
        members,
        outside="concat(left(text, start), right(text, width - end))",
        twin="length(text) < width OR substr(text, end, 1) = substr(text, end + 1, 1)",
    )
    join_keys = ["start", "outside"]
    clique_stats = aggregate(
        members,
        join_keys,
        size="count(*)",
        twins="count_if(twin)",
        best="min(struct(rarity, text))",
    )
    return skew_aware_join(members, clique_stats, join_keys).selectExpr(
        "text AS word",
        "size - 1 - int(twin AND twins = 2) AS n_near",
        "best.rarity",
        f"if(best.rarity <= {ratio} * rarity, best.text, NULL) AS form",
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, doubling the hops covered each iteration."""
    ancestors = variants.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        jumps = checkpoint_and_cleanup(
            skew_aware_join(
                ancestors, ancestors.toDF("root", "beyond"), ["root"], "left"
            )
        )
        ancestors = jumps.selectExpr("word", "coalesce(beyond, root) AS root")
        if not jumps.where("beyond IS NOT NULL").count():
            return ancestors
