import random
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm import spelling_variants
from alertrisk.llm.queries import spelling_groups
from alertrisk.llm.single_edits import TILE_WORDS, Blocks, find_single_edit_neighbours
from alertrisk.llm.spelling_variants import (
    VariantSettings,
    group_variants,
    extract_word_occurrences,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    edge_case_documents,
    to_ragged,
    load_documents,
    create_documents_df,
)


def assert_tiles_agree_with_levenshtein(words, width):
    block = Blocks(*(np.array([value]) for value in (0, len(words), width, 0, width)))
    counts, first_neighbours = find_single_edit_neighbours(
        to_ragged(words).code_points(), block
    )
    for word, count, first_neighbour in zip(words, counts, first_neighbours):
        is_neighbour = [
            max(len(word), len(other)) == width
            and brute_force.levenshtein(word, other) == 1
            for other in words
        ]
        assert count == sum(is_neighbour) and first_neighbour == [
            *is_neighbour,
            True,
        ].index(True)


@given(
    st.lists(
        st.text("a\0😀", min_size=3, max_size=4), min_size=1, max_size=20, unique=True
    )
)
def test_prefix_suffix_comparison_matches_levenshtein(words):
    assert_tiles_agree_with_levenshtein(words, 4)


def test_finds_neighbours_in_block_spanning_multiple_tiles():
    words = [
        "".join(letters)
        for length in (6, 7)
        for letters in product("ab", repeat=length)
    ]
    assert_tiles_agree_with_levenshtein(
        random.Random(22).sample(words, 2 * TILE_WORDS + 9), 7
    )


def test_compares_million_char_words_in_full_within_time_limit():
    word = "".join(random.Random(26).choices("acgt", k=1_000_000))
    words = [
        word,
        word[:400_000] + word[400_001:],
        word[:-1] + "x",
        "y" + word[1:-1] + "y",
    ]
    block = Blocks(*(np.array([value]) for value in (0, 4, len(word), 0, len(word))))
    start_time = time.process_time()
    counts, first_neighbours = find_single_edit_neighbours(
        to_ragged(words).code_points(), block
    )
    assert time.process_time() - start_time < 4
    assert counts.tolist() == [2, 1, 1, 0] and first_neighbours.tolist() == [1, 0, 0, 4]


def create_occurrences_df(spark, words):
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    return words_df.selectExpr(
        "word",
        *(f"0 AS {col_name}" for col_name in ("n", "form", "root", "text", "block")),
    )


def test_handles_variant_chains_ties_and_frequency_ratio_boundary(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinq": 20,
        "spelimq": 2,
        "spellint": 201,
        "spelting": 1,
    }
    counts |= {
        "matchéd": 20,
        "matched": 20,
        "matchzd": 20,
        "matchxd": 2,
        "spell": 9,
        None: 3,
        "": 3,
    }
    result_df = group_variants(
        create_occurrences_df(
            spark, [word for word, count in counts.items() for _ in range(count)]
        )
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("spelling", None, "spelling", 2000, 2, None),
            ("speling", "spelling", "spelling", 200, 2, 2000),
            ("spelinq", "speling", "spelling", 20, 2, 200),
            ("spelimq", "spelinq", "spelling", 2, 1, 20),
            ("spellint", None, "spellint", 201, 1, None),
            ("matchxd", "matched", "matched", 2, 3, 20),
            *(
                (word, None, word, 20, 3, None)
                for word in ("matchéd", "matched", "matchzd")
            ),
        ]
    )


@pytest.fixture
def compared(monkeypatch):
    """Capture the DataFrame of block members passed to each `map_sorted_groups` call."""
    member_dfs = []
    original_map_sorted_groups = spelling_variants.map_sorted_groups

    def capture_members(members_df, *args):
        member_dfs.append(members_df)
        return original_map_sorted_groups(members_df, *args)

    monkeypatch.setattr(spelling_variants, "map_sorted_groups", capture_members)
    return member_dfs


def test_splits_skewed_prefix_block_without_missing_variants(spark, compared):
    rng = random.Random(23)
    suffixes = [
        "".join(rng.choices("abé", [6, 2, 1], k=rng.randrange(1, 8)))
        for _ in range(6000)
    ]
    words = [
        rng.choice(["", "averylongstemthatisshared" * 2]) + suffix
        for suffix in suffixes
    ]
    result_df = group_variants(
        create_occurrences_df(spark, words), VariantSettings(1, 1, 2, max_block=12)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.find_spelling_variants(words, 1, 1, 2)
    )
    assert max(to_multiset(compared[0], "block").values()) <= 12


def test_single_position_block_aggregation_handles_doubled_and_deleted_chars(
    spark, compared
):
    rng = random.Random(29)
    words = [
        "".join(rng.choices("ab漢😀", [9, 4, 2, 1], k=rng.randrange(1, 5)))
        for _ in range(900)
    ]
    result_df = group_variants(
        create_occurrences_df(spark, words), VariantSettings(1, 1, 2, max_block=2)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.find_spelling_variants(words, 1, 1, 2)
    )
    assert max(to_multiset(compared[0], "block").values()) <= 2


def test_block_size_is_bounded_with_many_substitutions_at_one_position(spark, compared):
    frequent_word, *rare_words = [f"pos{chr(0x4E00 + i)}ted" for i in range(12_000)]
    result_df = group_variants(
        create_occurrences_df(spark, [frequent_word] * 20 + rare_words * 2)
    )
    expected = [
        (frequent_word, None, frequent_word, 20, 11_999, None),
        *((word, frequent_word, frequent_word, 2, 11_999, 20) for word in rare_words),
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert (
        max(to_multiset(compared[0], "block").values()) <= VariantSettings().max_block
    )


def test_handles_edge_case_documents_mixed_case_and_long_words(spark):
    long_words = " ".join(["ab" * 4_000] * 20 + ["ab" * 2_000 + "b" + "ab" * 1_999] * 2)
    mixed_case_text = "ÉCLAIRÉS Éclairés éclairés ÉclairÉs 1234567 a×b÷cdef_a×b÷cdef"
    documents = [(1, mixed_case_text), (2, long_words), *edge_case_documents()]
    expected = brute_force.find_spelling_variants(
        word for _, text in documents for word in brute_force.tokenize_words(text)
    )
    assert to_multiset(
        group_variants(extract_word_occurrences(create_documents_df(spark, documents)))
    ) == to_multiset(expected)
    assert {"ÉclairÉs", "a×b÷cdef"} < {row[0] for row in expected} and "ab" * 4_000 in {
        row[1] for row in expected
    }


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_eligible_words(spark, documents):
    result_df = group_variants(
        extract_word_occurrences(create_documents_df(spark, documents))
    )
    assert result_df.isEmpty() and result_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]


def test_query_matches_brute_force(spark, tiny_dir):
    words = (
        word
        for _, text in load_documents(tiny_dir)
        for word in brute_force.tokenize_words(text)
    )
    assert to_multiset(spelling_groups(spark, tiny_dir)) == to_multiset(
        brute_force.find_spelling_variants(words)
    )
