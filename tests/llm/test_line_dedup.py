import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm import line_dedup
from alertrisk.llm.edit_distance import (
    BITS_PER_EDIT,
    EditDistanceFilter,
    compute_bigram_sketches,
    generate_segments_and_probes,
    is_within_edit_distance,
)
from alertrisk.llm.line_dedup import (
    CHARS_PER_EDIT,
    MAX_BUCKET_SIZE,
    MAX_EDITS,
    remove_repeated_lines,
)
from alertrisk.llm.queries import deduplicated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    to_ragged,
    load_documents,
    create_documents_df,
)

SHORT_TEXT = st.text("abé", max_size=9)


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "漢"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def expected_rows(documents, max_edits=MAX_EDITS, per_edit=CHARS_PER_EDIT):
    distinct_docs = sorted(
        set(documents), key=lambda document: (document[0] is None, document[0] or 0)
    )
    removed_by_doc = dict(
        zip(
            distinct_docs,
            brute_force.find_duplicate_lines(
                [text for _, text in distinct_docs], max_edits, per_edit
            ),
        )
    )
    for doc_id, text in documents:
        lines, removed_lines = text.split("\n") if text else [], removed_by_doc[
            doc_id, text
        ]
        yield doc_id, len(lines), removed_lines, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )


def actual_rows(result_df):
    return to_multiset(result_df, "doc_id", "n_lines", "removed_lines", "text")


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(5)
    for _ in range(4000):
        a = "".join(rng.choices("ab", k=rng.randrange(25)))
        b = apply_random_edits(rng, a, rng.randrange(7))
        limit = rng.randrange(5)
        assert is_within_edit_distance(a, b, limit) == (
            brute_force.levenshtein(a, b) <= limit
        ), (a, b, limit)


@pytest.mark.parametrize("limit", [0, 1, 2, 4, 30])
def test_edit_distance_filter_has_no_false_negatives(limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices("ab", k=rng.randrange(limit + 25))) for _ in range(1000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(limit + 4)))
        for line in originals
    ]
    distance_filter = EditDistanceFilter(to_ragged(sum(pairs, ())).code_points(), limit)
    left_indices = 2 * np.arange(len(pairs))
    assert distance_filter.passes(left_indices, left_indices + 1)[
        [brute_force.levenshtein(*pair) <= limit for pair in pairs]
    ].all()


def test_edit_distance_filter_is_exact_for_lines_differing_in_short_code():
    rng = random.Random(8)
    lines = [f"Order {rng.randrange(10**5):05d} has been sent" for _ in range(2000)]
    indices = np.arange(1, 2000)
    passed = EditDistanceFilter(to_ragged(lines).code_points(), 2).passes(
        indices, indices - 1
    )
    assert passed.tolist() == [
        brute_force.levenshtein(*pair) <= 2 for pair in zip(lines, lines[1:])
    ]


@given(SHORT_TEXT, SHORT_TEXT)
def test_similar_strings_share_blocking_key_and_pass_sketch_filter(a, b):
    strings = to_ragged(sorted([a, b], key=len)).code_points()
    distance = brute_force.levenshtein(a, b)
    key_batches = list(
        generate_segments_and_probes(strings, np.full((distance + 1, 2), distance))
    )
    segment_keys = {
        key
        for batch in key_batches
        if batch.indexed
        for key in batch.keys[batch.rows == 0]
    }
    assert segment_keys & {
        key for batch in key_batches for key in batch.keys[batch.rows == 1]
    }
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_bigram_sketches(strings)))
        <= BITS_PER_EDIT * distance
    )


@pytest.fixture(scope="module")
def documents():
    """Build documents with near-duplicate lines (up to four edits), a templated line, and boilerplate in every third one."""
    rng = random.Random(6)
    lines = [prose(rng, rng.randrange(1, 8)) for _ in range(60)]

    def make_text(doc_id):
        edited_lines = [
            apply_random_edits(rng, rng.choice(lines), rng.randrange(5))
            for _ in range(3)
        ]
        boilerplate = ["  All rights reserved by nobody.\r"] * (doc_id % 3 == 0)
        return "\n".join(
            [
                *edited_lines,
                "",
                *boilerplate,
                f"Visitor number {rng.randrange(10**6)} of this page",
            ]
        )

    return [(doc_id, make_text(doc_id)) for doc_id in rng.sample(range(120), 120)]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_removes_near_duplicates_of_earlier_lines(spark, documents, max_edits):
    all_documents = documents + edge_case_documents()
    docs_df = create_documents_df(spark, all_documents)
    result_df = remove_repeated_lines(docs_df, max_edits)
    assert_preserves_columns(result_df, docs_df, "n_lines", "removed_lines")
    assert actual_rows(result_df) == to_multiset(
        expected_rows(all_documents, max_edits)
    )


def test_splits_skewed_keys_without_missing_duplicates(spark, documents):
    result_df = remove_repeated_lines(
        create_documents_df(spark, documents), chars_per_edit=1, max_bucket=25
    )
    assert actual_rows(result_df) == to_multiset(expected_rows(documents, per_edit=1))


@pytest.mark.parametrize("shortest", [3, 1])
def test_finds_all_duplicates_in_skewed_template_with_short_names(spark, shortest):
    rng = random.Random(9)
    names = [
        "".join(
            rng.choices("山川田中村木林森本井上下大小高", k=rng.randrange(shortest, 6))
        )
        for _ in range(200)
    ]
    documents = [
        (doc_id, f"Posted by {name} in the forum") for doc_id, name in enumerate(names)
    ]
    assert actual_rows(
        remove_repeated_lines(create_documents_df(spark, documents), max_bucket=6)
    ) == to_multiset(expected_rows(documents))


def test_bucket_size_is_bounded_for_lines_differing_in_two_chars(spark, monkeypatch):
    rng = random.Random(10)
    member_dfs = []
    original_map_sorted_groups = line_dedup.map_sorted_groups
    names = sorted(
        {
            chr(0x4E00 + rng.randrange(3000)) + chr(0x4E00 + rng.randrange(3000))
            for _ in range(12_000)
        }
    )
    # The first two-character name is removed as a near-duplicate of the longer name prepended here.
    # Of the three appended names, only the first is a near-duplicate.
    names = [f"{names[0]}ab", *names, f"c{names[7000]}d", "efgh", "ijk"]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"Posted by {name} in the forum")
            for doc_id, name in enumerate(names)
        ],
    )
    monkeypatch.setattr(
        line_dedup,
        "map_sorted_groups",
        lambda *args, **kwargs: member_dfs.append(args[0])
        or original_map_sorted_groups(*args, **kwargs),
    )
    assert to_multiset(
        remove_repeated_lines(docs_df, as_filter=True), "doc_id"
    ) == to_multiset([[0], [len(names) - 2], [len(names) - 1]])
    assert (
        max(
            size
            for members_df in member_dfs
            for size in to_multiset(members_df, "key").values()
        )
        <= MAX_BUCKET_SIZE
    )


def test_edit_threshold_scales_with_shorter_line_length(spark):
    pairs = {
        ("Copyright 2023 Acme", "Copyright 2024 Acme"): True,
        ("a" * 19, "a" * 20): True,
        ("b" * 21, "b" * 19): False,
        ("c" * 20, "c" * 22): True,
        ("d" * 11, "d" * 10): True,
        ("e" * 9, "e" * 10): False,
        ("f" * 90, "f" * 93): False,
    }
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(map("\n".join, pairs))))
    )
    assert to_multiset(result_df, "doc_id", "removed_lines") == to_multiset(
        (doc_id, [1] * is_duplicate)
        for doc_id, is_duplicate in enumerate(pairs.values())
    )


def test_deduplicates_short_lines_by_exact_match_and_keeps_blank_lines(spark):
    texts = ["Home\n\nYes.\n漢", " Home\r\n\nTen.\n \n漢", "la\nla\n \nla\nHome!"]
    expected = [
        (0, 4, [], texts[0]),
        (1, 5, [0, 4], "\nTen.\n "),
        (2, 5, [1, 3], "la\n \nHome!"),
    ]
    assert actual_rows(
        remove_repeated_lines(create_documents_df(spark, list(enumerate(texts))))
    ) == to_multiset(expected)


def test_filter_mode_drops_only_documents_emptied_by_dedup(spark):
    line = "a line that is long enough"
    texts = [f"{line}\nok", f"{line}!\nok", f"{line}\n{line[::-1]}", "ok", None, "no"]
    docs_df = create_documents_df(spark, list(enumerate(texts, 1)))
    result_df = remove_repeated_lines(docs_df, as_filter=True)
    assert_preserves_columns(result_df, docs_df)
    expected = [
        (1, f"{line}\nok", 29),
        (3, line[::-1], 26),
        (5, None, None),
        (6, "no", 2),
    ]
    assert to_multiset(result_df, "doc_id", "text", "n_chars") == to_multiset(expected)


@pytest.mark.parametrize("footer", ["All rights reserved by nobody.", "Top"])
def test_filter_mode_keeps_short_lines_above_shared_footer(spark, footer):
    texts = [
        footer,
        f"eggs\nmilk\n\nrye\n{footer}",
        f"é\n{footer}",
        f" \t\r\n\n{footer}",
        " \n",
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(texts))), as_filter=True
    )
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(
        [(0, footer), (1, "eggs\nmilk\n\nrye"), (2, "é"), (4, " \n")]
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_input_without_lines(spark, documents):
    assert actual_rows(
        remove_repeated_lines(create_documents_df(spark, documents))
    ) == to_multiset(expected_rows(documents))


def test_query_matches_brute_force(spark, tiny_dir):
    assert actual_rows(deduplicated_lines(spark, tiny_dir)) == to_multiset(
        expected_rows(load_documents(tiny_dir))
    )
