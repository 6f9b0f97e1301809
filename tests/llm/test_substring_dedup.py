import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm import suffix_sort
from alertrisk.llm.queries import repeated_substrings
from alertrisk.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    load_documents,
    create_documents_df,
    replace_random_words,
)


def assert_sorts_all_suffixes(text, group_size, **options):
    starts = np.arange(len(text))
    data = np.frombuffer(text, np.uint8)
    ends = np.full(len(text), len(text))
    result = suffix_sort.sort_suffixes(
        data, starts, ends, starts // group_size, **options
    )
    expected_order = sorted(
        starts, key=lambda start: (start // group_size, text[start:])
    )
    expected_lcp = [
        (
            len(
                commonprefix([text[expected_order[i - 1] :], text[expected_order[i] :]])
            )
            if i % group_size
            else -1
        )
        for i in starts
    ]
    assert (
        result.order.tolist() == expected_order
        and result.shared.tolist() == expected_lcp
    )


@given(st.text("ab\x00", min_size=1, max_size=60), st.integers(1, 70))
def test_sorts_suffixes_within_groups(text, group_size):
    assert_sorts_all_suffixes(text.encode(), group_size)


def test_detects_and_resolves_hash_collisions(monkeypatch):
    verify_results = []
    original_verify = suffix_sort._HashedSuffixes.verify
    monkeypatch.setattr(
        suffix_sort._HashedSuffixes,
        "verify",
        lambda *args: verify_results.append(original_verify(*args))
        or verify_results[-1],
    )
    rng = random.Random(12)
    for _ in range(20):
        assert_sorts_all_suffixes(bytes(rng.choices(b"abc", k=40)), 40, modulus=251)
    assert False in verify_results


def assert_matches_brute_force(spark, documents, min_length, **options):
    docs_df = create_documents_df(spark, documents)
    result_df = remove_repeats(docs_df, min_length, **options)
    assert_preserves_columns(result_df, docs_df, "removed", "kept")
    expected = brute_force.find_duplicate_byte_spans(
        [text for _, text in documents], min_length
    )
    assert to_multiset(result_df, "doc_id", "removed", "kept") == to_multiset(
        (doc_id, *expected_values)
        for (doc_id, _), expected_values in zip(documents, expected)
    )


def test_handles_repeated_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(13)
    original = prose(rng, 400)
    at_threshold = rng.randbytes(100).hex()
    below_threshold = rng.randbytes(100).hex()[1:]
    texts = [original, *(replace_random_words(rng, original, 6) for _ in range(5))]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"é{below_threshold[::-1]}é",
        f"©{below_threshold[::-1]}è",
    ]
    repeated_passage = prose(rng, 40)
    split_passage = prose(rng, 40)
    texts += [
        f"{repeated_passage} | {prose(rng, 30)} / {repeated_passage}",
        split_passage,
        split_passage[:150],
        split_passage[150:300],
        "b" * 200,
        "c" * 201,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_documents()], 200)


def test_salts_and_splits_groups_skewed_by_frequent_passage(spark):
    rng = random.Random(14)
    passage = prose(rng, 18)
    contexts = [prose(rng, 8) for _ in range(30)]
    middles = (passage if i % 3 == 0 else prose(rng, 18) for i in range(300))
    texts = [
        f"{prose(rng, 20)} {rng.choice(contexts)} {middle} {rng.choice(contexts)} {prose(rng, 20)}"
        for middle in middles
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, max_group=4)


@pytest.mark.parametrize("length", [2, 14])
def test_handles_texts_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, max_group=30)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "short"), (3, "x y" * 30)]])
def test_handles_input_shorter_than_window(spark, documents):
    assert_matches_brute_force(spark, documents, 200)


def test_query_matches_brute_force(spark, tiny_dir):
    doc_ids, texts = zip(*load_documents(tiny_dir))
    expected = [
        (
            doc_id,
            num_bytes := len((text or "").encode()),
            num_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, text, (spans, deduped_bytes) in zip(
            doc_ids, texts, brute_force.find_duplicate_byte_spans(texts, 200)
        )
    ]
    assert to_multiset(repeated_substrings(spark, tiny_dir)) == to_multiset(expected)
