import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm import jaccard_join, meeting_places
from alertrisk.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from alertrisk.llm.parity_sketches import SimilaritySettings, compute_folded_sketches
from alertrisk.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    run_sql,
    create_documents_df,
    replace_random_words,
)
from tests.support import assert_same_rows


@given(st.lists(st.text("aAb \n\u00a0", max_size=40), min_size=1, max_size=5))
def test_hashed_and_exact_shingle_counts_match_brute_force(texts):
    expected = [len(brute_force.shingle_set(text)) for text in texts]
    assert (
        SimilaritySettings().hashed_sets(pa.chunked_array([texts])).lengths.tolist()
        == expected
    )
    assert [
        len(SimilaritySettings().shingles(text.encode())) for text in texts
    ] == expected


@given(
    st.integers(1, 300), st.integers(0, 45), st.integers(0, 45), st.integers(0, 10**6)
)
def test_sets_at_threshold_share_blocking_key_and_pass_sketch_filter(
    common, only_a, only_b, offset
):
    words = [str(offset + n) for n in range(only_a + common + only_b)]
    similarity = SimilaritySettings(words=1, percent=100 * common // len(words))
    shingle_sets = similarity.hashed_sets(
        pa.chunked_array(
            [[" ".join(words[: only_a + common]), " ".join(words[only_a:])]]
        )
    )
    blocks = similarity.blocks(shingle_sets)
    band = (int(shingle_sets.lengths.min()) - 1).bit_length()
    a, b = np.flatnonzero(blocks.bands == band)
    num_shared_keys = len(np.intersect1d(blocks.keys[a], blocks.keys[b]))
    assert (
        num_shared_keys
        and (
            blocks.keys.lengths[[a, b]] - num_shared_keys <= blocks.max_missing[[a, b]]
        ).all()
    )
    distance = np.bitwise_count(
        np.bitwise_xor(*compute_folded_sketches(shingle_sets, band))
    ).sum()
    assert distance <= only_a + only_b and similarity.allows(
        distance, shingle_sets.lengths.sum()
    )


@pytest.fixture(scope="module")
def documents():
    """Return near-duplicate clusters around the similarity threshold, one holding a third of the rows.

    Also includes a chain of cumulative edits and documents that share a passage.
    """
    rng = random.Random(15)
    texts = []
    for num_words, num_copies in [
        (120, 150),
        (7, 6),
        (18, 20),
        (36, 20),
        (68, 20),
        (260, 20),
        (1030, 6),
    ]:
        original = prose(rng, num_words)
        texts += [
            replace_random_words(rng, original, rng.randrange(num_words // 25 + 2))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 22))
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randrange(6, 40))}" for _ in range(60)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "One  Two",
        "one\ttwo",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts)) + edge_case_documents()


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilaritySettings(), 250_000),
        (SimilaritySettings(), 3_000),
        (SimilaritySettings(2, 50), 50_000),
    ],
)
def test_components_match_brute_force(spark, documents, similarity, tile_shingles):
    expected = brute_force.find_similar_groups(
        documents, similarity.words, similarity.percent
    )
    assert to_multiset(
        find_near_duplicate_groups(
            create_documents_df(spark, documents), similarity, tile_shingles
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("tile_shingles", [30_000, 3_000])
def test_pairs_and_neighbour_counts_match_brute_force(spark, documents, tile_shingles):
    result = find_similar_pairs(
        create_documents_df(spark, documents), tile_shingles=tile_shingles
    )
    members, pairs = brute_force.similar_pairs(documents)
    assert (
        to_multiset(result.members) == to_multiset(members)
        and to_multiset(result.pairs) == to_multiset(pairs)
        and len(pairs) > 1000
    )


def generate_template_pages(num_pages, values_per_slot):
    """Generate 200-word pages from a 13-slot template, along with their expected component roots.

    Two pages are similar if at least eight slots match.
    """
    rng = random.Random(num_pages)
    words = prose(rng, 200, 20_000).split()
    slot_values = np.array(
        [rng.choices(range(values_per_slot), k=13) for _ in range(num_pages)]
    )
    slot_values[1::50, :9] = slot_values[::50, :9]
    pages = []
    for page_values in slot_values:
        words[7::15] = (
            f"slot{slot}value{value}" for slot, value in enumerate(page_values)
        )
        pages.append(" ".join(words))
    matches = (
        (a, np.flatnonzero((slot_values[:a] == slot_values[a]).sum(axis=1) >= 8))
        for a in range(num_pages)
    )
    edges = [(a, b) for a, neighbours in matches for b in neighbours.tolist()]
    return list(enumerate(pages)), brute_force.smallest_linked(range(num_pages), edges)


def test_template_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_dfs = []
    original_map = jaccard_join.map_sorted_groups
    row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "map_sorted_groups",
        lambda *args: tile_dfs.append(args[0]) or original_map(*args),
    )
    for num_pages in (2_000, 8_000):
        pages, roots = generate_template_pages(num_pages, 50)
        assert to_multiset(
            find_near_duplicate_groups(create_documents_df(spark, pages)),
            "doc_id",
            "component_id",
        ) == to_multiset(roots.items())
        roles_pdf = tile_dfs[-1].select("tile", "seeks_here", "sought_here").toPandas()
        row_counts.append(len(roles_pdf))
        assert roles_pdf.groupby("tile").sum().prod(axis=1).sum() < num_pages**2 / 6
    assert row_counts[1] < 5 * row_counts[0]


def test_oversized_buckets_are_split_repeatedly_without_losing_matches(
    spark, monkeypatch
):
    split_calls = []
    original_split = meeting_places._by_rare_bits
    monkeypatch.setattr(
        meeting_places,
        "_by_rare_bits",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    pages, roots = generate_template_pages(500, 20)
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, pages), tile_shingles=600
    )
    assert (
        to_multiset(result_df, "doc_id", "component_id") == to_multiset(roots.items())
        and len(split_calls) > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = prose(random.Random(16), 50)
    docs_df = create_documents_df(
        spark,
        [
            (7, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (None, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_preserves_columns(deduplicated_df, docs_df)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(3, f"{text} more"), (8, None), (9, "")]
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_tables_without_words(spark, documents):
    assert to_multiset(
        find_near_duplicate_groups(create_documents_df(spark, documents))
    ) == to_multiset((n, 0, n) for n, _ in documents)
    members_df, pairs_df = find_similar_pairs(create_documents_df(spark, documents))
    assert (
        to_multiset(members_df) == to_multiset((n, 0, n, 0) for n, _ in documents)
        and pairs_df.isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        near_duplicate_groups(spark, data_dir).toArrow(),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, data_dir),
    )
