import math
import random
import re
from collections import Counter

import pytest

from alertrisk.llm import fingerprints
from alertrisk.llm.fingerprints import (
    IDF_BAND,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    create_documents_df,
    replace_random_words,
)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(7)
    return [
        (n, f"the {prose(rng, rng.choice([20, 100, 600]), 20_000)} and")
        for n in range(300)
    ] + edge_case_documents()


@pytest.fixture(scope="module")
def lexicon(spark, documents):
    return fit_lexicon(create_documents_df(spark, documents))


def compute_similarities(spark, lexicon, pairs):
    fingerprints_df = fingerprint(
        spark.createDataFrame(list(pairs), "a string, b string"),
        lexicon,
        {"of_a": "a", "of_b": "b"},
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(fingerprints_df.of_a, fingerprints_df.of_b)
        ).collect()
    ]


def extract_terms(text):
    return set(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


@pytest.fixture(scope="module")
def banded(documents):
    doc_freqs = Counter(term for _, text in documents for term in extract_terms(text))
    return {
        term
        for term, n in doc_freqs.items()
        if n > 1 and IDF_BAND[0] <= math.log(len(documents) / n) <= IDF_BAND[1]
    }


def test_lexicon_contains_terms_within_idf_band(banded, lexicon):
    assert to_multiset(lexicon.terms) == to_multiset(
        [brute_force.to_signed_int64(brute_force.word_hash(term))] for term in banded
    )


def test_fingerprints_match_brute_force(spark, documents, banded, lexicon):
    expected = [
        (doc_id, brute_force.fingerprint(extract_terms(text) & banded))
        for doc_id, text in documents
    ]
    assert to_multiset(
        fingerprint(create_documents_df(spark, documents), lexicon),
        "doc_id",
        "fingerprint",
    ) == to_multiset(expected)


def test_ignores_non_lexicon_words_even_with_few_lexicon_terms(spark, banded, lexicon):
    texts = [b" ".join(sorted(banded)[:count]).decode() for count in range(8)]
    assert set(
        compute_similarities(
            spark, lexicon, [(f"the {text}", f"and {text}") for text in texts]
        )
    ) == {1}


def test_ignores_word_order_case_and_terms_outside_idf_band(spark, documents, lexicon):
    def perturb(text):
        return (
            ", ".join(reversed(text.replace("k", "K").split()[1:])) + " and unheardof"
        )

    assert set(
        compute_similarities(
            spark, lexicon, [(text, perturb(text)) for _, text in documents[:50]]
        )
    ) == {1}


def test_similarity_decreases_with_edit_size(spark, documents, lexicon):
    rng = random.Random(8)
    texts = [text for _, text in documents[:100]]
    edits = (
        [
            replace_random_words(rng, text, text.count(" ") // words_per_edit)
            for text in texts
        ]
        for words_per_edit in (20, 3)
    )
    minor_scores, major_scores, unrelated_scores = (
        compute_similarities(spark, lexicon, zip(texts, other))
        for other in (*edits, texts[::-1])
    )
    assert sum(minor_scores) > sum(major_scores) > 10 * sum(unrelated_scores) and min(
        minor_scores
    ) > max(unrelated_scores)


def test_megabyte_texts_remain_similar_after_edits(spark):
    text, other = (
        " ".join(f"{letter}{n:06d}" for n in range(126_000)) for letter in "ab"
    )
    lexicon = fit_lexicon(
        create_documents_df(spark, list(enumerate([text, other] * 2 + [""] * 16)))
    )
    assert lexicon.size == 252_000
    offset = len(text) * 2 // 3
    edited_score, unrelated_score = compute_similarities(
        spark, lexicon, [(text, text[:offset] + other[offset:]), (text, other)]
    )
    assert edited_score > unrelated_score == 0


def test_levels_missing_from_one_fingerprint_count_as_mismatches(spark):
    df = spark.createDataFrame(
        [([1, 0, 5], [1, 0, 5, 0, 7, 9])], "a array<long>, b array<long>"
    )
    assert tuple(
        df.select(
            fingerprint_similarity(df.a, df.b), fingerprint_similarity(df.b, df.a)
        ).first()
    ) == (0.5, 0.5)


def test_joined_lexicon_matches_broadcast_lexicon_on_edge_cases(
    spark, documents, banded, lexicon, monkeypatch
):
    docs_df = create_documents_df(spark, documents)
    broadcast_rows = to_multiset(
        fingerprint(docs_df, lexicon), "doc_id", "text", "fingerprint"
    )
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    joined_df = fingerprint(docs_df, lexicon)
    assert_preserves_columns(joined_df, docs_df, "fingerprint")
    assert to_multiset(
        joined_df, "doc_id", "text", "fingerprint"
    ) == broadcast_rows and broadcast_rows.total() == len(documents)
    term_signatures = {
        (frozenset(extract_terms(text) & banded), signature)
        for _, text, signature in broadcast_rows
    }
    assert (
        len(term_signatures)
        == len(dict(term_signatures))
        == len(set(dict(term_signatures).values()))
    )


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert fingerprint(empty_df, fit_lexicon(empty_df)).isEmpty()
