"""Tests for secret scanning and redaction. All credentials are fake."""

import base64
import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm.automaton import Automaton
from alertrisk.llm.queries import secret_spans
from alertrisk.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    load_documents,
    create_documents_df,
)
from tests.support import get_executed_plan

TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "passwd",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "Z9" * 4,
    "0a1b2c3d",
    "abc",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


def scan_spans(scanner, texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.spans(pa.array(texts)).to_pylist()
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_scanner_matches_individual_regexes(scanner, texts):
    assert scan_spans(scanner, texts) == list(map(brute_force.base_secrets, texts))


def test_rejected_match_consumes_input_and_matches_do_not_span_texts(scanner):
    assert (
        scan_spans(
            scanner,
            ["token=token = abcdefgh", "a" * 23, "a" * 23, "token=", "abcdefgh"],
        )
        == [[]] * 5
    )
    assert scan_spans(scanner, ["é token=" + "f" * 5000]) == [
        [("assign", 2, 5008), ("hex", 8, 5008)]
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        ),
        ("github", "ghp_" + "X" * 36),
        ("slack", "xoxb-" + "X" * 24),
        ("stripe", "sk_live_" + "X" * 24),
        ("google", "AIza" + "X" * 35),
        ("jwt", "eyJXXXXXXXXXXXX.eyJXXXXXXXXXXXX.XXXXXXXX"),
        ("bearer", "Bearer " + "X" * 30),
        ("url_login", "://nobody:nothing@"),
    ],
)
def test_detects_additional_secret_types(scanner, kind, secret):
    assert scan_spans(scanner, [f"ü {secret} x"]) == [[(kind, 2, 2 + len(secret))]]


@pytest.mark.parametrize(
    "pattern", ["(ab|a)*c{2,4}", "a[^b]?(b+c)*a", "(?i:A.)c", "c[ab]*c"]
)
@given(
    text=st.lists(st.sampled_from(["a", "b", "c", "ab" * 70]), max_size=12).map("".join)
)
def test_automaton_marks_match_start_positions(pattern, text):
    automaton = Automaton.compile([pattern], anchored=False, backwards=True)
    is_match_start = automaton.marks[automaton.states_after(text.encode()[::-1])][::-1]
    assert is_match_start.tolist() == [
        bool(re.compile(pattern).match(text, pos)) for pos in range(len(text))
    ]


@pytest.mark.parametrize(
    "token",
    [
        base64.urlsafe_b64encode(random.Random(2).randbytes(750_000)).decode() + ".png",
        " " * 1_000_000 + "x",
    ],
    ids=["base64", "spaces"],
)
def test_scans_megabyte_token_in_under_one_second(scanner, token):
    text = f"token = {token} and secret: hunter22"
    start_time = time.process_time()
    spans = scan_spans(scanner, [text])[0]
    assert time.process_time() - start_time < 1
    assert [
        span for span in spans if span[0] in ("assign", "access", "hex")
    ] == brute_force.base_secrets(text)


def test_automaton_is_minimal():
    assert len(Automaton.compile(["(a|b)*abb|aabb|babb"], anchored=False).moves) == 4


@pytest.mark.parametrize("secret", [r"\bx", "x+?", "(?=x)y", "x*"])
def test_rejects_unsupported_rule_patterns(secret):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", secret)])


def test_scans_edge_case_documents_without_shuffle(spark):
    documents = [
        *edge_case_documents(),
        (1, "é " * 700_000 + "Secret: 'hunter22' AKIA" + "Q" * 16),
    ]
    docs_df = create_documents_df(spark, documents)
    result_df = scan_secrets(docs_df, BASE_RULES)
    assert_preserves_columns(result_df, docs_df, "secrets")
    assert to_multiset(result_df, "doc_id", "secrets") == to_multiset(
        (doc_id, brute_force.base_secrets(text or "")) for doc_id, text in documents
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and scan_secrets(create_documents_df(spark, [])).isEmpty()
    )


def test_redaction_preserves_assignment_prefixes_and_clean_texts(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, 'é token = "' + "0a" * 20 + '" and ' + "f" * 30),
            (2, "clean"),
            (None, None),
            (4, ""),
        ],
    )
    redacted_df = redact_secrets(docs_df)
    assert_preserves_columns(redacted_df, docs_df)
    expected = [
        (1, 'é token = "[SECRET]" and [SECRET]', 33),
        (2, "clean", 5),
        (None, None, None),
        (4, "", 0),
    ]
    assert to_multiset(redacted_df, "doc_id", "text", "n_chars") == to_multiset(
        expected
    )


def test_query_returns_span_counts_and_digest(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in load_documents(data_dir):
        spans = brute_force.base_secrets(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        assert rows_by_doc_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(rows_by_doc_id[doc_id].spans.split(","))
    assert any(row.spans for row in rows_by_doc_id.values())
