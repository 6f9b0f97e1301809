import hashlib
import random
import re
from collections import defaultdict

import pytest

from alertrisk.llm.exact_dedup import ContentHashTable, find_exact_duplicates
from alertrisk.llm.queries import EXACT_COPIES_SQL, exact_copies
from alertrisk.llm.shuffles import SpillDirectory
from tests.llm.corpus import (
    to_multiset,
    edge_case_documents,
    prose,
    run_sql,
    create_documents_df,
)
from tests.support import assert_same_rows


def expected_rows(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        digest, ids = hashlib.sha256(content.encode()).hexdigest(), [
            member[2] for member in sorted(members)
        ]
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.fixture(scope="module")
def documents():
    """Return a skewed corpus in which a third of the documents are whitespace variants of one text."""
    rng = random.Random(4)
    texts = [prose(rng, 12) for _ in range(150)] + ["one hot text"] * 75
    samples = [
        rng.choice(texts).replace(" ", rng.choice([" ", "\t", "\r\n", "", "\u00a0"]))
        for _ in range(600)
    ]
    return [*enumerate(samples), *edge_case_documents()]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, documents):
    assert to_multiset(
        find_exact_duplicates(create_documents_df(spark, documents))
    ) == to_multiset(expected_rows(documents))


def test_oversized_buckets_are_spilled_and_repartitioned(spark, documents, monkeypatch):
    spills, original_write = [], SpillDirectory.write
    monkeypatch.setattr(
        SpillDirectory,
        "write",
        lambda self, df: spills.append(df) or original_write(self, df),
    )
    result_df = find_exact_duplicates(
        create_documents_df(spark, documents), bucket_bytes=1500, max_fan_out=12
    )
    assert (
        to_multiset(result_df) == to_multiset(expected_rows(documents))
        and len(spills) >= 3
    )


def test_hash_table_compares_contents_when_all_hashes_collide():
    table = ContentHashTable(lambda content: 7)
    contents = [b"%d" % n for n in range(600)]
    assert [*map(table.number, contents + contents)] == [*range(600)] * 2


def test_empty_table(spark):
    result_df = find_exact_duplicates(create_documents_df(spark, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        exact_copies(spark, data_dir).toArrow(), run_sql(EXACT_COPIES_SQL, data_dir)
    )
