import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm.fill_in_middle import (
    PSM,
    SPM,
    SWAP_BYTES,
    InfillingSettings,
    Sentinels,
    fill_in_middle,
    rearrange_in_place,
    restore_in_place,
    restore_original_text,
    rotate_in_place,
)
from alertrisk.llm.queries import INFILLING_ROUND_TRIP_SQL, infilling_round_trip
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    run_sql,
    create_documents_df,
)
from tests.support import assert_same_rows, get_executed_plan

OUTPUT_COLUMNS = ("form", "prefix_chars", "middle_chars", "output")
TEXT_FRAGMENT = st.text("<PSM>é", max_size=5).map(str.encode)


@pytest.mark.parametrize("size", [0, 1, 9, 2 * SWAP_BYTES + 1, 7 * SWAP_BYTES + 5])
def test_rotate_in_place_swaps_adjacent_segments(size):
    rng = random.Random(size)
    for _ in range(20):
        data, (start, pivot) = rng.randbytes(size), sorted(
            rng.choices(range(size + 1), k=2)
        )
        rotate_in_place(buffer := bytearray(data), start, pivot)
        assert buffer == data[:start] + data[pivot:] + data[start:pivot]


@given(TEXT_FRAGMENT, TEXT_FRAGMENT, TEXT_FRAGMENT, st.sampled_from([PSM, SPM]))
def test_partial_sentinels_at_segment_boundaries_round_trip(
    prefix, middle, suffix, form
):
    text = prefix + middle + suffix
    sentinels = Sentinels().encoded()
    if not any(sentinel in text for sentinel in sentinels):
        rearrange_in_place(
            buffer := bytearray(text),
            form,
            len(prefix),
            len(prefix + middle),
            sentinels,
        )
        assert (
            buffer.endswith(b"<M>" + middle)
            and restore_in_place(buffer, form, sentinels)
            and buffer == text
        )


def test_outputs_match_brute_force_and_round_trip(spark):
    rng = random.Random(21)
    texts = [
        rng.choice(["😀漢é", "a", "x <M> y", "<P<S<M", prose(rng, 30), "é😀" * 200])
        for _ in range(400)
    ]
    documents = [*enumerate(texts), (999, prose(rng, 150_000)), *edge_case_documents()]
    docs_df = create_documents_df(spark, documents)
    result_df = restore_original_text(fill_in_middle(docs_df))
    assert_preserves_columns(result_df, docs_df, *OUTPUT_COLUMNS, "restored")
    expected = [
        (doc_id, text, *brute_force.infilled(doc_id, text), text or "")
        for doc_id, text in documents
    ]
    assert to_multiset(
        result_df, "doc_id", "text", *OUTPUT_COLUMNS, "restored"
    ) == to_multiset(expected)
    assert {row[2] for row in expected} == {"plain", PSM, SPM}


def test_rates_seed_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("⟦start⟧", "⟦gap⟧", "⟦the end⟧")
    docs_df = create_documents_df(
        spark, [(n, f"<P> is only text in {n}") for n in range(50)]
    )
    seed1_df, seed2_df = (
        fill_in_middle(docs_df, InfillingSettings(100, 100, seed, sentinels))
        for seed in (1, 2)
    )
    rows = restore_original_text(seed1_df, sentinels).collect()
    assert all(
        row.output.startswith(sentinels.suffix) and row.restored == row.text
        for row in rows
    )
    assert to_multiset(seed1_df, "output") != to_multiset(seed2_df, "output")


@pytest.mark.parametrize(
    "marks",
    [("", "b", "c"), ("<a>", "<a>", "<c>"), ("##", "<b>", "<c>"), ("ab", "bc", "<c>")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_malformed_outputs_restore_to_null(spark):
    # These malformed outputs are synthetic test data.
    malformed = [
        ("<P>a<S>b", PSM),
        ("<P>a<S>b<M>c", SPM),
        ("x<P><S><M>", PSM),
        ("<P><S><M><M>", PSM),
        ("a", None),
    ]
    df = spark.createDataFrame(
        [*malformed, (None, PSM), (None, "plain")], "output string, form string"
    )
    assert to_multiset(restore_original_text(df), "restored") == {(None,): 6, ("",): 1}


def test_query_matches_reference_sql_without_shuffle(spark, data_dir):
    result_df = infilling_round_trip(spark, data_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 2
    )
    assert_same_rows(result_df.toArrow(), run_sql(INFILLING_ROUND_TRIP_SQL, data_dir))
