"""Tests for toxicity features and scoring. All abusive texts are synthetic."""

import random
import shutil
import string
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm.queries import toxicity_model, toxicity_scores
from alertrisk.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from alertrisk.llm.toxicity_features import FEATURES, ToxicityLexicon, TokenizedTexts
from alertrisk.session import run_concurrently
from alertrisk.sources.store import VersionedTableStore
from tests.brute_force import auc
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    to_ragged,
    create_documents_df,
)
from tests.support import frame


def extract_features(*texts):
    feature_matrix = TokenizedTexts(to_ragged(texts)).features(
        ToxicityLexicon(np.empty(0, np.int64), np.empty(0))
    )
    return [
        {name: value for name, value in zip(FEATURES, row, strict=True) if value}
        for row in feature_matrix
    ]


def test_features_match_hand_computed_values():
    empty, targeted, untargeted, obfuscated = extract_features(
        "", "YOU big idiot!!", "idiot", "you a b c d l0s3r sooo"
    )
    assert empty == {} and "second_person_closeness" not in untargeted
    assert targeted == pytest.approx(
        {
            **dict.fromkeys(
                [
                    "insult_density",
                    "offence_density",
                    "second_person_density",
                    "shouted_share",
                ],
                1 / 3,
            ),
            **{
                "offence_count": 1,
                "aimed_share": 1,
                "second_person_closeness": 1 / 2,
                "capitals_share": 3 / 11,
            },
            **{"exclamation_rate": 2 / 3, "punctuation_rate": 2 / 15, "words": 3},
        }
    )
    assert (
        obfuscated["obfuscated_offence_density"]
        == obfuscated["stretched_rate"]
        == pytest.approx(1 / 7)
    )
    assert (
        obfuscated["second_person_closeness"] == 1 / 5
        and "aimed_share" not in obfuscated
    )
    assert extract_features("") == [{}]


TEXT_FRAGMENTS = [
    *"    ,!?\n*$2",
    "you",
    "YOUR",
    " idiot ",
    "1d10t",
    "CRAP",
    "grub",
    "nix",
    "snarl",
    "blorfs",
    "oo",
    "O0",
    "a",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_features_match_brute_force(texts):
    word_weights = {"nix": 0.4, "snarl": 0.9}
    stem_weights = {"grub": 0.6, "blorfs": 0.85, "snarl": 0.3}
    term_hashes = [
        brute_force.word_hash(term.encode()) for term in (*word_weights, *stem_weights)
    ]
    term_hashes = [
        brute_force.to_signed_int64(term_hash)
        for term_hash in (
            *term_hashes[: len(word_weights)],
            *map(brute_force.mixed, term_hashes[len(word_weights) :]),
        )
    ]
    lexicon = ToxicityLexicon(
        np.array(term_hashes),
        np.array([*word_weights.values(), *stem_weights.values()]),
    )
    expected = [
        brute_force.toxicity_features(text, word_weights, stem_weights)
        for text in texts
    ]
    np.testing.assert_allclose(
        TokenizedTexts(to_ragged(texts)).features(lexicon), expected
    )


def test_stem_weight_increases_with_distinct_word_forms():
    row_indices, _, weights = TokenizedTexts(
        to_ragged(
            " ".join(f"grub{'x' * i}" for i in range(num_forms))
            for num_forms in range(1, 20)
        )
    ).terms()
    max_weights = pd.Series(weights).groupby(row_indices).max()
    assert (np.diff(max_weights) > 0).all() and max_weights[[0, 1, 15]].tolist() == [
        1,
        2,
        5,
    ]


def test_lexicon_keeps_all_highly_predictive_terms(spark):
    toxic_text = " ".join(
        map("".join, product(string.ascii_lowercase + "éüñø", repeat=3))
    )
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{toxic_text * (doc_id < 8)} {'z' * doc_id}")
            for doc_id in range(40)
        ],
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "int(id < 8) AS toxic")
    assert (
        len(fit_toxicity(docs_df, labels_df, ToxicitySettings(trees=1)).lexicon.terms)
        >= 26_999
    )


@pytest.mark.parametrize(
    "text", ["“idiot”", "¡IDIOT!", "idiot😡", "\u00a0ｉｄｉｏｔ…", "«𝐢𝐝𝐢𝐨𝐭»"]
)
def test_detects_insults_with_unicode_symbols_and_letter_variants(text):
    assert extract_features(text)[0]["insult_density"] == 1


def test_counts_uppercase_and_folds_case_across_scripts():
    lowercase_text = "écœurant дурак ηλίθιος"
    words = TokenizedTexts(
        to_ragged([lowercase_text, lowercase_text.upper(), "𠀀 𠀁 𠀂"])
    ).words
    assert words[0].tolist() == words[1].tolist() and len(set(words[2])) == 3
    lowercase_features, uppercase_features = extract_features(
        lowercase_text, lowercase_text.upper()
    )
    assert (
        "capitals_share" not in lowercase_features
        and uppercase_features["capitals_share"]
        == uppercase_features["shouted_share"]
        == 1
    )
    assert extract_features("TÚ")[0]["second_person_density"] == 1


def test_filter_drops_unseen_forms_of_learned_slur_and_keeps_edge_cases(spark):
    rng = random.Random(9)

    def make_text(is_toxic):
        return " ".join(
            f"{prose(rng, 12)} {'grubnix' * is_toxic}{prose(rng, 1)}" for _ in range(4)
        )

    documents = [(doc_id, make_text(doc_id % 6 == 0)) for doc_id in range(500)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in (*range(400), 3, 3)] + [
        (None, 1),
        (401, None),
        (10_000, 0),
        (10_020, 0),
    ]
    docs_df = create_documents_df(spark, documents + edge_case_documents())
    model = fit_toxicity(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        ToxicitySettings(trees=8),
    )
    scored_df = model.score(docs_df)
    clean_df = model.keep_clean(docs_df)
    assert_preserves_columns(scored_df, docs_df, "score")
    assert_preserves_columns(clean_df, docs_df)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(
        [doc for doc in documents if doc[0] % 6] + edge_case_documents()
    )
    assert (
        np.diff(model.calibration.predictions.toArray()).min() >= 0
        and model.score(create_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (9, 0)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert to_multiset(model.score(docs_df), "score") == {(score,): 2}


def test_save_and_load_preserves_scores(spark, tiny_dir, tmp_path):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    store = VersionedTableStore(spark, str(tmp_path))
    for model in (ToxicityModel(prior=1.0), toxicity_model(spark, tiny_dir)):
        model.save(store)
        assert to_multiset(ToxicityModel.load(store).score(docs_df)) == to_multiset(
            model.score(docs_df)
        )
    assert model.trees is not None


def test_holdout_scores_are_accurate_and_calibrated(spark, large_dir):
    scores_pdf = frame(toxicity_scores(spark, large_dir), "doc_id")
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.predicted.tolist() == (scores_pdf.score >= 0.5).tolist()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert (
        auc(holdout_pdf.score, holdout_pdf.toxic) > 0.97
        and abs(holdout_pdf.score.mean() - holdout_pdf.toxic.mean()) < 0.02
    )
    assert (
        holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.9
        and holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.01
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    shutil.copyfile(f"{tiny_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels_pdf = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    labels_pdf["toxic"] ^= labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    jobs = [
        lambda path=path: frame(toxicity_scores(spark, path), "doc_id")
        for path in (tiny_dir, str(tmp_path))
    ]
    pd.testing.assert_frame_equal(*run_concurrently(spark, jobs))
