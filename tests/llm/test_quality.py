"""Tests for quality scoring. All low-quality texts are synthetic."""

import random
import shutil
import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
import zstandard

from alertrisk.llm import quality
from alertrisk.llm.quality import (
    WINDOW_BYTES,
    QualityModel,
    QualitySettings,
    fit_quality,
)
from alertrisk.llm.queries import quality_scores
from alertrisk.session import run_concurrently
from alertrisk.sources.store import VersionedTableStore
from tests.brute_force import auc
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    edge_case_documents,
    prose,
    create_documents_df,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, words):
    return " ".join(
        f"{prose(rng, 1).upper()}{rng.choice('#$%!') * 3}" for _ in range(words)
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(24)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randrange(30, 300)))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in (*range(200), 3, 3)] + [
        (None, 0),
        (201, None),
        (202, 7),
        (10_000, 0),
    ]
    return fit_quality(
        create_documents_df(spark, documents + edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, documents, model):
    docs_df = create_documents_df(spark, documents[200:])
    assert_preserves_columns(model.keep_good(docs_df), docs_df)
    assert to_multiset(model.keep_good(docs_df), "doc_id", "text") == to_multiset(
        doc for doc in documents[200:] if doc[0] % 4
    )


def test_scores_match_compression_gain_including_edge_cases(spark, documents, model):
    def get_compressed_size(data, dictionary):
        num_windows = -(-len(data) // WINDOW_BYTES)
        zstd_dict = zstandard.ZstdCompressionDict(bytes(dictionary))
        window_bounds = pairwise(
            len(data) * i // max(num_windows, 1) for i in range(num_windows + 1)
        )
        return sum(
            len(
                zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress(
                    data[start:end]
                )
            )
            for start, end in window_bounds
        )

    docs_df = create_documents_df(spark, documents[:20] + edge_case_documents())
    assert_preserves_columns(model.score(docs_df), docs_df, "gain", "score")
    rows = model.score(docs_df).collect()
    dictionary_pairs = list(zip(model.dictionaries.bad, model.dictionaries.good))
    assert (
        len(rows) == docs_df.count() and len(dictionary_pairs) == 4 and model.slope > 0
    )
    for row in rows:
        data = (row.text or "").encode()
        gain = np.mean(
            [
                get_compressed_size(data, bad_dict)
                - get_compressed_size(data, good_dict)
                for bad_dict, good_dict in dictionary_pairs
            ]
        ) / max(len(data), 1)
        assert (row.gain, row.score) == pytest.approx(
            (gain, 1 / (1 + np.exp(-model.intercept - model.slope * gain)))
        )


def test_megabyte_document_is_scored_in_full_without_length_bias(spark, model):
    rng = random.Random(25)
    texts = [
        prose(rng, 500),
        prose(rng, 130_000),
        f"{prose(rng, 20_000)} {junk(rng, 80_000)}",
    ]
    short_doc, long_doc, junk_suffix_doc = (
        model.score(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        long_doc.gain == pytest.approx(short_doc.gain, rel=0.1)
        and long_doc.score > 0.9
        and junk_suffix_doc.score < 0.1
    )


def test_save_and_load_preserves_scores(spark, documents, model, tmp_path):
    docs_df = create_documents_df(spark, documents[:30])
    store = VersionedTableStore(spark, str(tmp_path))
    model.save(store)
    assert to_multiset(QualityModel.load(store).score(docs_df)) == to_multiset(
        model.score(docs_df)
    )


def test_training_sample_size_is_bounded_per_task(spark, documents, monkeypatch):
    sample_pdfs = []
    original_map_groups = quality.map_groups
    monkeypatch.setattr(
        quality,
        "map_groups",
        lambda *args: sample_pdfs.append(args[0].toPandas())
        or original_map_groups(*args),
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    fit_quality(
        create_documents_df(spark, documents),
        labels_df,
        QualitySettings(max_training_rows=100, max_sample_bytes=9_000),
    )
    sizes = sample_pdfs[0].groupby("number")["size"]
    assert (
        len(sizes) == 8
        and (sizes.sum() - sizes.max() < 9_000).all()
        and len(sample_pdfs[0]) < 100
    )


def test_respects_max_training_rows_with_duplicate_doc_ids(
    spark, documents, monkeypatch
):
    row_counts = []
    original_calibrate = quality._calibrate
    monkeypatch.setattr(
        quality,
        "_calibrate",
        lambda *args: row_counts.append(args[0].count()) or original_calibrate(*args),
    )
    docs_df = create_documents_df(
        spark, [(int(doc_id % 4 > 0), text) for doc_id, text in documents]
    )
    model = fit_quality(
        docs_df,
        spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA),
        QualitySettings(max_training_rows=100),
    )
    assert row_counts == [100] and to_multiset(model.keep_good(docs_df), "doc_id") == {
        (1,): 225
    }


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 0)], 0), ([(1, 1), (2, 0), (9, 0)], 0.5)]
)
def test_score_is_constant_with_fewer_than_two_texts_per_class(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    assert to_multiset(
        fit_quality(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)).score(
            docs_df
        ),
        "score",
    ) == {(score,): 2}


def test_fits_with_two_short_texts_per_class(spark):
    docs_df = create_documents_df(
        spark,
        [
            (0, ""),
            (1, "a plain line of text"),
            (2, "$$$"),
            (3, "a plain line of words"),
        ],
    )
    model = fit_quality(
        docs_df,
        spark.createDataFrame(
            [(doc_id, doc_id % 2) for doc_id in range(4)], LABELS_SCHEMA
        ),
    )
    assert to_multiset(model.keep_good(docs_df), "doc_id") == {(1,): 1, (3,): 1}


def test_holdout_scores_are_accurate_and_calibrated(spark, large_dir):
    scores_pdf = frame(quality_scores(spark, large_dir), "doc_id")
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.predicted.tolist() == (scores_pdf.score >= 0.7).tolist()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert (
        auc(holdout_pdf.score, holdout_pdf.quality) > 0.98
        and abs(holdout_pdf.score.mean() - holdout_pdf.quality.mean()) < 0.02
    )
    assert (
        holdout_pdf.predicted[holdout_pdf.quality == 1].mean() > 0.97
        and holdout_pdf.predicted[holdout_pdf.quality == 0].mean() < 0.1
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    shutil.copyfile(f"{tiny_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels_pdf = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    labels_pdf["quality"] ^= labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    jobs = [
        lambda path=path: frame(quality_scores(spark, path), "doc_id")
        for path in (tiny_dir, str(tmp_path))
    ]
    pd.testing.assert_frame_equal(*run_concurrently(spark, jobs))
