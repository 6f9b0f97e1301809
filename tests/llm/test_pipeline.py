import random

import pandas as pd
import pytest

import corpus_pipeline
from alertrisk.sources.store import VersionedTableStore
from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_documents,
    prose,
    create_documents_df,
    replace_random_words,
)


def test_stages_handle_dirty_documents_and_preserve_clean_ones(
    spark, data_dir, tmp_path
):
    rng = random.Random(17)
    clean_docs = [
        (doc_id, f"{prose(rng, 150)}\n{prose(rng, 9)}") for doc_id in range(20)
    ]
    # The insults and the password are synthetic test data.
    dirty_docs = [
        (100, " idiot ".join(prose(rng, 15) for _ in range(5)) + " you pathetic loser"),
        (101, f"{clean_docs[0][1].splitlines()[1]}!\nbut this line is all its own"),
        (102, replace_random_words(rng, clean_docs[1][1].splitlines()[0], 2)),
        (103, "log in with password = notarealone please"),
    ]
    docs_df, texts_by_stage = (
        create_documents_df(spark, clean_docs + dirty_docs + edge_case_documents()),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            texts_by_stage[name] = dict(docs_df.select("doc_id", "text").collect())
            assert dict(clean_docs).items() <= texts_by_stage[name].items()
    assert (
        100 not in texts_by_stage["toxicity"]
        and texts_by_stage["line_dedup"][101] == "but this line is all its own"
    )
    assert (
        102 in texts_by_stage["line_dedup"]
        and 102 not in texts_by_stage["jaccard_join"]
    )
    assert (
        texts_by_stage["secret_scan"][103] == "log in with password = [SECRET] please"
    )
    assert {row.doc_id for row in docs_df.collect()} == texts_by_stage[
        "secret_scan"
    ].keys()


def test_multiline_near_duplicate_is_dropped_or_keeps_only_edited_lines(spark):
    rng = random.Random(18)
    lines = [prose(rng, 100) for _ in range(6)]
    all_edited = [f"{line} with a first remark" for line in lines]
    two_edited = [f"{line} and a second one" for line in lines[:2]]
    docs_df = create_documents_df(
        spark,
        list(enumerate(map("\n".join, [lines, all_edited, two_edited + lines[2:]]))),
    )
    for name in ("line_dedup", "jaccard_join"):
        docs_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "").checkpoint()
    assert dict(docs_df.select("doc_id", "text").collect()) == {
        0: "\n".join(lines),
        2: "\n".join(two_edited),
    }


def test_run_writes_every_stage_and_returns_final_output(spark, tiny_dir, tmp_path):
    packed_pdf = corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).toPandas()
    cleaned_pdf = (
        VersionedTableStore(spark, str(tmp_path)).read("secret_scan").toPandas()
    )
    assert (
        0.7
        < len(cleaned_pdf) / len(pd.read_parquet(f"{tiny_dir}/documents.parquet"))
        < 1
    )
    assert not any(
        map(brute_force.base_secrets, cleaned_pdf.text)
    ) and cleaned_pdf.n_chars.equals(cleaned_pdf.text.str.len())
    assert all(
        row[0] == row[2]
        for row in brute_force.find_similar_groups(
            list(zip(cleaned_pdf.doc_id, cleaned_pdf.text))
        )
    )
    assert set(packed_pdf.doc_id) == set(cleaned_pdf.doc_id)


def test_restart_skips_completed_stages_unless_corpus_changed(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def passthrough(spark, docs_df, data_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise InterruptedError
            return docs_df

        return name, passthrough

    def run_pipeline():
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "results")
        ).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    for table in ("documents", "labels"):
        spark.range(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == 3 and started_stages == ["first", "second", "second"]
    spark.range(2).write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    assert run_pipeline() == 5 and started_stages[3:] == ["first", "second"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
