"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output
of the previous one, and all but the last preserve their input columns, regardless of column names. Every stage
processes texts without truncation, treats null text as empty, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from alertrisk.llm.documents import read_table
from alertrisk.llm.jaccard_join import drop_near_duplicates
from alertrisk.llm.line_dedup import remove_repeated_lines
from alertrisk.llm.queries import pack_for_training, toxicity_model
from alertrisk.llm.secret_scan import redact_secrets
from alertrisk.session import build_session, make_scratch_path
from alertrisk.sources.paths import signature
from alertrisk.sources.store import VersionedTableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus labels.

    Only the text is scored, so duplicate rows get the same result and rows with a null ID are treated like any other.
    """
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents that become blank as a result.

    The first occurrence by ID is kept, with nulls last. Duplicate rows get the same result, and documents
    that were already blank are kept.
    """
    return remove_repeated_lines(docs, as_filter=True)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles).

    Texts are compared after line deduplication, so a near-duplicate that has already lost the lines it shared
    with its original may fall below the threshold and be kept. Duplicate rows are kept once, null IDs sort
    last, and texts without words never match.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks, with their IDs, packed into sequences of up to 1,024 tokens.

    Every row is packed regardless of its ID; an empty text yields only the end-of-document token.
    """
    return pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus and return the output of the last stage.

    Each stage writes a Parquet table named after it to the ``VersionedTableStore`` at ``output_dir``, which
    the next stage reads. A rerun on the same corpus resumes after the last completed stage. By default, the
    tables go to a new scratch path under the shared directory.
    """
    store = VersionedTableStore(spark, output_dir or make_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    depends_on = _get_corpus_fingerprint(spark, sf_dir) if output_dir else None
    for name, stage in STAGES:
        docs = store.stage(name, depends_on, partial(stage, spark, docs, sf_dir))
        depends_on = store.location(name)
    return docs


def _get_corpus_fingerprint(spark: SparkSession, sf_dir: str) -> tuple:
    """Return a fingerprint that changes when the documents or labels are overwritten or appended to."""
    return sf_dir, [
        signature(spark, f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus_dir, arguments.output_dir)
