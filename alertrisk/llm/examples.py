"""Sample a size-limited training set of labelled texts for a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate
from alertrisk.llm.documents import whole_text


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_rows`` rows of ``labels``, sampled by a seeded hash.

    Rows with a null id or a label other than 0 or 1 are ignored. Texts are deduplicated and labelled by
    majority vote, with ties resolved to 1.
    """
    labels = labels.selectExpr("doc_id", f"int({label_col}) AS {label_col}").where(
        f"doc_id IS NOT NULL AND {label_col} IN (0, 1)"
    )
    sampled_labels = labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), label_col).limit(
        max_rows
    )
    labelled_texts = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return aggregate(
        labelled_texts, ["text"], **{label_col: f"int(avg({label_col}) >= 0.5)"}
    )
