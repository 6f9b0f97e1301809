"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from alertrisk.llm.ragged import RaggedArray

Document = tuple[int | None, str | None]

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "tag",
    "row",
    "key",
    "keys",
    "owner",
    "node",
    "root",
    "lines",
    "features",
    "raw",
    "start",
    "a.b",
)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    """Generate text from random synthetic words, some with non-ASCII characters."""
    syllables = "ka lo mi ne ru sa té vo zü chi pa dor".split()

    def make_word(word_id: int) -> str:
        return "".join(
            syllables[word_id // 12**power % 12]
            for power in range(4)
            if power == 0 or word_id >= 12**power
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def edge_case_documents(first_id: int = 10_000) -> list[Document]:
    """Return edge cases: null, empty, blank and very long texts, duplicate rows, and null, duplicate and negative ids."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 60)
    null_id_text = prose(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n",
        None,
        "x",
        "😀 漢字 \x00 \u2003é",
        prose(rng, 40_000),
        "a" * 30_000,
        "na " * 9_000,
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 3,
        (first_id + 21, prose(rng, 50)),
        (first_id + 21, prose(rng, 50)),
        (None, null_id_text),
        (first_id + 22, null_id_text),
        (None, prose(rng, 45)),
        (None, None),
        (-5, prose(rng, 30)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame with partly null metadata columns and all ``CONFLICTING_COLUMN_NAMES``."""
    ids = [doc[0] for doc in documents]
    texts = [doc[1] for doc in documents]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array([name] * len(ids), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(num_partitions)
        .checkpoint()
    )


def assert_preserves_columns(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    assert result_df.dtypes[
        : len(input_df.columns)
    ] == input_df.dtypes and result_df.columns[len(input_df.columns) :] == list(
        added_columns
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, converting list values to tuples."""
    rows = (
        rows.select(*columns or "*").collect() if isinstance(rows, DataFrame) else rows
    )
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def to_ragged(texts: Iterable[str | bytes]) -> RaggedArray:
    return RaggedArray.from_texts(pa.array(list(texts), pa.binary()))


def load_documents(data_dir: str) -> list[Document]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()
