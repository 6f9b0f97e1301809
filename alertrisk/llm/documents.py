"""Shared helpers for reading, keying and updating documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite key that identifies and orders documents even when ids are null or duplicated.
KEY_COLUMNS = ["id", "tag"]
# Sentinel for null ids, chosen so that they sort last.
NULL_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return the non-null key columns ``id`` and ``tag``. Rows share a key only if ``doc_id`` and text both match."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return [non_null_id.alias("id"), F.xxhash64(non_null_id, "text").alias("tag")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and ``text`` for every row."""
    return docs.select(*key_columns(), whole_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and a ``row`` struct of the input columns, avoiding collisions with temporary columns."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def unpacked(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, with ``outputs`` overwriting columns of the same name or appended as new ones."""
    row = F.col("row")
    for name, value in outputs.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def total(docs: DataFrame, amount: Column) -> int:
    """Return the sum of ``amount`` over all rows. Jobs use this to size their shuffles."""
    return docs.agg(F.sum(amount)).first()[0] or 0


def build_text_updates(
    docs: DataFrame, text: Column, prefix: str = ""
) -> dict[str, Column]:
    """Build update expressions for ``text`` and, if present, ``n_chars``. A null ``text`` keeps the existing values."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return {
        name: F.coalesce(value, F.col(prefix + name)) for name, value in updates.items()
    }
