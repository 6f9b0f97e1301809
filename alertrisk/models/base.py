"""Shared interfaces and helpers for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    to_schema_ddl,
    map_batches,
    to_matrix,
)
from alertrisk.functions.expressions import with_sql_columns, double_literal


class Model(Protocol):
    """A fitted classifier."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``sar_prob`` to a DataFrame with a ``features`` column."""


Learner = Callable[[DataFrame], Model]


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model for single-class training data. ``extra`` maps other output columns to SQL expressions."""

    probability: float | None
    extra: Mapping[str, str] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df, **self.extra, sar_prob=double_literal(self.probability)
        )


class ClassCounts(NamedTuple):
    """Counts of negative (false alarm) and positive (reported) rows in a training set."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(
            *df.selectExpr("count_if(sar_flag = 0)", "count_if(sar_flag = 1)").first()
        )

    def constant_model(self, **extra_columns: str) -> ConstantModel | None:
        """Return a constant model if either class is missing, otherwise ``None``."""
        return (
            None
            if all(self)
            else ConstantModel(float(self.positives > 0), extra_columns)
        )


def sigmoid_expr(log_odds: str) -> str:
    """Return a SQL expression that converts log odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def with_score(
    df: DataFrame, output_col: str, score_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a column by applying ``score_fn`` to the ``features`` matrix, for models that need matrix products."""

    def score_batch(batch: pa.Table) -> Iterator[Columns]:
        yield get_arrow_columns(batch) | {
            output_col: score_fn(to_matrix(batch["features"]))
        }

    return map_batches(df, score_batch, f"{to_schema_ddl(df)}, {output_col} double")
