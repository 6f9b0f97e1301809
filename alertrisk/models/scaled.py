"""Wrap a classifier with min-max feature scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import with_sql_columns
from alertrisk.models.base import Learner, Model
from alertrisk.operators.preprocessing import Scaler, fit_scaler


@dataclass(frozen=True)
class ScaledModel:
    """Scales features before scoring and preserves the original ``features`` column in the output."""

    scaler: Scaler
    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            self.scaler.transform(with_sql_columns(df, unscaled="features"))
        )
        return with_sql_columns(scored_df, features="unscaled").drop("unscaled")


def with_min_max_scaling(learner: Learner) -> Learner:
    """Wrap ``learner`` so that each feature is first min-max scaled using its range in the training data."""

    def fit(df: DataFrame) -> ScaledModel:
        scaler = fit_scaler(df)
        return ScaledModel(scaler, learner(scaler.transform(df)))

    return fit
