"""Scoring pipeline that bundles a classifier with its preprocessing, saved and loaded as one artifact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alertrisk.models.base import Model
from alertrisk.models.persistence import load_model, save_model
from alertrisk.operators.clipping import ClipBounds
from alertrisk.operators.feature_sets import to_vectors
from alertrisk.operators.features import FeatureSettings
from alertrisk.operators.metrics import with_prediction
from alertrisk.operators.preprocessing import Projection
from alertrisk.sources.store import VersionedTableStore


@dataclass(frozen=True)
class Scorer:
    """Selects ``features`` by name, clips, scales and projects them, then applies ``model`` if one is set.

    Input features must be built with this scorer's ``settings``, which define the baseline window.
    """

    features: Sequence[str]
    bounds: ClipBounds = ClipBounds()
    projection: Projection = Projection()
    model: Model | None = None
    settings: FeatureSettings = FeatureSettings()

    def prepare(self, vectors_df: DataFrame) -> DataFrame:
        """Preprocess raw ``features`` vectors into model input."""
        return self.projection.transform(self.bounds.transform(vectors_df))

    def transform(self, vectors_df: DataFrame) -> DataFrame:
        """Score raw ``features`` vectors, replacing that column with ``sar_prob``."""
        return self.model.transform(self.prepare(vectors_df)).select(
            *vectors_df.drop("features").columns, "sar_prob"
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``sar_prob``, ``predicted`` and ``confidence`` for a feature table. Raises on a missing feature."""
        return with_prediction(self.transform(to_vectors(features_df, self.features)))

    def save(self, store: VersionedTableStore, name: str = "model") -> None:
        """Publish all stages atomically."""
        save_model(store, name, self)

    @classmethod
    def load(cls, store: VersionedTableStore, name: str = "model") -> Scorer:
        """Load a scorer written by ``save``."""
        return load_model(store, name)
