"""Spark ML wrappers for preprocessing and the ranking metric, for use with ``Pipeline`` and ``CrossValidator``.

    pipeline = Pipeline(stages=[ScaleAndReduce(variance=0.9), LogisticRegression(featuresCol="components", ...)])
    CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=RankingPrecisionEvaluator()).fit(alerts)

All three classes support standard Spark ML persistence.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertrisk.operators.alerts import IS_LABELLED
from alertrisk.operators.metrics import ranking_precision
from alertrisk.operators.preprocessing import Projection, PreprocessingRecipe, Scaler
from alertrisk.session import materialize

PRECISION_METRICS = ("precision", "precision_legacy", "precision_standard")


class _VectorStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base stage that reads arrays or vectors from ``inputCol`` and writes vectors to ``outputCol``.

    ``inputCol`` defaults to ``features``.
    """

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="components")._set(**params)

    def _values(self, dataset: DataFrame) -> Column:
        column = F.col(self.getInputCol())
        return (
            vector_to_array(column)
            if _is_vector(dataset, self.getInputCol())
            else column.cast("array<double>")
        )


class ScaleAndReduceModel(_VectorStage, Model):
    """Model fitted by ``ScaleAndReduce``. Runs entirely in the JVM and supports batch and streaming DataFrames."""

    offset = Param(
        Params._dummy(), "offset", "what scaling subtracts from each feature"
    )
    divisor = Param(
        Params._dummy(), "divisor", "what scaling then divides each feature by"
    )
    centre = Param(Params._dummy(), "centre", "the mean of the scaled training rows")
    axes = Param(
        Params._dummy(), "axes", "each feature's loadings on the principal components"
    )
    varianceShares = Param(
        Params._dummy(), "varianceShares", "each component's share of the variance"
    )

    _LEARNT = ("offset", "divisor", "centre", "axes", "varianceShares")

    @classmethod
    def of(cls, projection: Projection, **params: object) -> ScaleAndReduceModel:
        """Create a stage from a fitted ``Projection``."""
        scaler = projection.scaler
        arrays = (
            scaler.offset,
            scaler.divisor,
            projection.centre,
            projection.axes,
            projection.variance_shares,
        )
        return cls(
            **{
                name: array.tolist()
                for name, array in zip(cls._LEARNT, arrays)
                if array is not None
            },
            **params,
        )

    def projection(self) -> Projection:
        """Rebuild the fitted ``Projection`` from this stage's params."""
        arrays = [
            np.array(self.getOrDefault(name), float) if self.isSet(name) else None
            for name in self._LEARNT
        ]
        return Projection(Scaler(*arrays[:2]), *arrays[2:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        reduced_df = self.projection().transform(
            dataset.withColumn(output_col, self._values(dataset)), output_col
        )
        return reduced_df.withColumn(output_col, array_to_vector(output_col))


class ScaleAndReduce(_VectorStage, Estimator):
    """Fits a ``PreprocessingRecipe`` in one pass: feature scaling followed by PCA.

    Keeps the fewest components whose explained variance ratio exceeds ``variance``. Unlike Spark's built-in
    scalers and ``PCA``, it maps constant features to 0, divides by the population standard deviation, centres the
    components and makes their signs deterministic.
    """

    scaling = Param(
        Params._dummy(),
        "scaling",
        "the steps 'minmax' and 'standard'",
        TypeConverters.toListString,
    )
    variance = Param(
        Params._dummy(),
        "variance",
        "the share of the variance to exceed, or None to only scale",
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(
            scaling=list(PreprocessingRecipe.scaling),
            variance=PreprocessingRecipe.variance,
        )

    def _fit(self, dataset: DataFrame) -> ScaleAndReduceModel:
        recipe = PreprocessingRecipe(
            tuple(self.getOrDefault(self.scaling)), self.getOrDefault(self.variance)
        )
        projection = recipe.fit(dataset.select(self._values(dataset).alias("features")))
        return ScaleAndReduceModel.of(
            projection, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


class RankingPrecisionEvaluator(
    Evaluator,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluates precision at the rank where all but one of the positives are found; see ``ranking_precision``.

    ``probabilityCol`` holds either scores or the class probabilities of a Spark classifier. Unlabelled rows are
    ignored. Undefined precision is reported as 0, so that such a model is not favoured in a hyperparameter search.
    """

    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "the unique key that breaks ties, smaller first",
        TypeConverters.toString,
    )
    metricName = Param(
        Params._dummy(),
        "metricName",
        f"one of {PRECISION_METRICS}",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(
            labelCol="sar_flag", keyCol="alert_key", metricName=PRECISION_METRICS[0]
        )._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault(self.metricName)
        score = F.col(self.getProbabilityCol())
        if metric not in PRECISION_METRICS:
            raise ValueError(f"unknown metric {metric}; use one of {PRECISION_METRICS}")
        scores_df = dataset.select(
            F.lit(0).alias("ranking"),
            F.col(self.getOrDefault(self.keyCol)).alias("alert_key"),
            F.col(self.getLabelCol()).alias("sar_flag"),
            (
                vector_to_array(score)[1]
                if _is_vector(dataset, self.getProbabilityCol())
                else score
            ).alias("sar_prob"),
        )
        metrics_row = ranking_precision(
            materialize(scores_df.where(IS_LABELLED)), ["ranking"]
        ).first()
        return metrics_row and metrics_row[metric] or 0.0


def _is_vector(dataset: DataFrame, column: str) -> bool:
    return isinstance(dataset.schema[column].dataType, VectorUDT)
