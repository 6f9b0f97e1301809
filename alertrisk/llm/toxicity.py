"""Score texts for toxicity using gradient-boosted trees over dense features, with isotonic calibration.

In addition to fixed word lists, the features use a lexicon learnt from the labels: words and stems that occur
almost exclusively in toxic texts. This covers other languages and community-specific slurs. Training features
use out-of-fold lexicons to avoid target leakage, so training rows are featurized like unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, to_lists
from alertrisk.functions.expressions import aggregate, with_sql_columns
from alertrisk.llm.blocks import make_block_udf, iter_blocks, map_blocks
from alertrisk.llm.documents import unpacked, whole_text
from alertrisk.llm.examples import sample_labelled_texts
from alertrisk.llm.ragged import RaggedArray
from alertrisk.llm.shuffles import checkpoint_and_cleanup
from alertrisk.llm.toxicity_features import (
    FEATURES,
    STRENGTH_THRESHOLDS,
    ToxicityLexicon,
    TokenizedTexts,
)
from alertrisk.models.persistence import load_model, save_model
from alertrisk.sources.store import VersionedTableStore

THRESHOLD = 0.5
MODEL_TABLE = "toxicity_model"
# The last fold is held out for calibration; the trees are trained on the others.
_FOLDS = 4
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
]
_COUNT_BLOCK_BYTES = 4 << 20
_ROWS_PER_TASK = 25_000
# Z-score for the Wilson bound on the fraction of a term's occurrences that are in toxic texts.
_Z_SCORE = 1.96


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_training_rows`` labelled ids are sampled, using a seeded hash."""

    max_training_rows: int = 50_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If trained on fewer than two classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: ToxicityLexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each text is toxic.

        The score depends only on the text, which is never truncated, so duplicate rows get the same score.
        Null text is scored as empty text. An existing ``score`` column is overwritten, other columns are
        preserved, and empty input produces empty output.
        """
        return unpacked(self._scored(docs), {"score": F.col("score")})

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return self._scored(docs).where(F.col("score") < threshold).select("row.*")

    def save(self, store: VersionedTableStore) -> None:
        """Save the lexicon, trees and calibration together, so that later corpora can be scored without labels."""
        save_model(store, MODEL_TABLE, self)

    @staticmethod
    def load(store: VersionedTableStore) -> ToxicityModel:
        """Load the most recently saved model."""
        return load_model(store, MODEL_TABLE)

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        lexicon = self.lexicon
        if self.trees is None:
            return docs.select(row, F.lit(self.prior).alias("score"))
        features_udf = make_block_udf(
            lambda texts: to_lists(_tokenize_texts(texts).features(lexicon)),
            "array<double>",
        )
        features_df = docs.select(
            row, array_to_vector(features_udf(whole_text())).alias("features")
        )
        return self.calibration.transform(_with_raw_score(self.trees, features_df))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Other labels and null ids are ignored. Texts are deduplicated, and a text counts as toxic if at least half
    of its labels are 1. If there are no labelled texts, the model scores everything 0.
    """
    examples = sample_labelled_texts(
        docs, labels, "toxic", settings.max_training_rows, settings.seed
    )
    examples = checkpoint_and_cleanup(
        with_sql_columns(
            examples, fold=f"int(pmod(xxhash64({settings.seed}, text), {_FOLDS}))"
        )
    )
    example_count, prior = examples.selectExpr(
        "count(*)", "coalesce(avg(toxic), 0D)"
    ).first()
    if prior in (0, 1):
        return ToxicityModel(prior)

    lexicon, *out_of_fold_lexicons = _fit_lexicons(examples, prior)

    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(FEATURES)))
        folds = folds.to_numpy()
        for fold in np.unique(folds):
            features[folds == fold] = _tokenize_texts(
                texts.filter(folds == fold)
            ).features(out_of_fold_lexicons[fold])
        return to_lists(features)

    features = array_to_vector(
        make_block_udf(extract_features, "array<double>")(F.col("text"), F.col("fold"))
    )
    features_df = examples.select(
        features.alias("features"), "toxic", "fold", F.xxhash64("text").alias("draw")
    )
    features_df = checkpoint_and_cleanup(
        features_df.repartition(
            -(-example_count // _ROWS_PER_TASK)
        ).sortWithinPartitions("draw")
    )
    train_df = features_df.where(f"fold < {_FOLDS - 1}")
    calibration_df = features_df.where(f"fold = {_FOLDS - 1}")
    trees = GBTClassifier(
        labelCol="toxic",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        maxBins=128,
        minInstancesPerNode=2,
        seed=settings.seed,
    ).fit(features_df if train_df.isEmpty() else train_df)
    return ToxicityModel(
        prior, lexicon, trees, _calibrate(_with_raw_score(trees, calibration_df))
    )


def _tokenize_texts(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    return TokenizedTexts(RaggedArray.from_texts(texts))


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic map from ``raw`` to the ``toxic`` rate.

    Low-weight pseudo-observations keep the map close to the identity where data is sparse.
    """
    pseudo_points = scored_df.sparkSession.range(0, 21, 1, 1).selectExpr(
        "id / 20 AS raw", "id / 20 AS toxic", "0.1D AS weight"
    )
    points = scored_df.selectExpr("raw", "double(toxic)", "1D AS weight").union(
        pseudo_points
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score"
    )
    return isotonic.fit(points)


def _fit_lexicons(examples: DataFrame, prior: float) -> list[ToxicityLexicon]:
    """Return the full lexicon, then one out-of-fold lexicon per fold. All sufficiently strong terms are kept."""
    schema = ", ".join(
        ["term bigint", *(f"{column} double" for column in _LABEL_FOLD_COLUMNS)]
    )
    counts = map_blocks(examples, _count_terms, schema, _COUNT_BLOCK_BYTES)
    counts = aggregate(
        counts, ["term"], **{column: f"sum({column})" for column in _LABEL_FOLD_COLUMNS}
    )
    fold_sets = [
        range(_FOLDS),
        *(
            [other for other in range(_FOLDS) if other != fold]
            for fold in range(_FOLDS)
        ),
    ]
    strengths_expr = (
        f"array({', '.join(_term_strength_expr(folds, prior) for folds in fold_sets)})"
    )
    terms = counts.where(f"{' + '.join(_LABEL_FOLD_COLUMNS[_FOLDS:])} > 1").selectExpr(
        "term", f"{strengths_expr} AS strengths"
    )
    strong_terms = (
        terms.where(f"array_max(strengths) >= {STRENGTH_THRESHOLDS[0]}")
        .toArrow()
        .sort_by("term")
    )
    hashes = strong_terms["term"].to_numpy()
    strength_matrix = RaggedArray.from_lists(strong_terms["strengths"]).values.reshape(
        -1, len(fold_sets)
    )
    return [ToxicityLexicon(hashes, strengths) for strengths in strength_matrix.T]


def _term_strength_expr(folds: range | list[int], prior: float) -> str:
    """Build SQL for the Wilson lower bound of a term's toxic rate, rescaled so that ``prior`` maps to 0."""
    toxic, clean = (
        f"double({' + '.join(f'{label}_{fold}' for fold in folds)})"
        for label in ("toxic", "clean")
    )
    margin = f"{_Z_SCORE} * sqrt({toxic} * {clean} / greatest({toxic} + {clean}, 1) + {_Z_SCORE**2 / 4})"
    return f"(({toxic} + {_Z_SCORE**2 / 2} - {margin}) / ({toxic} + {clean} + {_Z_SCORE**2}) - {prior!r}D) / {1 - prior!r}D"


def _count_terms(examples: pa.Table) -> Columns:
    """Count the occurrences of each term in a block by label and fold."""
    block_results = []
    for block in iter_blocks([examples]):
        rows, terms, frequencies = _tokenize_texts(block["text"]).terms()
        block_results.append(
            (
                (block["toxic"].to_numpy() * _FOLDS + block["fold"].to_numpy())[rows],
                terms,
                frequencies,
            )
        )
    label_fold_indices, terms, frequencies = map(np.concatenate, zip(*block_results))
    term_indices, distinct_terms = pd.factorize(terms.view(np.int64))
    counts = np.zeros((len(_LABEL_FOLD_COLUMNS), len(distinct_terms)))
    np.add.at(counts, (label_fold_indices, term_indices), frequencies)
    return {"term": distinct_terms, **dict(zip(_LABEL_FOLD_COLUMNS, counts))}
