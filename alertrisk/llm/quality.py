"""Score text quality by comparing compressed sizes under dictionaries trained on good text and on bad text.

Labelled texts are split into folds, and tasks train a good and a bad Zstandard dictionary on each fold. A text's
gain is the number of bytes that a good dictionary saves over a bad one, averaged across folds and divided by the
text's length. Platt scaling (Platt 1999) converts gains to probabilities. It is fitted on out-of-fold gains, so
labelled texts are treated the same way as unseen ones.

A dictionary helps only until the compressor has enough history from the text itself. Each text is therefore
compressed in full as a series of short windows, which makes the gain independent of length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns, map_groups
from alertrisk.functions.expressions import with_sql_columns
from alertrisk.llm.blocks import make_block_udf
from alertrisk.llm.documents import unpacked, whole_text
from alertrisk.llm.examples import sample_labelled_texts
from alertrisk.llm.ragged import RaggedArray, ranges
from alertrisk.llm.shuffles import checkpoint_and_cleanup
from alertrisk.models.persistence import load_model, save_model
from alertrisk.sources.store import VersionedTableStore

THRESHOLD = 0.7
MODEL_TABLE = "quality_model"
WINDOW_BYTES = 1024

# Zstandard trainer parameters: the dictionary segment size (k) and the d-mer size (d) used to score segments.
_PASSAGE_BYTES, _MATCH_BYTES = 200, 6
# Regularization that keeps the slope finite when the gains separate the classes perfectly.
_SLOPE_PENALTY = 0.01
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. At most ``max_training_rows`` labelled ids, and as many texts, are sampled by a seeded hash.

    All sampled texts are used for calibration. Each fold has two dictionaries, each trained on whole texts taken
    in hash order until ``max_sample_bytes`` is reached. This bounds the memory used by the training tasks.
    """

    max_training_rows: int = 20_000
    max_sample_bytes: int = 16 << 20
    folds: int = 4
    dictionary_bytes: int = 32 << 10
    level: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError("calibration needs at least two folds")


@dataclass(frozen=True)
class CompressionDictionaries:
    """The serialized ``bad`` and ``good`` dictionaries of each fold, for one compression ``level``."""

    bad: Sequence[np.ndarray]
    good: Sequence[np.ndarray]
    level: int

    def gains(self, column: pa.Array) -> np.ndarray:
        """Return, per text and fold, the bytes that the good dictionary saves over the bad one, divided by text length."""
        texts = RaggedArray.from_texts(column)
        rows, windows = split_into_windows(texts)

        def compute_compressed_sizes(dictionary: np.ndarray) -> np.ndarray:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary.tobytes())
            compress = zstandard.ZstdCompressor(
                self.level, zstd_dict, write_dict_id=False
            ).compress
            return np.bincount(
                rows, [len(compress(window)) for window in windows], len(texts)
            )

        bytes_saved = np.column_stack(
            [
                compute_compressed_sizes(bad) - compute_compressed_sizes(good)
                for bad, good in zip(self.bad, self.good)
            ]
        )
        return bytes_saved / np.maximum(texts.lengths, 1)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier. If either class had fewer than two texts, it has no dictionaries and always scores ``prior``."""

    prior: float
    dictionaries: CompressionDictionaries | None = None
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``gain`` and ``score``, the probability that the text is good, to every row.

        Both depend only on the text, which is never truncated, so duplicate rows get the same score. A null
        text is treated as empty and has a gain of 0. Existing columns with these two names are overwritten,
        others are preserved, and empty input gives empty output.
        """
        return unpacked(
            self._scored(docs), {name: F.col(name) for name in ("gain", "score")}
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return self._scored(docs).where(F.col("score") >= threshold).select("row.*")

    def save(self, store: VersionedTableStore) -> None:
        """Save the dictionaries and calibration together, so that later corpora can be scored without labels."""
        save_model(store, MODEL_TABLE, self)

    @staticmethod
    def load(store: VersionedTableStore) -> QualityModel:
        """Load the most recently saved model."""
        return load_model(store, MODEL_TABLE)

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        dictionaries = self.dictionaries
        if dictionaries is None:
            return docs.select(
                row, F.lit(0.0).alias("gain"), F.lit(self.prior).alias("score")
            )
        gain_udf = make_block_udf(
            lambda texts: pa.array(dictionaries.gains(texts).mean(axis=1)), "double"
        )
        rows = docs.select(row, gain_udf(whole_text()).alias("gain"))
        return rows.withColumn(
            "score", 1 / (1 + F.exp(-self.intercept - self.slope * F.col("gain")))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a quality model on the documents that ``labels(doc_id, quality)`` marks as 1 (good) or 0 (bad).

    Other labels and null ids are ignored. Each distinct text counts once, and is good if at least half of its
    labels are 1. With no labelled texts, every document scores 1.
    """
    examples = sample_labelled_texts(
        docs, labels, "quality", settings.max_training_rows, settings.seed
    )
    examples = checkpoint_and_cleanup(
        with_sql_columns(examples, ticket=f"xxhash64({settings.seed}, text)")
    )
    # One id may have any number of texts, so limiting ids alone does not bound the broadcast size.
    sample = examples.selectExpr("quality", "ticket", "octet_length(text) AS size")
    sample = checkpoint_and_cleanup(
        sample.orderBy("ticket").limit(settings.max_training_rows)
    )
    num_bad, num_good = sample.selectExpr(
        "count_if(quality = 0)", "count_if(quality = 1)"
    ).first()
    prior = num_good / (num_bad + num_good) if num_bad else 1.0
    num_folds = min(settings.folds, num_bad, num_good)
    if num_folds < 2:
        return QualityModel(prior)
    examples = examples.join(
        F.broadcast(
            _assign_stratified_folds(sample, num_folds, settings.max_sample_bytes)
        ),
        ["quality", "ticket"],
    )
    dictionaries = _build_dictionaries(examples.where("sampled"), num_folds, settings)
    return QualityModel(
        prior, dictionaries, *_calibrate(examples, dictionaries, num_bad + num_good)
    )


def split_into_windows(texts: RaggedArray) -> tuple[np.ndarray, list[bytes]]:
    """Split each text evenly into the fewest windows of at most ``WINDOW_BYTES``; return their row indices and bytes."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    window_indices = ranges(np.zeros_like(window_counts), window_counts)
    starts, ends = (
        texts.offsets[rows]
        + texts.lengths[rows] * (window_indices + step) // window_counts[rows]
        for step in (0, 1)
    )
    data = texts.values.tobytes()
    return rows, [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _assign_stratified_folds(
    sample: DataFrame, num_folds: int, max_sample_bytes: int
) -> DataFrame:
    """Assign ``fold`` round-robin within each class, and flag the texts used for dictionary training as ``sampled``."""
    sample = with_sql_columns(
        sample,
        fold=f"row_number() OVER (PARTITION BY quality ORDER BY ticket) % {num_folds}",
    )
    preceding_bytes_expr = (
        "sum(size) OVER (PARTITION BY quality, fold ORDER BY ticket) - size"
    )
    return with_sql_columns(
        sample, sampled=f"{preceding_bytes_expr} < {max_sample_bytes}"
    )


def _build_dictionaries(
    examples: DataFrame, num_folds: int, settings: QualitySettings
) -> CompressionDictionaries:
    def build_dictionary(sample: pa.Table) -> Columns:
        _, windows = split_into_windows(
            RaggedArray.from_texts(sample.sort_by("ticket")["text"])
        )
        try:
            content = zstandard.train_dictionary(
                settings.dictionary_bytes,
                windows,
                k=_PASSAGE_BYTES,
                d=_MATCH_BYTES,
                level=settings.level,
            ).as_bytes()
        except zstandard.ZstdError:
            # The trainer rejects samples with too few windows; fall back to a raw-content dictionary.
            content = b"".join(windows)[-settings.dictionary_bytes :]
        return {"number": sample["number"][:1], "content": [content]}

    samples = with_sql_columns(
        examples, number=f"quality * {num_folds} + fold"
    ).repartitionById(2 * num_folds, "number")
    dictionary_rows = sorted(
        map_groups(
            samples, "number", build_dictionary, "number int, content binary"
        ).collect()
    )
    contents = [np.frombuffer(content, np.uint8) for _, content in dictionary_rows]
    return CompressionDictionaries(
        contents[:num_folds], contents[num_folds:], settings.level
    )


def _calibrate(
    examples: DataFrame, dictionaries: CompressionDictionaries, count: int
) -> tuple[float, float]:
    """Fit a logistic regression of quality on out-of-fold gain, and return its slope and intercept."""

    def compute_out_of_fold_gain(texts: pa.Array, folds: pa.Array) -> pa.Array:
        gains = dictionaries.gains(texts)
        return pa.array(
            gains.mean(
                axis=1, where=np.arange(gains.shape[1]) != folds.to_numpy()[:, None]
            )
        )

    gain = make_block_udf(compute_out_of_fold_gain, "double")(
        F.col("text"), F.col("fold")
    )
    training_data = examples.select(
        array_to_vector(F.array(gain)).alias("features"), "quality", "ticket"
    )
    training_data = checkpoint_and_cleanup(
        training_data.repartition(
            -(-count // _ROWS_PER_TASK), "ticket"
        ).sortWithinPartitions("ticket")
    )
    model = LogisticRegression(labelCol="quality", regParam=_SLOPE_PENALTY / count).fit(
        training_data
    )
    return float(model.coefficients[0]), float(model.intercept)
