"""Word shingles and parity sketches that bound the Jaccard similarity of shingle sets.

Each shingle flips the bit selected by its hash. Shared shingles cancel out in the XOR of two sketches, so
their Hamming distance is at most the size of the sets' symmetric difference. Sketches come in two forms:

- The wide sketch has 2^64 bits, partitioned into blocks. A block's signature is the XOR of its set positions.
  Sets that differ in ``d`` shingles differ in at most ``d`` blocks, so by the pigeonhole principle a set shares
  at least one of any ``d + 1`` of its blocks with each similar set.
- The folded sketch has a few bits per shingle, and prunes nearly all other pairs with a population count.

Each pair is searched for in the size band of its smaller set. Band ``b`` covers sizes in ``(2^(b-1), 2^b]``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from alertrisk.llm.blocks import iter_block_bounds
from alertrisk.llm.hashing import (
    MULTIPLIER,
    WHITESPACE,
    WordTokenizer,
    hash_columns,
    hash_to_bucket,
    to_sorted_sets,
)
from alertrisk.llm.ragged import RaggedArray, lengths_to_offsets, ranges, run_start_mask

_FOLDED_BITS_PER_SHINGLE = 8
# Blocks per allowed difference, plus a fixed margin, so that a set nearly always has more non-empty blocks than may differ.
_BLOCKS_PER_DIFFERENCE, _SPARE_BLOCKS = 1.5, 32


class Blocks(NamedTuple):
    """Block keys for each (set, band) pair, and the maximum number of them that a similar set may be missing."""

    rows: np.ndarray
    bands: np.ndarray
    keys: RaggedArray
    max_missing: np.ndarray


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text. If it has too few words for a full shingle, they form a single one."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def holds(self, a: set, b: set) -> bool:
        """Return whether two exact shingle sets meet the similarity threshold."""
        intersection_size = len(a & b)
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )

    def allows(self, differences: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether pairs of sets can meet the threshold, given their symmetric difference and combined size."""
        return (100 + self.percent) * differences <= (100 - self.percent) * total_sizes

    def hashed_sets(self, texts: pa.ChunkedArray) -> RaggedArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        chunks = [
            self._hashed_sets(RaggedArray.from_texts(texts.slice(*bounds)))
            for bounds in iter_block_bounds(texts)
        ]
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        return RaggedArray(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_offsets(lengths),
        )

    def _hashed_sets(self, texts: RaggedArray) -> RaggedArray:
        word_hashes = WordTokenizer(WHITESPACE).hashes(texts)
        remaining_words = np.repeat(
            word_hashes.offsets[1:], word_hashes.lengths
        ) - np.arange(len(word_hashes.values))
        shingle_hashes = word_hashes.values.copy()
        for shift in range(1, self.words):
            shingle_hashes *= np.uint64(MULTIPLIER)
            shingle_hashes[:-shift] += np.where(
                remaining_words[:-shift] > shift, word_hashes.values[shift:], 0
            )
        is_complete = remaining_words >= np.repeat(
            np.minimum(word_hashes.lengths, self.words), word_hashes.lengths
        )
        return to_sorted_sets(
            RaggedArray(hash_columns(shingle_hashes), word_hashes.offsets).where(
                is_complete
            )
        )

    def blocks(self, shingle_sets: RaggedArray) -> Blocks:
        """Return the non-empty blocks of each set's wide sketch, for its own band and those of smaller possible matches."""
        non_empty_rows = np.flatnonzero(shingle_sets.lengths)
        max_bands = _get_size_band(shingle_sets.lengths[non_empty_rows])
        min_bands = _get_size_band(
            -(-shingle_sets.lengths[non_empty_rows] * self.percent // 100)
        )
        rows = np.repeat(non_empty_rows, max_bands - min_bands + 1)
        bands = ranges(min_bands, max_bands - min_bands + 1)
        shingle_sets = shingle_sets.take(rows)
        block_counts = (
            _BLOCKS_PER_DIFFERENCE * self._max_difference(1 << bands)
        ).astype(np.int64) + _SPARE_BLOCKS
        is_block_start = run_start_mask(
            hash_to_bucket(
                shingle_sets.values, np.repeat(block_counts, shingle_sets.lengths)
            )
        )
        is_block_start[shingle_sets.offsets[:-1]] = True
        block_starts = np.flatnonzero(is_block_start)
        offsets = np.searchsorted(block_starts, shingle_sets.offsets)
        keys = hash_columns(
            np.bitwise_xor.reduceat(shingle_sets.values, block_starts)
            ^ np.repeat(hash_columns(bands), np.diff(offsets))
        )

        # Similar sets can match on empty blocks alone only if both are sparse, so sparse sets share one extra key per band.
        max_missing = self._max_difference(np.minimum(shingle_sets.lengths, 1 << bands))
        is_sparse = np.diff(offsets) <= max_missing
        keys = np.insert(keys, offsets[1:][is_sparse], hash_columns(bands[is_sparse]))
        return Blocks(
            rows,
            bands,
            RaggedArray(keys, offsets + lengths_to_offsets(is_sparse)),
            max_missing,
        )

    def _max_difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return smaller_sizes * (100 - self.percent) // self.percent


def compute_folded_sketches(shingle_sets: RaggedArray, band: int) -> np.ndarray:
    """Return each set's folded sketch as a row of 64-bit words, with the width determined by the band."""
    width = max(1, (_FOLDED_BITS_PER_SHINGLE << band) // 64)
    sketches = np.zeros(len(shingle_sets) * width, np.uint64)
    word_indices = shingle_sets.rows() * width + (
        shingle_sets.values >> 6 & width - 1
    ).astype(np.int64)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (shingle_sets.values & 63)
    )
    return sketches.reshape(-1, width)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)
