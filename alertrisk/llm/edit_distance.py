"""Candidate generation, filtering and verification for bounded edit distance matching."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from alertrisk.llm.hashing import SubstringHashes, hash_columns
from alertrisk.llm.ragged import RaggedArray

# One edit removes at most two character bigrams and adds at most two.
BITS_PER_EDIT = 4
# Limited by the widest band that fits in a 64-bit integer with room for a carry.
MAX_SUPPORTED_EDITS = 30
_SCREENED_COLUMNS_PER_EDIT = 4

# A bit vector with one bit per band cell, or an array of such bit vectors.
Bits = int | np.ndarray


class Substrings(NamedTuple):
    """One substring per entry of ``rows``. These are index segments if ``indexed`` is true, otherwise probes."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: int
    surplus: int
    indexed: bool


def generate_segments_and_probes(
    strings: RaggedArray, thresholds: np.ndarray
) -> Iterator[Substrings]:
    """Yield the substrings used as join keys for similar strings (Pass-Join; Li, Deng, Wang and Feng 2011).

    ``thresholds[len_diff, row]`` is the number of ``edits`` allowed between a string and those that are ``len_diff``
    characters shorter. Each string is split into ``edits + 1`` segments, so at least one is left unedited. A longer
    string probes for segment ``i`` only at shifts that leave at most ``i`` edits before it and ``edits - i``
    after it. Each key is a hash of the substring, ``i`` and the shorter length.
    """
    hashes = SubstringHashes(strings.values)
    lengths = strings.lengths
    for len_diff, edits in combinations_with_replacement(range(len(thresholds)), 2):
        rows = np.flatnonzero((thresholds[len_diff] == edits) & (lengths >= len_diff))
        num_segments = edits + 1
        offsets = strings.offsets[rows]
        short_len = lengths[rows] - len_diff
        for i in range(num_segments):
            start = short_len * i // num_segments
            end = short_len * (i + 1) // num_segments
            edits_after = edits - i
            for shift in range(
                max(-i, len_diff - edits_after), min(i, len_diff + edits_after) + 1
            ):
                in_bounds = (start + shift >= 0) & (end + shift <= short_len + len_diff)
                substring_hashes = hashes(
                    (offsets + start + shift)[in_bounds],
                    (offsets + end + shift)[in_bounds],
                )
                keys = hash_columns(
                    substring_hashes, short_len[in_bounds] * len(thresholds) + i
                )
                spans = start[in_bounds] + shift, (end - start)[in_bounds]
                yield Substrings(
                    keys,
                    rows[in_bounds],
                    *spans,
                    edits,
                    len_diff,
                    indexed=len_diff == shift == 0,
                )


def compute_bigram_sketches(strings: RaggedArray) -> np.ndarray:
    """Return a 64-bit parity sketch of each string's bigrams. One edit flips at most ``BITS_PER_EDIT`` bits."""
    next_chars = np.roll(strings.values, -1)
    next_chars[strings.offsets[1:][strings.lengths > 0] - 1] = 0
    return strings.fold(
        np.bitwise_xor, np.uint64(1) << (hash_columns(strings.values, next_chars) >> 58)
    )


class EditDistanceFilter:
    """Vectorised prefilter that prunes most pairs of ``strings`` whose edit distance exceeds ``max_edits``.

    Bigram sketches reject very dissimilar pairs. For the rest, the banded algorithm of ``is_within_edit_distance``
    runs on all pairs at once for a few columns from the first mismatch. Skipping equal-length prefixes of both
    strings never increases their distance, so there are no false negatives, even with hash collisions.
    """

    def __init__(self, strings: RaggedArray, max_edits: int):
        self._strings = strings
        self._lengths = strings.lengths
        self._max_edits = max_edits
        self._sketches = compute_bigram_sketches(strings)
        self._hashes = SubstringHashes(strings.values)

    def passes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row pairs that may be within ``max_edits``."""
        mask = (
            np.bitwise_count(self._sketches[a] ^ self._sketches[b])
            <= BITS_PER_EDIT * self._max_edits
        )
        if mask.any():
            a, b = a[mask], b[mask]
            mask[mask] = self._band_passes(
                *np.where(self._lengths[a] >= self._lengths[b], [a, b], [b, a])
            )
        return mask

    def _band_passes(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        max_edits = self._max_edits
        chars = self._strings.values
        lengths = self._lengths[shorter]
        long_start, short_start = (
            self._strings.offsets[longer],
            self._strings.offsets[shorter],
        )
        prefix_len = self._common_prefixes(long_start, short_start, lengths)
        long_start, short_start, remaining = (
            long_start + prefix_len,
            short_start + prefix_len,
            lengths - prefix_len,
        )
        distance = np.minimum(self._lengths[longer] - lengths, max_edits + 1)
        diagonal_bit, (band_mask, vp, vn) = 1 << max_edits + distance, _init_band(
            max_edits
        )
        window = [-1] * (max_edits + 1) + [
            chars.take(long_start + row, mode="clip") for row in range(max_edits)
        ]
        for column in range(
            min(_SCREENED_COLUMNS_PER_EDIT * max_edits + 1, remaining.max())
        ):
            window = [
                *window[1:],
                chars.take(long_start + column + max_edits, mode="clip"),
            ]
            column_char = chars.take(short_start + column, mode="clip")
            match_mask = sum(
                (char == column_char) * (1 << row) for row, char in enumerate(window)
            )
            d0, vp, vn = _advance_band(match_mask, band_mask, vp, vn)
            distance += (d0 & diagonal_bit == 0) & (column < remaining)
        return distance <= max_edits

    def _common_prefixes(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        prefix_len = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limits.max()).bit_length())):
            candidate = np.minimum(prefix_len + (1 << bit), limits)
            prefix_len = np.where(
                self._hashes(a, a + candidate) == self._hashes(b, b + candidate),
                candidate,
                prefix_len,
            )
        return prefix_len


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, using Hyyrö's (2003) banded bit vectors.

    One integer holds the ``2 * max_edits + 1`` cells of a column around the diagonal. Values never decrease along
    the diagonal that ends in the final cell, so the loop exits as soon as one exceeds ``max_edits``.
    """
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(longer) - len(shorter)
    for _ in ("prefix", "suffix"):
        common_len = len(commonprefix([longer, shorter]))
        longer = longer[common_len:][::-1]
        shorter = shorter[common_len:][::-1]

    diagonal_bit, (band_mask, vp, vn) = 1 << max_edits + distance, _init_band(max_edits)
    # Maps each character to its match mask and the column where it last entered the band. Masks are shifted lazily.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if distance > max_edits:
            break
        if column + max_edits < len(longer):
            next_char = longer[column + max_edits]
            match_mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (
                match_mask >> column - last_column | 1 << 2 * max_edits,
                column,
            )
        if column >= 0:
            match_mask, last_column = char_masks.get(shorter[column], (0, column))
            d0, vp, vn = _advance_band(
                match_mask >> column - last_column, band_mask, vp, vn
            )
            distance += not d0 & diagonal_bit
    return distance <= max_edits


def _init_band(max_edits: int) -> tuple[int, int, int]:
    """Return the band mask and the initial positive and negative vertical delta vectors (VP and VN)."""
    band_mask = (1 << 2 * max_edits + 1) - 1
    return band_mask, band_mask >> max_edits << max_edits, 0


def _advance_band(
    match_mask: Bits, band_mask: int, vp: Bits, vn: Bits
) -> tuple[Bits, Bits, Bits]:
    """Advance the band one step along the diagonal; return the zero diagonal deltas (D0) and the new VP and VN."""
    d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
    hp, hn = vn | ~(d0 | vp), d0 & vp
    return d0, (hn | ~(d0 >> 1 | hp)) & band_mask, d0 >> 1 & hp
