"""Vectorised 64-bit hashing of integers, substrings and words over blocks of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash

from alertrisk.llm.ragged import RaggedArray

# Word separators: space and the ASCII range from tab to carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
# An odd multiplier (2^64 divided by the golden ratio), followed by the two SplitMix64 finaliser constants.
MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
# Long words use xxHash: at 1,024 symbols or more, some strings have polynomial hashes that collide
# modulo 2^64 for every multiplier.
_LONG_WORD_BYTES = 512


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a well-distributed hash for each row of the given integer columns."""
    hashes = np.uint64(MULTIPLIER)
    for column in columns:
        hashes = hashes + np.asarray(column).astype(np.uint64, copy=False)
        hashes ^= hashes >> 30
        hashes *= np.uint64(_MIX_CONSTANTS[0])
        hashes ^= hashes >> 27
        hashes *= np.uint64(_MIX_CONSTANTS[1])
        hashes ^= hashes >> 31
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to buckets ``0 .. num_buckets - 1``, preserving hash order."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).astype(np.int64)


class SubstringHashes:
    """Computes the polynomial hash of any substring of ``symbols`` in constant time using prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self._prefixes = np.cumprod(np.full(len(symbols) + 1, MULTIPLIER, np.uint64))
        self._prefixes[1:] *= symbols
        np.cumsum(self._prefixes, out=self._prefixes)
        self._unshifts = np.cumprod(
            np.full(len(symbols) + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_columns(
            (self._prefixes[ends] - self._prefixes[starts]) * self._unshifts[starts],
            ends - starts,
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the rolling hash of each ``width``-symbol window, in order. Only the high bits are well distributed."""
        return (self._prefixes[width:] - self._prefixes[:-width]) * self._unshifts[
            :-width
        ]


class HashSet:
    """An immutable set of hashes with vectorised membership tests."""

    def __init__(self, hashes: np.ndarray):
        self._index = pd.Index(pd.unique(np.asarray(hashes).astype(np.int64)))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which hashes are in the set."""
        return self._index.get_indexer(hashes.view(np.int64)) >= 0


@dataclass(frozen=True)
class WordTokenizer:
    """Splits texts into words on the ``separators`` bytes. Case-insensitive for ASCII letters."""

    separators: bytes

    def bounds(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word in the concatenated texts."""
        word_byte_table = bytes(byte not in self.separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + texts.values.tobytes().translate(word_byte_table) + b"\0", bool
        )
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        return np.flatnonzero(in_word[1:] ^ continues_word), np.flatnonzero(
            in_word[:-1] ^ continues_word
        )

    def hashes(self, texts: RaggedArray) -> RaggedArray:
        """Return the word hashes of each text, in word order."""
        starts, ends = self.bounds(texts)
        lowercased = to_ascii_lowercase(texts.values)
        hashes = SubstringHashes(lowercased)(starts, ends)
        for word_idx in np.flatnonzero(ends - starts >= _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                lowercased[starts[word_idx] : ends[word_idx]]
            )
        return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def to_ascii_lowercase(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def to_sorted_sets(hashes: RaggedArray) -> RaggedArray:
    """Deduplicate each row's values and sort them in ascending order."""
    values = hashes.values.copy()
    for start, end in zip(hashes.offsets[:-1].tolist(), hashes.offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[hashes.offsets] = True
    return RaggedArray(values, hashes.offsets).where(is_first[:-1])
