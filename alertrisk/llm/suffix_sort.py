"""Build sparse suffix arrays with mergesort, using prefix hashes to compare suffixes in logarithmic time."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pandas as pd

from alertrisk.llm.ragged import RaggedArray, lengths_to_offsets, ranges, find_runs

MODULUS = 2**31 - 1


class SuffixArray(NamedTuple):
    """Suffix order within each group, and the longest common prefix (LCP) array (-1 for a group's first suffix)."""

    order: np.ndarray
    shared: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within each run of equal ``groups``.

    The result is verified byte by byte. If a hash collision made it incorrect, the sort is retried with
    a different base, so the result is always exact.
    """
    group_starts, group_sizes = find_runs(groups)
    non_first_indices = np.setdiff1d(
        np.arange(len(starts)), group_starts, assume_unique=True
    )
    for attempt in itertools.count():
        base = int(np.random.default_rng(attempt).integers(2, modulus - 1))
        suffixes = _HashedSuffixes(data, starts, ends, base, modulus)
        order = _merge_sort(
            suffixes,
            np.repeat(group_starts, group_sizes),
            np.repeat(group_starts + group_sizes, group_sizes),
        )
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(previous, current)
        if np.bincount(order).max(initial=1) == 1 and suffixes.verify(
            previous, current, lcp[non_first_indices]
        ):
            return SuffixArray(order, lcp)


class _HashedSuffixes:
    """Vectorized comparison of suffix pairs, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = modulus
        self._powers = np.ones(1, np.int64)
        while len(self._powers) <= len(data):
            next_powers = self._powers[: len(data) + 1 - len(self._powers)] * pow(
                base, len(self._powers), modulus
            )
            self._powers = np.concatenate([self._powers, next_powers % modulus])
        self._prefixes = (
            lengths_to_offsets(self._powers[:-1] * data % modulus) % modulus
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length by binary search on prefix hashes, trying the maximum length first."""
        high = np.minimum(self._lengths[a], self._lengths[b])
        low = np.zeros_like(high)
        a = self._starts[a]
        b = self._starts[b]
        active = np.arange(len(high))
        probe_lengths = high.copy()
        while len(active):
            is_equal = self._hashes_agree(a[active], b[active], probe_lengths)
            low[active[is_equal]], high[active[~is_equal]] = (
                probe_lengths[is_equal],
                probe_lengths[~is_equal] - 1,
            )
            active = active[low[active] < high[active]]
            probe_lengths = (low[active] + high[active] + 1) // 2
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a negative value where suffix ``a`` sorts first, a positive one where ``b`` does, and 0 for ties."""
        lcp = self.common_extension(a, b)
        return self._byte_at(a, lcp) - self._byte_at(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> bool:
        """Check, without hashing, that every pair matches on its first ``shared`` bytes and is ordered by the next."""
        prefixes = (
            self._data[ranges(self._starts[indices], shared)] for indices in (a, b)
        )
        return np.array_equal(*prefixes) and bool(
            (self._byte_at(a, shared) <= self._byte_at(b, shared)).all()
        )

    def _hashes_agree(
        self, a: np.ndarray, b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        hash_a = (self._prefixes[a + length] - self._prefixes[a]) * self._powers[b]
        hash_b = (self._prefixes[b + length] - self._prefixes[b]) * self._powers[a]
        return (hash_a - hash_b) % self._modulus == 0

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_values = self._data.take(
            self._starts[suffixes] + offsets, mode="clip"
        ).astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte_values, -1)


def _merge_sort(
    suffixes: _HashedSuffixes, group_starts: np.ndarray, group_ends: np.ndarray
) -> np.ndarray:
    """Sort all groups at once with bottom-up mergesort, ranking each item in its sibling run by binary search."""
    order, width = np.arange(len(group_starts)), 1
    while len(positions := np.flatnonzero(group_ends - group_starts > width)):
        start = group_starts[positions]
        end = group_ends[positions]
        run_index, run_offset = np.divmod(positions - start, width)
        sibling_start = np.minimum(start + (run_index ^ 1) * width, end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, end)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            sign = suffixes.compare(order[mid], order[positions[active]])
            sorts_before = (sign < 0) | ((sign == 0) & (mid < positions[active]))
            low[active[sorts_before]], high[active[~sorts_before]] = (
                mid[sorts_before] + 1,
                mid[~sorts_before],
            )
        order[start + (run_index & ~1) * width + run_offset + low - sibling_start] = (
            order[positions]
        )
        width *= 2
    return order


def mark_duplicate_windows(
    fragments: RaggedArray, anchor_offsets: np.ndarray, groups: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask marking the start of each ``length``-byte window also found in another fragment of the group.

    Fragments are aligned at their anchors, ``anchor_offsets`` bytes from their starts. Two windows that start
    ``d`` bytes before their anchors are equal if the reversed prefixes share ``d`` bytes and the suffixes share
    the remaining ``length - d``. In a suffix array, entries that share such a prefix form a contiguous run.
    """
    data = fragments.values
    starts = fragments.offsets[:-1]
    ends = fragments.offsets[1:]
    anchors = starts + anchor_offsets
    forward = sort_suffixes(data, anchors, ends, groups)
    backward = sort_suffixes(
        data[::-1].copy(), len(data) - anchors, len(data) - starts, groups
    )
    forward_ranks = np.argsort(forward.order)
    backward_ranks = np.argsort(backward.order)
    min_offsets = length - (ends - anchors)
    mask = np.zeros(len(data), bool)
    for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (min_offsets <= offset) & (offset <= anchor_offsets)
        )
        prefix_ids = np.cumsum(backward.shared < offset)[backward_ranks[candidates]]
        suffix_ids = np.cumsum(forward.shared < length - offset)[
            forward_ranks[candidates]
        ]
        is_duplicate = pd.Index(prefix_ids << 32 | suffix_ids).duplicated(keep=False)
        mask[anchors[candidates[is_duplicate]] - offset] = True
    return mask
