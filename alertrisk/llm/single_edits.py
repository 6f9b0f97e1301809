"""Find words at edit distance 1 using tiled all-pairs comparison within blocks.

Two distinct words differ by one inserted, deleted or substituted code point if and only if the lengths of their
common prefix and common suffix sum to at least the longer word's length minus one. Both lengths are computed column
by column on padded code point matrices, one left-aligned and one right-aligned, in batches of thousands of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from alertrisk.llm.ragged import RaggedArray, ranges, find_runs

# Maximum number of words per side of a tile.
TILE_WORDS = 64
# Maximum number of pairs, or code points, in one batch of tiles.
_CELLS_PER_STEP = 1 << 19
# Batches with fewer pairs than this compare several positions at once, to avoid one iteration per character of long words.
_MIN_CELLS_PER_STEP = 1 << 11
_PADDING = -1


class Blocks(NamedTuple):
    """Ranges of ``counts`` words starting at index ``firsts``, each word ``widths`` or ``widths - 1`` code points long.

    A block covers the pairs whose longer word has the block's width and whose first mismatch is at a position
    in the block's range ``[starts, ends)``.
    """

    firsts: np.ndarray
    counts: np.ndarray
    widths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_single_edit_neighbours(
    words: RaggedArray, blocks: Blocks
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of single-edit neighbours in its block and the first one's index (``len(words)`` if none)."""
    counts = np.zeros(len(words), np.int64)
    first_neighbours = np.full(len(words), len(words))
    lengths = words.lengths
    for block_idx, left_idx, right_idx in _iter_tiles(blocks):
        width, block_end = (
            int(blocks.widths[block_idx[0]]),
            blocks.firsts[block_idx] + blocks.counts[block_idx],
        )
        # Treat indices past the end of the block as zero-length words.
        sides = [
            (
                indices,
                np.where(indices < block_end, lengths.take(indices, mode="clip"), 0),
            )
            for indices in (left_idx, right_idx)
        ]
        prefix_len, suffix_len = (
            _common_prefix_lengths(
                *(_padded(words, *side, width, reverse) for side in sides)
            )
            for reverse in (False, True)
        )
        left_len = sides[0][1][:, None]
        right_len = sides[1][1][None]
        is_neighbour = (
            (prefix_len + suffix_len >= width - 1)
            & (prefix_len >= blocks.starts[block_idx])
            & (prefix_len < blocks.ends[block_idx])
        )
        is_neighbour &= ((left_len == width) & (right_len > 0)) | (
            (right_len == width) & (left_len > 0)
        )
        has_neighbour = is_neighbour.any(axis=1)
        np.add.at(
            counts, left_idx[has_neighbour], is_neighbour.sum(axis=1)[has_neighbour]
        )
        np.minimum.at(
            first_neighbours,
            left_idx[has_neighbour],
            (right_idx[0] + is_neighbour.argmax(axis=1))[has_neighbour],
        )
    return counts, first_neighbours


def _iter_tiles(blocks: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of tiles of equal size and word width: block indices, then left and right word indices (one column per tile)."""
    tile_sizes = np.minimum(1 << np.frexp(blocks.counts - 1)[1], TILE_WORDS)
    tiles_per_side = np.where(blocks.counts > 1, -(-blocks.counts // tile_sizes), 0)
    order = np.lexsort((tile_sizes, blocks.widths))
    block_idx = np.repeat(order, tiles_per_side[order] ** 2)
    tile_coords = np.divmod(
        ranges(np.zeros_like(order), tiles_per_side[order] ** 2),
        tiles_per_side[block_idx],
    )
    left_starts, right_starts = (
        blocks.firsts[block_idx] + coord * tile_sizes[block_idx]
        for coord in tile_coords
    )
    for first, count in zip(
        *find_runs(tile_sizes[block_idx], blocks.widths[block_idx])
    ):
        tile_size = int(tile_sizes[block_idx[first]])
        width = int(blocks.widths[block_idx[first]])
        batch_size = max(_CELLS_PER_STEP // (tile_size * max(tile_size, width)), 1)
        offsets = np.arange(tile_size)[:, None]
        for start in range(first, first + count, batch_size):
            batch = slice(start, min(start + batch_size, first + count))
            yield block_idx[batch], left_starts[batch] + offsets, right_starts[
                batch
            ] + offsets


def _padded(
    words: RaggedArray,
    word_idx: np.ndarray,
    lengths: np.ndarray,
    width: int,
    reverse: bool,
) -> np.ndarray:
    """Return padded code points with axes (position, word in tile, tile), optionally reversing each word."""
    positions = np.arange(width)[:, None, None]
    value_idx = words.offsets.take(word_idx, mode="clip") + (
        lengths - 1 - positions if reverse else positions
    )
    return np.where(
        positions < lengths,
        words.values.view(np.int32).take(value_idx, mode="clip"),
        _PADDING,
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of every (left, right) word pair in each tile."""
    still_matching = np.ones((left.shape[1], *right.shape[1:]), bool)
    prefix_lengths = np.zeros(still_matching.shape, np.min_scalar_type(2 * len(left)))
    stride = _MIN_CELLS_PER_STEP // still_matching.size
    if stride < 2:
        for left_chars, right_chars in zip(left, right):
            still_matching &= left_chars[:, None] == right_chars
            prefix_lengths += still_matching
        return prefix_lengths
    for start in range(0, len(left), stride):
        chunk = slice(start, start + stride)
        prefix_matches = (
            np.logical_and.accumulate(left[chunk, :, None] == right[chunk, None])
            & still_matching
        )
        prefix_lengths += prefix_matches.sum(axis=0, dtype=prefix_lengths.dtype)
        still_matching = prefix_matches[-1]
    return prefix_lengths
