"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes separately."""

from __future__ import annotations

import sys

import numpy as np
from tokenizers import Regex, normalizers

from alertrisk.llm.ragged import RaggedArray

# The pre-tokenization regex for byte-level vocabularies. ``WordSplitter`` reproduces its matches exactly.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


class WordSplitter:
    """Finds word boundaries by comparing adjacent character classes, several times faster than regex matching."""

    def __init__(self):
        # Take the character classes from the tokenizers library, because Python uses a different Unicode version.
        code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        characters = code_points.tobytes().decode("utf-32-le")
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            matched_chars = normalizers.Replace(
                Regex(f"[^{pattern}]+"), ""
            ).normalize_str(characters)
            self._classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
                char_class
            )

    def starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the start byte offset of each word in UTF-8 texts. Each word ends where the next one starts."""
        characters = texts.code_points()
        code_points = characters.values
        classes = self._classes[characters.values]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[characters.offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        is_word_start[:-2] |= is_last_space
        is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_start_byte = (texts.values & 0xC0) != 0x80
        is_start_byte[is_start_byte.copy()] = is_word_start[:-1]
        return np.flatnonzero(is_start_byte)
