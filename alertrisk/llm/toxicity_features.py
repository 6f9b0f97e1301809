"""Dense features for toxicity classification, vectorized over batches of texts."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from alertrisk.llm.hashing import HashSet, SubstringHashes, WordTokenizer, hash_columns
from alertrisk.llm.ragged import RaggedArray

# Common English insults and profanity, and the second-person pronouns of English, German, French and Spanish.
INSULTS = """asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak hate idiot idiotic
    idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless
    worthless""".split()
PROFANITY = "bullshit crap cunt damn dick fuck fucked fucker fucking piss shit shitty slut whore".split()
SECOND_PERSON_PRONOUNS = """you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton ta tes vous votre
    vos tú te ti tus usted ustedes""".split()
# Leetspeak digits and symbols, and the letters they replace.
_DISGUISES = "013457@$"
_DISGUISED_LETTERS = "oieastas"

# A learned term is a whole word or a prefix of one of these lengths, which also matches its inflected forms.
STEM_LENGTHS = (4, 5, 6, 8)
# Learned terms are counted at or above each of these strength thresholds.
STRENGTH_THRESHOLDS = (0.3, 0.55, 0.8)
# Maximum distance in words from a second-person pronoun for an insult to count as targeting the reader.
MAX_PRONOUN_DISTANCE = 4

FEATURES = (
    "insult_density",
    "profanity_density",
    *(
        f"{kind}_density_{threshold}"
        for threshold in STRENGTH_THRESHOLDS
        for kind in ("word", "stem")
    ),
    "offence_density",
    "offence_count",
    "second_person_density",
    "aimed_share",
    "second_person_closeness",
    "capitals_share",
    "shouted_share",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_share",
    "obfuscated_offence_density",
    "stretched_rate",
    "words",
)

_WORD_TOKENIZER = WordTokenizer(
    bytes(
        byte
        for byte in range(128)
        if not chr(byte).isalnum() and chr(byte) not in "@$*"
    )
)
# Code points from here on are ideographs, which need no case folding or normalization.
_FIRST_RARE_IDEOGRAPH = 0x20000


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's ASCII placeholder and the XOR mask that normalizes and lowercases it."""
    leetspeak_table = str.maketrans(_DISGUISES, _DISGUISED_LETTERS)
    placeholders, xor_masks = [], []
    for code_point in range(_FIRST_RARE_IDEOGRAPH + 1):
        character = unicodedata.normalize("NFKC", chr(code_point))
        character = character if len(character) == 1 else chr(code_point)
        folded = min(character.casefold(), character.lower(), key=len)[0]
        placeholders.append(ord(_get_ascii_placeholder(character)))
        xor_masks.append(code_point ^ ord(folded.translate(leetspeak_table)))
    return np.array(placeholders, np.uint8), np.array(xor_masks, np.uint32)


def _get_ascii_placeholder(character: str) -> str:
    """Return an ASCII character of the same class: uppercase letter, other letter, digit, punctuation or space."""
    if character.isascii():
        return character
    if character in "¡¿":
        return "!"
    category = unicodedata.category(character)
    return (
        "X"
        if category == "Lu"
        else {"L": "x", "M": "x", "N": "9", "P": ".", "S": "."}.get(category[0], " ")
    )


@cache
def _hash_word_lists() -> list[HashSet]:
    """Return one hash set each for insults, profanity and second-person pronouns."""
    texts = pa.array(
        [
            " ".join(word_list)
            for word_list in (INSULTS, PROFANITY, SECOND_PERSON_PRONOUNS)
        ]
    )
    words = TokenizedTexts(RaggedArray.from_texts(texts)).words
    return [HashSet(words[row]) for row in range(len(words))]


@dataclass(eq=False)
class ToxicityLexicon:
    """Hashed terms and their toxicity strengths, from 0 to 1."""

    terms: np.ndarray
    strengths: np.ndarray

    def __post_init__(self) -> None:
        self._index, self._padded = pd.Index(self.terms), np.append(self.strengths, 0.0)

    def strength_of(self, terms: np.ndarray) -> np.ndarray:
        """Look up the strength of each term, defaulting to 0 for unknown terms."""
        return self._padded[self._index.get_indexer(terms.view(np.int64))]


class TokenizedTexts:
    """UTF-8 texts in any script, tokenized into lowercase words.

    Leetspeak and Unicode variants, such as full-width or bold characters, are normalized to plain letters.
    """

    def __init__(self, texts: RaggedArray):
        code_points = texts.code_points()
        placeholders, xor_masks = (
            table.take(code_points.values, mode="clip")
            for table in _build_character_tables()
        )
        self._texts = RaggedArray(placeholders, code_points.offsets)
        self._folded = code_points.values ^ xor_masks
        self._starts, self._ends = _WORD_TOKENIZER.bounds(self._texts)
        hasher = SubstringHashes(self._folded)
        self.words = RaggedArray(
            hasher(self._starts, self._ends),
            np.searchsorted(self._starts, code_points.offsets),
        )
        self.stems = []
        for length in STEM_LENGTHS:
            word_indices = np.flatnonzero(self._ends - self._starts >= length)
            self.stems.append(
                (
                    word_indices,
                    hash_columns(
                        hasher(
                            self._starts[word_indices],
                            self._starts[word_indices] + length,
                        )
                    ),
                )
            )

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term hash and weight of each distinct (text, term) pair.

        A stem shared by several distinct words in a text is stronger evidence, so its weight is 1 + log2(count).
        Weights are rounded to multiples of a power of two, so their sums do not depend on summation order.
        """
        rows = self.words.rows()
        is_first = ~pd.Index(hash_columns(self.words.values, rows)).duplicated()
        terms = np.concatenate(
            [
                self.words.values[is_first],
                *(stems[is_first[indices]] for indices, stems in self.stems),
            ]
        )
        rows = np.concatenate(
            [
                rows[is_first],
                *(rows[indices[is_first[indices]]] for indices, _ in self.stems),
            ]
        )
        _, unique_indices, counts = np.unique(
            hash_columns(terms, rows), return_index=True, return_counts=True
        )
        return (
            rows[unique_indices],
            terms[unique_indices],
            1 + np.round(np.log2(counts) * 256) / 256,
        )

    def features(self, lexicon: ToxicityLexicon) -> np.ndarray:
        """Compute one row of ``FEATURES`` per text. A text with no words or punctuation gets all zeros."""
        words = self.words
        n_words = np.maximum(words.lengths, 1)
        n_chars = np.maximum(self._texts.lengths, 1)
        is_insult, is_profanity, is_pronoun = (
            hash_set.holds(words.values) for hash_set in _hash_word_lists()
        )
        word_strengths = lexicon.strength_of(words.values)
        stem_strengths = np.zeros(len(words.values))
        for word_indices, stems in self.stems:
            stem_strengths[word_indices] = np.maximum(
                stem_strengths[word_indices], lexicon.strength_of(stems)
            )
        is_offensive = (
            is_insult
            | is_profanity
            | (np.maximum(word_strengths, stem_strengths) >= STRENGTH_THRESHOLDS[1])
        )
        closeness = np.zeros(len(words.values))
        closeness[is_offensive] = self._closeness(
            np.flatnonzero(is_offensive), np.flatnonzero(is_pronoun)
        )

        is_upper = self._any_of(string.ascii_uppercase)
        is_letter = self._any_of(string.ascii_letters)
        word_lengths = self._ends - self._starts
        substitution_counts = self._per_word(self._any_of(f"{_DISGUISES}*"))
        is_obfuscated = (substitution_counts > 0) & (
            2 * substitution_counts <= word_lengths
        )
        chars = self._folded
        is_elongated = is_letter.copy()
        is_elongated[2:] &= (chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2])
        is_elongated[
            np.concatenate([self._starts, self._starts[word_lengths > 1] + 1])
        ] = False

        def density(mask: np.ndarray) -> np.ndarray:
            return words.count(mask) / n_words

        return np.column_stack(
            [
                density(is_insult),
                density(is_profanity),
                *(
                    density(strengths >= threshold)
                    for threshold in STRENGTH_THRESHOLDS
                    for strengths in (word_strengths, stem_strengths)
                ),
                density(is_offensive),
                words.count(is_offensive),
                density(is_pronoun),
                words.count(closeness * MAX_PRONOUN_DISTANCE >= 1)
                / np.maximum(words.count(is_offensive), 1),
                words.fold(np.maximum, closeness),
                self._texts.count(is_upper)
                / np.maximum(self._texts.count(is_letter), 1),
                density(
                    (self._per_word(is_upper) == word_lengths) & (word_lengths > 2)
                ),
                self._texts.count(self._any_of("!?")) / n_words,
                self._texts.count(self._any_of(string.punctuation)) / n_chars,
                density(is_obfuscated),
                density(is_obfuscated & is_offensive),
                self._texts.count(is_elongated) / n_words,
                words.lengths,
            ]
        )

    def _any_of(self, characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(self._texts.values.tobytes().translate(table), bool)

    def _per_word(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each word. All of them must be inside words."""
        word_indices = np.searchsorted(self._starts, np.flatnonzero(mask), "right") - 1
        return np.bincount(word_indices, minlength=len(self._starts))

    def _closeness(
        self, word_indices: np.ndarray, pronoun_indices: np.ndarray
    ) -> np.ndarray:
        """Return each given word's inverse distance to the nearest pronoun in its text, or 0 if there is none."""
        rows = np.searchsorted(self.words.offsets, word_indices, "right") - 1
        padded_indices = np.concatenate(
            [[-1], pronoun_indices, [len(self.words.values)]]
        )
        positions = np.searchsorted(padded_indices, word_indices)
        left = padded_indices[positions - 1]
        right = padded_indices[positions]
        left_closeness = (left >= self.words.offsets[rows]) / (word_indices - left)
        return np.maximum(
            left_closeness,
            (right < self.words.offsets[rows + 1])
            / np.maximum(right - word_indices, 1),
        )
