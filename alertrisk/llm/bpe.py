"""Byte-level BPE by replaying the merges over many documents at once.

A task gathers the distinct words of ``CORPUS_BYTES`` of text and indexes every adjacent pair of tokens
by the positions at which it stands. It then goes through the merges once, in rank order: each is applied
at all its positions together, and only the neighbours that it touched are indexed anew. The ids are
those that merging each word by itself would give. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.llm.blocks import iter_block_bounds, make_block_udf
from alertrisk.llm.documents import whole_text
from alertrisk.llm.ragged import RaggedArray, lengths_to_offsets, find_runs
from alertrisk.llm.vocabulary import Vocabulary
from alertrisk.llm.word_split import WordSplitter

CORPUS_BYTES = 12 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Set ``token_ids``. Each row is encoded whole and by itself, whatever its id and its length.

    A null or empty text has no ids. An input column ``token_ids`` is replaced, all others stay, and an empty
    table gives an empty one.
    """
    encoder = Encoder(vocabulary)
    to_ids = make_block_udf(
        lambda texts: encoder.encode(texts).to_lists(), "array<int>", CORPUS_BYTES
    )
    return docs.withColumn("token_ids", to_ids(whole_text()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Set ``decoded``: the bytes of ``token_ids``, which need not be whole characters.

    A null list gives no bytes. A null id, or one outside the vocabulary, is an error. Lists may have any
    length. An input column ``decoded`` is replaced, all others stay, and an empty table gives an empty one.
    """
    to_bytes = make_block_udf(
        lambda ids: _decode_ids(RaggedArray.from_lists(ids), vocabulary), "binary"
    )
    return rows.withColumn("decoded", to_bytes(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, with one Python worker per task where chaining them would take two."""
    encoder = Encoder(vocabulary)

    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts).to_lists()
        decoded = [
            _decode_ids(RaggedArray.from_lists(ids.slice(*bounds)), vocabulary)
            for bounds in iter_block_bounds(ids)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(decoded)], ["token_ids", "decoded"]
        )

    both = make_block_udf(
        there_and_back, "struct<token_ids: array<int>, decoded: binary>", CORPUS_BYTES
    )(whole_text())
    return docs.withColumns({"token_ids": both.token_ids, "decoded": both.decoded})


def _decode_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    pieces = RaggedArray.from_texts(vocabulary.tokens.to_binary().take(ids.values))
    return RaggedArray(pieces.values, pieces.offsets[ids.offsets]).to_binary()


class Encoder:
    """Encodes a column of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = WordSplitter()
        self._ranks = _PairRanks(vocabulary)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def encode(self, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The token ids of each text."""
        texts = RaggedArray.from_texts(column)
        starts = [
            self._word_starts(RaggedArray.from_texts(column.slice(first, count)))
            + texts.offsets[first]
            for first, count in iter_block_bounds(column)
        ]
        words = RaggedArray(texts.values, np.concatenate([*starts, texts.offsets[-1:]]))
        first_words = np.searchsorted(words.offsets, texts.offsets)
        words = words.to_binary().dictionary_encode()
        del starts
        ids = RaggedArray.from_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        # Arrow's allocator would otherwise keep the word table's memory for the life of the worker.
        pa.default_memory_pool().release_unused()
        return RaggedArray(ids.values, ids.offsets[first_words])

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """A special token is one word, and the text on either side of it is split by itself."""
        if not (self._special and self._special.search(texts.values.data)):
            return self._splitter.starts(texts)
        extents = zip(texts.offsets[:-1], texts.offsets[1:])
        edges = [
            edge
            for at in extents
            for m in self._special.finditer(texts.values.data, *at)
            for edge in m.span()
        ]
        starts = self._splitter.starts(
            RaggedArray(
                texts.values, np.union1d(texts.offsets, np.array(edges, np.int64))
            )
        )
        return starts[
            (np.searchsorted(edges, starts) % 2 == 0) | np.isin(starts, edges)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = (
            _LinkedTokens(RaggedArray.from_texts(words), self._vocabulary, self._ranks)
            .run()
            .to_lists()
        )
        for text, number in self._vocabulary.special.items():
            if (at := words.index(text).as_py()) >= 0:
                encoded = pa.concat_arrays(
                    [
                        encoded[:at],
                        pa.array([[number]], encoded.type),
                        encoded[at + 1 :],
                    ]
                )
        return encoded


class _PairRanks:
    """Looks up the rank of the merge of two tokens, or -1."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = self._pack(*vocabulary.merges.T[:2])
        self._ranks = np.append(np.argsort(pairs), -1).astype(np.int32)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.of_bytes = self(
            np.repeat(vocabulary.byte_ids, 256), np.tile(vocabulary.byte_ids, 256)
        ).reshape(256, 256)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pack(left, right)
        at = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[at] == pairs, self._ranks[at], -1)

    @staticmethod
    def _pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _LinkedTokens:
    """Words as doubly linked tokens. Position ``self._edge`` holds no token and lies before and after every word."""

    def __init__(self, words: RaggedArray, vocabulary: Vocabulary, ranks: _PairRanks):
        self._words = words
        self._merges = vocabulary.merges
        self._ranks = ranks
        self._edge = edge = len(words.values)
        self._tokens = np.append(vocabulary.byte_ids[words.values], np.int32(-1))
        self._next = np.arange(1, edge + 2, dtype=np.int32)
        self._previous = np.arange(-1, edge, dtype=np.int32)
        self._next[words.offsets[1:] - 1] = self._previous[words.offsets[:-1]] = edge
        # The inverted index, from a pair's rank to its positions. ``_rank_at`` tells live entries from stale ones.
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._rank_at = np.full(edge + 1, -1, np.int32)
        inner = np.flatnonzero(self._next[:-1] != edge).astype(np.int32)
        self._index(inner, ranks.of_bytes[words.values[inner], words.values[inner + 1]])

    def run(self) -> RaggedArray:
        """Apply every merge, and return the tokens of each word."""
        for rank in range(len(self._merges)):
            if rank in self._positions:
                positions = np.concatenate(self._positions.pop(rank))
                positions = positions[self._rank_at[positions] == rank]
                if len(positions):
                    self._merge(positions, *self._merges[rank].tolist())
        live = self._tokens[:-1] >= 0
        return RaggedArray(
            self._tokens[:-1][live], lengths_to_offsets(self._words.count(live))
        )

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        absorbed = self._next[positions]
        following = self._next[absorbed]
        self._tokens[positions], self._tokens[absorbed], self._rank_at[absorbed] = (
            merged,
            -1,
            -1,
        )
        self._next[positions], self._previous[following] = following, positions
        before = self._previous[positions]
        touched = np.concatenate(
            [
                positions,
                before[(before != self._edge) & (self._tokens[before] != merged)],
            ]
        )
        self._index(
            touched,
            self._ranks(self._tokens[touched], self._tokens[self._next[touched]]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """In a run of one token, only every other pair merges, counted from the left."""
        steps = np.arange(len(positions))
        opens_run = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[(steps - np.maximum.accumulate(steps * opens_run)) % 2 == 0]

    def _index(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        mergeable = ranks >= 0
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        firsts, counts = find_runs(ranks)
        for rank, first, count in zip(
            ranks[firsts].tolist(), firsts.tolist(), counts.tolist()
        ):
            self._positions[rank].append(positions[first : first + count])
