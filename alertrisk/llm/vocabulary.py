"""Byte-level BPE vocabularies, loaded from tiktoken or tokenizers files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from alertrisk.llm.ragged import RaggedArray

# Bytes that a tokenizers file stores unchanged. The rest are mapped to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class Vocabulary:
    """The bytes of each token id, and the merges in rank order as rows of (left id, right id, merged id).

    It is loaded on the driver and serialized with the tasks, so executors do not need the file.
    ``special_ids`` holds the special tokens, which are encoded as single tokens wherever their text occurs.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[bytes, int] | None = None,
    ):
        self.special = dict(special_ids or {})
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *self.special.items())
        }
        self.tokens = RaggedArray.from_texts(
            pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ]
            )
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        rank_by_id = np.full(len(self.tokens), -1)
        rank_by_id[self.merges[:, 2]] = ranks = np.arange(len(self.merges))
        if (rank_by_id[self.merges[:, 2]] != ranks).any() or (
            rank_by_id[self.merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "every token must come from one merge, ranked after those of its parts"
            )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary by recovering the merges from tokens whose ids are their ranks."""
        merged_tokens = sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        )
        return cls(ranks, [_find_last_merge(token, ranks) for token in merged_tokens])

    @classmethod
    def from_tiktoken(cls, path: str) -> Vocabulary:
        """Load a tiktoken file, which has one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            return cls.from_ranks(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, file)
                }
            )

    @classmethod
    def from_tokenizers(cls, path: str, special_tokens: bool = True) -> Vocabulary:
        """Read a byte-level BPE tokenizer. Without ``special_tokens``, their strings are ordinary text."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or tokenizer.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        ids = {
            to_bytes(token): token_id
            for token, token_id in tokenizer["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        special_ids = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
            if special_tokens
        }
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Apply the merges ranked before a token to its bytes and return the two remaining parts."""
    parts = [token[i : i + 1] for i in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        min_rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if min_rank >= token_rank:
            raise ValueError(f"no merge of earlier tokens makes {token!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]
