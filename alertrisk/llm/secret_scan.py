"""Detect and redact credentials using one deterministic finite automaton (DFA) for all rules.

A single reverse pass over the bytes finds every position where a match of any rule starts. Only those
matches are then scanned forwards to find their ends. The cost per byte is independent of the number of
rules, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.llm.automaton import BARRIER_BYTE, Automaton
from alertrisk.llm.blocks import make_block_udf
from alertrisk.llm.documents import build_text_updates, whole_text
from alertrisk.llm.ragged import RaggedArray, merge_spans, find_runs


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the ``lead`` prefix followed by a ``secret`` of at least ``min_length`` bytes."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=]+)*([\r\n]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 36),
    SecretRule("bearer", r"[\w.~+/-]+=*", 24, r"Bearer +"),
    SecretRule("url_login", r"[\w.%-]+:[\w.%!$*+~-]+@", 8, r"://"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match, sorted by start, then rule.

    Matches are leftmost-longest and non-overlapping within a rule. A match whose secret is too short is
    dropped but still consumes its text. Offsets are in code points, and ends are exclusive. Each row is
    scanned independently, regardless of its id, in linear time. Null or empty text yields an empty list.
    An existing ``secrets`` column is overwritten, other columns are preserved, and empty input gives empty output.
    """
    scan_udf = make_block_udf(
        SecretScanner(rules).spans,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.withColumn("secrets", scan_udf(whole_text()))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping its prefix. Overlapping or adjacent secrets are merged.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged. For redacted rows,
    ``n_chars`` is updated if the column exists. Texts are scanned in full regardless of length, other columns
    are preserved regardless of their names, and empty input gives empty output.
    """
    scanner = SecretScanner(rules)
    redact_udf = make_block_udf(
        lambda texts: scanner.redacted(texts, placeholder.encode()), "string"
    )
    return docs.withColumns(build_text_updates(docs, redact_udf(whole_text())))


class SecretScanner:
    """The automata for a rule set, compiled once and serialised with the tasks."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = list(rules)
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self._starts = Automaton.compile(patterns, anchored=False, backwards=True)
        if self._starts.marks[0]:
            raise ValueError("a rule must not match the empty text")
        forward_dfa = Automaton.compile(
            [*patterns, *(rule.lead for rule in rules)], anchored=True
        )
        self._moves = forward_dfa.moves[
            :, np.frombuffer(forward_dfa.byte_classes, np.uint8)
        ].tolist()
        self._marks = forward_dfa.marks.tolist()
        self._hopes = _reachable_marks(forward_dfa).tolist()

    def spans(self, column: pa.Array) -> pa.ListArray:
        """Return the match spans of each text as code point offsets."""
        texts = RaggedArray.from_texts(column)
        row, rule_idx, start, _, end = self._find(texts).T
        row_offset, start, end = texts.character_positions(
            np.array([texts.offsets[row], start, end])
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_idx
        )
        matches = pa.StructArray.from_arrays(
            [kinds, start - row_offset, end - row_offset], ["kind", "start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32), matches
        )

    def redacted(self, column: pa.Array, placeholder: bytes) -> pa.Array:
        """Return each text with its secrets replaced by ``placeholder``, or null if it has no secrets."""
        texts = RaggedArray.from_texts(column)
        row, _, _, secret_start, end = self._find(texts).T
        results = [None] * len(texts)
        for first, count in zip(*find_runs(row)):
            span_starts, span_ends = merge_spans(
                secret_start[first : first + count], end[first : first + count]
            )
            retained_spans = zip(
                [texts.offsets[row[first]], *span_ends],
                [*span_starts, texts.offsets[row[first] + 1]],
            )
            results[row[first]] = placeholder.join(
                texts.values[left:right].tobytes() for left, right in retained_spans
            )
        return pa.array(results, pa.binary())

    def _find(self, texts: RaggedArray) -> np.ndarray:
        """Return each match's row index, rule index, and byte offsets of its start, secret start and end."""
        data = np.insert(texts.values, texts.offsets[1:], BARRIER_BYTE).tobytes()
        states = self._starts.states_after(data[::-1])[::-1]
        starts = np.flatnonzero((self._starts.marks != 0).take(states))
        rule_masks = self._starts.marks[states[starts]]
        matches_by_rule = [
            self._matches(data, i, starts[rule_masks >> i & 1 == 1])
            for i in range(len(self._rules))
        ]
        start, rule_idx, secret_start, end = (
            np.array(
                sorted(m for matches in matches_by_rule for m in matches), np.int64
            )
            .reshape(-1, 4)
            .T
        )
        row = (
            np.searchsorted(texts.offsets + np.arange(len(texts) + 1), start, "right")
            - 1
        )
        return np.column_stack(
            [row, rule_idx, start - row, secret_start - row, end - row]
        )

    def _matches(
        self, data: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the longest match at each start offset, skipping offsets consumed by an earlier match."""
        match_bit = 1 << rule_idx
        prefix_bit = 1 << len(self._rules) + rule_idx
        end = 0
        for start in starts.tolist():
            if start < end:
                continue
            state = 0
            position = start
            prefix_end = start
            secret_start = start
            while self._hopes[state] & match_bit:
                if self._marks[state] & match_bit:
                    secret_start, end = prefix_end, position
                if self._marks[state] & prefix_bit:
                    prefix_end = position
                state = self._moves[state][data[position]]
                position += 1
            if end - secret_start >= self._rules[rule_idx].min_length:
                yield start, rule_idx, secret_start, end


def _reachable_marks(automaton: Automaton) -> np.ndarray:
    """Return, for each state, a bitmask of the patterns accepted in that state or any state reachable from it."""
    reachable = automaton.marks
    while not np.array_equal(
        updated := reachable | np.bitwise_or.reduce(reachable[automaton.moves], axis=1),
        reachable,
    ):
        reachable = updated
    return reachable
