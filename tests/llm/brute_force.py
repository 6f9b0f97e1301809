"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import string
import struct
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations, groupby

import xxhash

from alertrisk.llm.toxicity_features import INSULTS, PROFANITY, SECOND_PERSON_PRONOUNS


def smallest_linked(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def base_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_duplicate_lines(
    texts: Sequence[str | None], max_edits: int, chars_per_edit: int
) -> list[list[int]]:
    """Return, per text, the indices of non-blank lines that are near-duplicates of an earlier line in the corpus."""

    def is_near_duplicate(
        line: str, char_counts: Counter, other: str, other_counts: Counter
    ) -> bool:
        max_distance = min(max_edits, min(len(line), len(other)) // chars_per_edit)
        is_candidate = (
            abs(len(line) - len(other)) <= max_distance
            and (char_counts - other_counts).total() <= max_distance
        )
        return is_candidate and (
            line == other or levenshtein(line, other) <= max_distance
        )

    seen, duplicates = {}, []
    for text in texts:
        duplicates.append([])
        for index, line in enumerate(
            line.strip(" \t\n\x0b\x0c\r") for line in (text or "").split("\n")
        ):
            if char_counts := Counter(line):
                if any(
                    is_near_duplicate(line, char_counts, *previous)
                    for previous in seen.items()
                ):
                    duplicates[-1].append(index)
                seen[line] = char_counts
    return duplicates


def find_duplicate_byte_spans(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, per text, the byte spans covered by duplicate windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    results = []
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(([run.span() for run in re.finditer(b"\1+", mask)], remaining))
    return results


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def similar_pairs(
    documents: Sequence[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> tuple[list[tuple], list[tuple]]:
    """Return the members and pairs of an all-pairs Jaccard similarity join.

    Members are (id, shingle count, class id, neighbour count), where a class groups identical non-empty shingle sets.
    Pairs are (class id, class id, intersection size, union size).
    """

    def is_similar(a: frozenset, b: frozenset) -> bool:
        return bool(a) and 100 * len(a & b) >= threshold_pct * (
            len(a) + len(b) - len(a & b)
        )

    sorted_docs = sorted(
        documents, key=lambda document: (document[0] is None, document[0] or 0)
    )
    shingle_sets = [
        (doc_id, frozenset(shingle_set(text, shingle_size)))
        for doc_id, text in sorted_docs
    ]
    class_ids = {}
    for doc_id, shingles in shingle_sets:
        class_ids.setdefault(shingles, doc_id)
    members = [
        (
            doc_id,
            len(shingles),
            class_ids[shingles] if shingles else doc_id,
            sum(is_similar(shingles, other) for _, other in shingle_sets)
            - bool(shingles),
        )
        for doc_id, shingles in shingle_sets
    ]
    pairs = [
        (class_ids[a], class_ids[b], len(a & b), len(a | b))
        for a, b in combinations(class_ids, 2)
        if is_similar(a, b)
    ]
    return members, pairs


def find_similar_groups(
    documents: Sequence[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Compare all pairs and return each document's id, shingle count and the smallest id in its component."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in documents]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = smallest_linked(range(len(shingle_sets)), edges)
    rows = []
    for _, group in groupby(sorted(roots, key=roots.get), roots.get):
        members = list(group)
        component_id = min(
            (documents[n][0] for n in members if documents[n][0] is not None),
            default=None,
        )
        rows += [(documents[n][0], len(shingle_sets[n]), component_id) for n in members]
    return rows


def infilled(doc_id: int | None, text: str | None) -> tuple:
    """Apply fill-in-the-middle by slicing and return the format, prefix length, middle length and output."""
    text, digest = (
        text or "",
        hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    parts = {
        "p": f"<P>{text[:start]}",
        "m": f"<M>{text[start:end]}",
        "s": f"<S>{text[end:]}",
    }
    form = "spm" if draws[3] % 100 < 20 else "psm"
    return form, start, end - start, "".join(map(parts.get, form))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        "[a-z\u00c0-\u00ff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def find_spelling_variants(
    occurrences: Iterable[str], min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> list:
    """Find spelling variants using a single-character deletion index.

    Return (word, correction, root, count, neighbour count, correction count) for each eligible word.
    """
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in counts}
    deletion_index = {}
    for word in counts:
        for i in range(len(word)):
            deletion = word[:i] + word[i + 1 :]
            bucket = deletion_index.setdefault((i, hash(deletion)), [])
            for other in bucket + [deletion] * (deletion in counts):
                neighbours[word].add(other)
                neighbours[other].add(word)
            bucket.append(word)
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def mixed(*numbers: int) -> int:
    """Hash the numbers by adding each to the state and applying the SplitMix64 finaliser."""
    state = 0x9E3779B97F4A7C15
    for number in numbers:
        state = (state + number) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * factor % 2**64
    return state


def word_hash(symbols: Sequence[int]) -> int:
    return mixed(
        sum(
            symbol * 0x9E3779B97F4A7C15**power
            for power, symbol in enumerate(symbols, 1)
        ),
        len(symbols),
    )


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def fingerprint(lexicon_terms: Iterable[bytes]) -> list[int]:
    """Return a hash of the sorted term hashes, followed by their sums per bucket.

    Each level has twelve buckets and samples terms at half the rate of the previous level.
    """
    hashes = sorted(map(word_hash, lexicon_terms))
    bucket_sums = Counter()
    for term_hash in hashes:
        bucket_hash = mixed(term_hash, 0)
        bucket_sums[
            (bucket_hash & -bucket_hash).bit_length() - 1, (bucket_hash >> 32) % 12
        ] += term_hash
    levels = range(max(bucket_sums, default=[-1])[0] + 1)
    full_hash = xxhash.xxh3_64_intdigest(struct.pack(f"<{len(hashes)}Q", *hashes)) | 1
    return [
        to_signed_int64(full_hash),
        *(
            to_signed_int64(bucket_sums[level, bucket])
            for level in levels
            for bucket in range(12)
        ),
    ]


def toxicity_features(
    text: str, word_lexicon: dict[str, float], stem_lexicon: dict[str, float]
) -> list[float]:
    """Compute the dense toxicity features of an ASCII text, one word at a time."""
    raw_words = re.findall(r"[A-Za-z0-9@$*]+", text)
    words = [
        word.lower().translate(str.maketrans("013457@$", "oieastas"))
        for word in raw_words
    ]
    word_scores = [word_lexicon.get(word, 0) for word in words]
    stem_scores = [
        max(
            [
                0,
                *(
                    score
                    for stem, score in stem_lexicon.items()
                    if word.startswith(stem)
                ),
            ]
        )
        for word in words
    ]
    offensive_indices = [
        n
        for n, word in enumerate(words)
        if word in INSULTS + PROFANITY or max(word_scores[n], stem_scores[n]) >= 0.55
    ]
    pronoun_indices = [
        n for n, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS
    ]
    distances = [
        min(abs(n - i) for i in pronoun_indices)
        for n in offensive_indices
        if pronoun_indices
    ]
    obfuscated_indices = [
        n
        for n, word in enumerate(raw_words)
        if 0 < 2 * len(re.findall(r"[013457@$*]", word)) <= len(word)
    ]
    triple_letter_flags = [
        raw[i].isalpha() and len(set(normalized[i - 2 : i + 1])) == 1
        for raw, normalized in zip(raw_words, words)
        for i in range(2, len(raw))
    ]

    def rate(count: int, population: Sequence = words) -> float:
        return count / max(len(population), 1)

    return [
        *(
            rate(sum(word in word_list for word in words))
            for word_list in (INSULTS, PROFANITY)
        ),
        *(
            rate(sum(score >= threshold for score in scores))
            for threshold in (0.3, 0.55, 0.8)
            for scores in (word_scores, stem_scores)
        ),
        rate(len(offensive_indices)),
        len(offensive_indices),
        rate(len(pronoun_indices)),
        rate(sum(distance <= 4 for distance in distances), offensive_indices),
        max((1 / distance for distance in distances), default=0),
        rate(sum(map(str.isupper, text)), re.findall("[A-Za-z]", text)),
        rate(sum(bool(re.fullmatch("[A-Z]{3,}", word)) for word in raw_words)),
        rate(len(re.findall("[!?]", text))),
        rate(sum(character in string.punctuation for character in text), text),
        rate(len(obfuscated_indices)),
        rate(len(set(obfuscated_indices) & set(offensive_indices))),
        rate(sum(triple_letter_flags)),
        len(words),
    ]
