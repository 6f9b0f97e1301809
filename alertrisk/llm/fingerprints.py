"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kolcz et al. 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range: frequent terms
are not discriminative, and very rare ones are mostly noise. The first element of a fingerprint is the hash of
the document's sorted, distinct lexicon terms. Changing a single term changes that hash, so it is followed by
hashes over random subsets of the lexicon, only some of which are affected by an edit. The subset size halves
at each level, down to the deepest level that contains one of the document's terms, so a document of any length
has several subsets with only one or two of its terms. Fingerprint length is therefore logarithmic in the
number of terms.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.batches import Columns
from alertrisk.functions.expressions import aggregate
from alertrisk.llm.blocks import iter_block_bounds, make_block_udf, map_blocks
from alertrisk.llm.documents import unpacked, whole_text
from alertrisk.llm.hashing import HashSet, WordTokenizer, hash_columns, to_sorted_sets
from alertrisk.llm.ragged import RaggedArray
from alertrisk.llm.shuffles import skew_aware_join, checkpoint_and_cleanup

# Keep terms with a document frequency between 1 in 5 and 1 in 10,000.
IDF_BAND = (math.log(5), math.log(10_000))
SUBSETS_PER_LEVEL = 12
# Maximum lexicon size to broadcast to every task, at 8 bytes per term. Larger lexicons fall back to a join.
MAX_BROADCAST_TERMS = 2_000_000

# A term is a run of letters, digits and non-ASCII characters.
_TERM_TOKENIZER = WordTokenizer(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_COUNT_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of term hashes and its row count."""

    terms: DataFrame
    size: int


def fit_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Build a lexicon of the terms that occur in at least two rows and have an IDF within ``idf_band``.

    IDF is computed over all rows as ``ln(total rows / rows containing the term)``.
    """
    texts = docs.select(whole_text().alias("text"))
    doc_freqs = map_blocks(
        texts, _count_terms, "term bigint, rows bigint", _COUNT_BLOCK_BYTES
    )
    doc_freqs = aggregate(doc_freqs, ["term"], rows="sum(rows)").where("rows > 1")
    terms = checkpoint_and_cleanup(
        doc_freqs.where(F.log(docs.count() / F.col("rows")).between(*idf_band)).select(
            "term"
        )
    )
    return Lexicon(terms, terms.count())


def fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    outputs: Mapping[str, str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``fingerprint`` column: the full-lexicon hash, then one hash per subset (0 if no term is in it).

    To fingerprint a different text column, or several, pass ``outputs`` as a mapping from output column to
    text column. A fingerprint depends only on the lexicon terms in the full text, regardless of their number,
    so identical texts and duplicate rows get identical fingerprints. Trailing empty levels are omitted. All
    texts without lexicon terms, including null and empty ones, therefore share the same single-hash
    fingerprint and should be compared by content instead. Existing columns named like an output are
    overwritten and all others are preserved. An empty input returns an empty DataFrame.
    """
    outputs = dict(outputs or {"fingerprint": "text"})
    if lexicon.size > MAX_BROADCAST_TERMS:
        for output, text in outputs.items():
            docs = _fingerprint_by_join(docs, lexicon, output, text, seed)
        return docs
    lexicon_hashes = HashSet(lexicon.terms.toArrow()["term"].to_numpy())

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        term_sets = (
            _extract_term_sets(texts.slice(*bounds))
            for bounds in iter_block_bounds(texts)
        )
        return pa.concat_arrays(
            [
                _compute_fingerprints(terms, lexicon_hashes.holds(terms.values), seed)
                for terms in term_sets
            ]
        )

    def fingerprint_columns(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(fingerprint_texts, columns)), list(outputs)
        )

    fields = ", ".join(f"`{output}`: array<bigint>" for output in outputs)
    fingerprints = make_block_udf(fingerprint_columns, f"struct<{fields}>")(
        *map(whole_text, outputs.values())
    )
    return docs.withColumns({output: fingerprints[output] for output in outputs})


def _fingerprint_by_join(
    docs: DataFrame, lexicon: Lexicon, output: str, text: str, seed: int
) -> DataFrame:
    """Compute fingerprints by joining each text's terms to a lexicon that is too large to broadcast."""

    def fingerprint_texts(texts: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        terms = _extract_term_sets(texts)
        return _compute_fingerprints(
            terms,
            HashSet(RaggedArray.from_lists(lexicon_terms).values).holds(terms.values),
            seed,
        )

    rows = docs.select(F.xxhash64(text).alias("tag"), F.struct("*").alias("row"))
    text_col = whole_text(f"row.{text}")
    extract_terms_udf = make_block_udf(
        lambda texts: _as_signed(_extract_term_sets(texts)).to_lists(), "array<bigint>"
    )
    terms = rows.select(
        "tag", F.explode_outer(extract_terms_udf(text_col)).alias("term")
    )
    matched_terms = aggregate(
        terms.join(lexicon.terms, "term", "semi"), ["tag"], listed="collect_set(term)"
    )
    fingerprint_col = make_block_udf(fingerprint_texts, "array<bigint>")(
        text_col, F.col("listed")
    )
    return unpacked(
        skew_aware_join(rows, matched_terms, ["tag"], "left"), {output: fingerprint_col}
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction (0 to 1) of matching hashes among positions that are non-empty in either fingerprint."""
    # zip_with pads the shorter fingerprint with nulls, which represent empty subsets.
    matches = F.array_compact(
        F.zip_with(a, b, lambda x, y: F.when((x != 0) | (y != 0), x.eqNullSafe(y)))
    )
    return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))


def _extract_term_sets(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    return to_sorted_sets(_TERM_TOKENIZER.hashes(RaggedArray.from_texts(texts)))


def _as_signed(hashes: RaggedArray) -> RaggedArray:
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets)


def _count_terms(block: pa.Table) -> Columns:
    texts = block["text"]
    terms = np.concatenate(
        [
            _extract_term_sets(texts.slice(*bounds)).values
            for bounds in iter_block_bounds(texts)
        ]
    )
    terms, doc_freqs = np.unique(terms, return_counts=True)
    return {"term": terms.view(np.int64), "rows": doc_freqs}


def _compute_fingerprints(
    terms: RaggedArray, in_lexicon: np.ndarray, seed: int
) -> pa.ListArray:
    """Compute one fingerprint per sorted term set, using only the terms selected by the ``in_lexicon`` mask."""
    terms = terms.where(in_lexicon)
    seeded_hashes = hash_columns(terms.values, [seed])
    levels = np.bitwise_count(~seeded_hashes & (seeded_hashes - np.uint64(1))).astype(
        np.int64
    )
    subset_ids = levels * SUBSETS_PER_LEVEL + (
        (seeded_hashes >> 32) % SUBSETS_PER_LEVEL
    ).astype(np.int64)
    rows = terms.rows()
    level_counts = np.zeros(len(terms), np.int64)
    np.maximum.at(level_counts, rows, levels + 1)
    offsets = np.append(0, np.cumsum(1 + level_counts * SUBSETS_PER_LEVEL))
    hashes = np.zeros(offsets[-1], np.uint64)
    np.add.at(hashes, offsets[rows] + 1 + subset_ids, terms.values)
    hashes[offsets[:-1]] = np.array(
        [xxhash.xxh3_64_intdigest(terms[row]) | 1 for row in range(len(terms))],
        np.uint64,
    )
    return _as_signed(RaggedArray(hashes, offsets)).to_lists()
