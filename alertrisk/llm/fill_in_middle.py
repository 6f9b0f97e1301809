"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al. 2022).

Each text is split into prefix, middle and suffix, and a sentinel is inserted before each segment. An in-place
rotation, implemented as three reversals, then moves the suffix before the middle (``psm``) or to the start
(``spm``). Applying the inverse rotation and removing the sentinels restores the original text exactly.

Split points and formats are derived from a hash of the seed and the document id, so task retries are
deterministic. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertrisk.llm.blocks import make_block_udf
from alertrisk.llm.documents import unpacked, whole_text
from alertrisk.llm.ragged import RaggedArray

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Chunk size for in-place reversal, which bounds the extra memory needed beyond the buffer itself.
SWAP_BYTES = 1 << 15


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of each segment.

    A sentinel must not contain another, or overlap another or itself. This prevents false matches at segment
    boundaries.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        tokens = astuple(self)
        proper_suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        if any(a in b for a, b in permutations(tokens, 2)) or any(
            token.startswith(proper_suffixes) for token in tokens
        ):
            raise ValueError("sentinels must not be empty, hold one another or overlap")

    def encoded(self) -> list[bytes]:
        """Return the UTF-8 encoded sentinels in prefix, middle, suffix order."""
        return [token.encode() for token in astuple(self)]


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings: ``percent`` of the documents are transformed, and ``spm_percent`` of those use SPM format."""

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Add the FIM-transformed text as ``output``, along with ``form``, ``prefix_chars`` and ``middle_chars``.

    Both split points can fall on any code point boundary, so any segment may be empty. A text that is null,
    is empty or contains a sentinel stays ``plain``: its output is the original text (empty for null) and both
    counts are null. Rows with the same id get the same random values, and a null id is treated as an empty
    string. Texts are never truncated. Existing columns with these four names are overwritten and all others
    are preserved. An empty input returns an empty DataFrame.
    """
    sentinels = settings.sentinels
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256
    )
    rows = docs.select(
        F.struct("*").alias("row"), whole_text().alias("text"), digest.alias("digest")
    )

    def sample_int(index: int, upper_bound: Column | int) -> Column:
        return (
            F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")
            % upper_bound
        )

    is_plain = (F.col("text") == "") | (sample_int(2, 100) >= settings.percent)
    for token in astuple(sentinels):
        is_plain |= F.col("text").contains(token)
    form = (
        F.when(is_plain, PLAIN)
        .when(sample_int(3, 100) < settings.spm_percent, SPM)
        .otherwise(PSM)
    )
    rows = rows.withColumns({"form": form, "gaps": F.length("text").cast("long") + 1})
    split_points = F.array_sort(
        F.array(sample_int(0, F.col("gaps")), sample_int(1, F.col("gaps")))
    )
    rows = rows.withColumn("cuts", F.when(F.col("form") != PLAIN, split_points))

    def rearrange_block(
        texts: pa.Array, forms: pa.Array, *char_offsets: pa.Array
    ) -> pa.Array:
        block = RaggedArray.from_texts(texts)
        tokens = sentinels.encoded()
        buffers = [bytearray(block[row]) for row in range(len(block))]
        for buffer, form, middle_start, middle_end in zip(
            buffers, forms.to_pylist(), *_to_byte_offsets(block, char_offsets)
        ):
            rearrange_in_place(buffer, form, middle_start, middle_end, tokens)
        return pa.array(buffers, pa.binary())

    middle_start = F.col("cuts")[0]
    middle_end = F.col("cuts")[1]
    output = make_block_udf(rearrange_block, "string")(
        F.col("text"), F.col("form"), middle_start, middle_end
    )
    metadata_cols = {
        "form": F.col("form"),
        "prefix_chars": middle_start,
        "middle_chars": middle_end - middle_start,
    }
    return unpacked(rows, metadata_cols | {"output": output})


def restore_original_text(
    rows: DataFrame, sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """Add a ``restored`` column with the original text, reconstructed from ``output`` and ``form`` only.

    The result is null if ``form`` is null or unknown, or if a PSM or SPM output does not contain each sentinel
    exactly once in the expected order. A null output is treated as empty. Rows are processed independently of
    their ids and are never truncated. An existing ``restored`` column is overwritten. An empty input returns
    an empty DataFrame.
    """

    def restore_block(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        block = RaggedArray.from_texts(outputs)
        tokens = sentinels.encoded()
        buffers = [bytearray(block[row]) for row in range(len(block))]
        texts = [
            buffer if restore_in_place(buffer, form, tokens) else None
            for buffer, form in zip(buffers, forms.to_pylist())
        ]
        return pa.array(texts, pa.binary())

    return rows.withColumn(
        "restored",
        make_block_udf(restore_block, "string")(whole_text("output"), F.col("form")),
    )


def rearrange_in_place(
    buffer: bytearray,
    form: str,
    middle_start: int,
    middle_end: int,
    tokens: list[bytes],
) -> None:
    """Convert ``buffer`` to ``form`` in place, given the byte offsets of its middle segment."""
    if form == PLAIN:
        return
    prefix, middle, suffix = tokens
    for offset, token in ((middle_end, suffix), (middle_start, middle), (0, prefix)):
        buffer[offset:offset] = token
    rotate_in_place(
        buffer,
        middle_start + len(prefix) if form == PSM else 0,
        middle_end + len(prefix) + len(middle),
    )


def restore_in_place(buffer: bytearray, form: str | None, tokens: list[bytes]) -> bool:
    """Invert ``rearrange_in_place`` and return whether the buffer was valid for ``form``."""
    if form not in (PSM, SPM):
        return form == PLAIN
    prefix_pos, middle_pos, suffix_pos = map(buffer.find, tokens)
    first_pos, second_pos = (
        (prefix_pos, suffix_pos) if form == PSM else (suffix_pos, prefix_pos)
    )
    if not 0 == first_pos < second_pos < middle_pos or any(
        buffer.count(token) != 1 for token in tokens
    ):
        return False
    rotate_in_place(buffer, suffix_pos, middle_pos if form == PSM else prefix_pos)
    for offset, token in reversed([(buffer.find(token), token) for token in tokens]):
        del buffer[offset : offset + len(token)]
    return True


def rotate_in_place(buffer: bytearray, start: int, mid: int) -> None:
    """Swap ``buffer[start:mid]`` and ``buffer[mid:]`` using the three-reversal rotation algorithm."""
    for left, right in ((start, mid), (mid, len(buffer)), (start, len(buffer))):
        while right - left > 2 * SWAP_BYTES:
            head = slice(left, left + SWAP_BYTES)
            tail = slice(right - SWAP_BYTES, right)
            buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
            left, right = head.stop, tail.start
        buffer[left:right] = buffer[left:right][::-1]


def _to_byte_offsets(
    texts: RaggedArray, char_offsets: tuple[pa.Array, ...]
) -> list[list[int]]:
    """Convert per-text code point offsets to UTF-8 byte offsets in a single scan of the block."""
    char_starts = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
    text_starts = texts.offsets[:-1]
    chars_before = np.searchsorted(char_starts, text_starts)
    return [
        (
            char_starts[chars_before + offsets.fill_null(0).to_numpy()] - text_starts
        ).tolist()
        for offsets in char_offsets
    ]
