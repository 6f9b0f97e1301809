"""Many-to-one joins that handle heavily skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate
from alertrisk.session import materialize

# The broadcast threshold, and the estimated size of a row with a few scalar columns. The driver holds three
# copies of a broadcast table (rows, hash table and serialized form) and builds several broadcasts at once.
BROADCAST_BYTES = 16 << 20
NARROW_ROW_BYTES = 128
# Only this many of the most frequent keys are salted; any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000


def fits_broadcast(
    lookup: DataFrame, row_bytes: int = NARROW_ROW_BYTES, at_most: float = math.inf
) -> bool:
    """Return whether ``lookup`` fits in ``BROADCAST_BYTES``. Runs a count unless the row bound ``at_most`` fits."""
    return (
        at_most * row_bytes <= BROADCAST_BYTES
        or lookup.count() * row_bytes <= BROADCAST_BYTES
    )


def broadcast_if_small(
    rows: DataFrame, at_most: float, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``at_most`` rows fit in ``BROADCAST_BYTES``, so the join shuffles neither side."""
    return F.broadcast(rows) if at_most * row_bytes <= BROADCAST_BYTES else rows


def shuffle_join(
    rows: DataFrame, other: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that both grow with the data and must not be collected to the driver.

    Spark estimates an array at the size of one element, so it could otherwise broadcast gigabytes of vectors.
    """
    return rows.join(other.hint("merge"), keys, how)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: int = NARROW_ROW_BYTES,
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (``row_bytes`` per row) with a skew-aware inner, left, semi or anti join.

    A small lookup is broadcast. It is counted first unless the row bound ``at_most`` shows that it fits,
    so pass one that is materialized or cheap to compute. For a large lookup, one aggregation over ``rows``
    finds the hot keys. Their rows are salted with a hash of the row's values, and the matching lookup row
    is replicated for each salt, so no task receives an entire hot key. Without hot keys, this is a plain
    sort-merge join.
    """
    keys = list(keys)
    lookup_cols = (
        []
        if how.endswith(("semi", "anti"))
        else [name for name in lookup.columns if name not in keys]
    )
    output_cols = [*rows.columns, *lookup_cols]
    if fits_broadcast(lookup, row_bytes, at_most):
        return rows.join(F.broadcast(lookup), keys, how).select(*output_cols)

    hot_keys_df = aggregate(
        rows, keys, salts=f"ceil(count(*) / {ROWS_PER_SALT})"
    ).where("salts > 1")
    hot_keys_df = materialize(
        hot_keys_df.orderBy(F.desc("salts"), *keys).limit(MAX_HOT_KEYS)
    )
    if hot_keys_df.isEmpty():
        return rows.join(lookup.hint("merge"), keys, how).select(*output_cols)
    salted_df = rows.join(F.broadcast(hot_keys_df), keys, "left").selectExpr(
        "*", "pmod(xxhash64(*), coalesce(salts, 1)) AS salt"
    )
    replicated_df = lookup.join(F.broadcast(hot_keys_df), keys, "left").selectExpr(
        *lookup.columns, "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).select(
        *output_cols
    )
