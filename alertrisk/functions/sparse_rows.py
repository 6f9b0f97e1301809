"""Sparse encoding for vectors that go through a shuffle.

Most customers are inactive in most channels, so about two thirds of an alert's features are 0. Shuffle compression
removes the zeros on disk, but they would still use sort memory and bandwidth to the Python workers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertrisk.functions.batches import to_lists, to_matrix


def to_sparse(vectors: np.ndarray) -> pa.Table:
    """Encode each vector as a bitmask of its non-zero features (``filled``) and their ``values``."""
    nonzero_mask = vectors != 0
    offsets = np.append(0, nonzero_mask.sum(axis=1).cumsum()).astype(np.int32)
    values = pa.ListArray.from_arrays(offsets, vectors[nonzero_mask])
    return pa.table(
        {"filled": to_lists(np.packbits(nonzero_mask, axis=1)), "values": values}
    )


def from_sparse(table: pa.Table, num_features: int) -> np.ndarray:
    """Decode a non-empty table from ``to_sparse`` into a dense matrix with ``num_features`` columns."""
    nonzero_mask = np.unpackbits(
        to_matrix(table["filled"]), axis=1, count=num_features
    ).view(bool)
    vectors = np.zeros(nonzero_mask.shape)
    vectors[nonzero_mask] = pc.list_flatten(table["values"]).to_numpy()
    return vectors
