"""Conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if not (lengths == lengths[0]).all():
        raise ValueError("Vectors must be present and of one length.")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one vector per row."""
    n_rows, n_dims = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_dims, matrix.ravel()
    )
