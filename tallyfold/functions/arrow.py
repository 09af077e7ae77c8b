"""Executor-side helpers for Arrow data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_with_indices(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array | pa.ChunkedArray]:
    """Return the parent list index of each element, and the flattened elements."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)
