"""Conversions between NumPy arrays, Arrow list columns and bytes."""

import io

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return split_by_lengths(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def split_by_lengths(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of non-negative integers, downcasting each to the smallest dtype that fits."""
    buffer = io.BytesIO()
    np.savez(
        buffer, *(array.astype(np.min_scalar_type(array.max())) for array in arrays)
    )
    return buffer.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by ``to_bytes``."""
    return list(np.load(io.BytesIO(data)).values())
