"""Conversions between Arrow columns and NumPy arrays, for use on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Vector operations make several float64 copies, so batches are sliced to about this many elements to bound memory.
MAX_ELEMENTS_PER_SLICE = 1 << 18


def iter_vector_slices(vectors: pa.Array, width: int) -> Iterator[pa.Array]:
    """Yield consecutive size-limited slices of ``width``-dimensional vectors. Empty input yields one empty slice."""
    step = max(1, MAX_ELEMENTS_PER_SLICE // width)
    return (
        vectors[start : start + step] for start in range(0, max(len(vectors), 1), step)
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert binary values of ``width`` bytes to a matrix with one row per value."""
    fixed = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with the raw bytes of each row."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    fixed = pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, buffer]
    )
    return fixed.cast(pa.binary())


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def position_in_run(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive rows that are equal in all columns."""
    indices = np.arange(len(columns[0]))
    return indices - np.maximum.accumulate(indices * mark_run_starts(*columns))


def slice_bounds(lengths: np.ndarray, max_size: int) -> list[tuple[int, int]]:
    """Split rows into consecutive ranges of at most ``max_size`` values, excluding the last row of each range.

    Each row counts as its length plus one.
    """
    weights = np.asarray(lengths, np.int64) + 1
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(weights) - weights) // max_size)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(weights)], strict=False))
