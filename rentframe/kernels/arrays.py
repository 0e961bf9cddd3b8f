"""Conversions between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a 1-D NumPy array."""
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return vector(combine_chunks(column).flatten())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2-D NumPy array."""
    return flatten_to_numpy(column).reshape(len(column), -1)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def matrix_to_binary_array(rows: np.ndarray) -> pa.Array:
    """Encode each matrix row as a binary value, which Spark transfers much faster than a list."""
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    fixed_width = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    return fixed_width.cast(pa.binary())


def unpack_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a ``matrix_to_binary_array`` column into a 1-D NumPy array in row-major order."""
    values = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows to amortize NumPy call overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
