"""Sparse point encoding that omits zeros, so each unset indicator costs one bit in a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import matrix, unpack_binary_array, combine_chunks

# Big-endian byte order keeps similar points together when the encoded values are sorted.
_WIDTH, _VALUE = np.dtype(">u4"), np.dtype(">f8")


def packed(points: np.ndarray) -> pa.Array:
    """Encode each point as its dimension count, a bitmap of nonzero axes, and their values."""
    values = points.astype(_VALUE)
    is_nonzero = values.view(np.int64) != 0
    n_dims = np.full((len(values), 1), values.shape[1], _WIDTH)
    headers = np.hstack([n_dims.view(np.uint8), np.packbits(is_nonzero, axis=1)])
    offsets = np.append(
        0, np.cumsum(headers.shape[1] + _VALUE.itemsize * is_nonzero.sum(axis=1))
    )
    data = np.empty(offsets[-1], np.uint8)
    is_header = _prefix_mask(offsets, headers.shape[1])
    data[is_header], data[~is_header] = headers.ravel(), values[is_nonzero].view(
        np.uint8
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(values), buffers).cast(
        pa.binary()
    )


def points_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty column of equal-length points (``packed`` or lists) into a matrix."""
    if column.type not in (pa.binary(), pa.large_binary()):
        return matrix(column)
    column = combine_chunks(column).cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    data = unpack_binary_array(column, np.uint8)
    n_dims = int(data[: _WIDTH.itemsize].view(_WIDTH)[0])
    is_header = _prefix_mask(offsets - offsets[0], _WIDTH.itemsize + (n_dims + 7) // 8)
    bitmaps = data[is_header].reshape(len(column), -1)[:, _WIDTH.itemsize :]
    points = np.zeros((len(column), n_dims))
    points[np.unpackbits(bitmaps, axis=1, count=n_dims).view(bool)] = data[
        ~is_header
    ].view(_VALUE)
    return points


def _prefix_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask selecting the first ``size`` bytes of each row."""
    mask = np.zeros(offsets[-1], bool)
    mask[offsets[:-1, None] + np.arange(size)] = True
    return mask
