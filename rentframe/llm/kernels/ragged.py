"""Ragged arrays: variable-length sequences stored as flat values and start offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any key."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Key and index are packed into one int64 when they fit, which is much faster to sort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys by dense rank, returning each element's code and each code's first index."""
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, order[is_run_start]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized element gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge adjacent or overlapping spans of a ragged array and group them by sequence.

    The results are sorted, half-open ``(start, end)`` positions relative to their sequence.
    """
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    # Pad each sequence by one position so that spans never merge across sequences.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = np.sort(starts + parent_indices)
    ends = np.sort(ends + parent_indices)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    list_offsets = np.searchsorted(starts, padded_offsets)
    seq_starts = np.repeat(padded_offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - seq_starts, ends - seq_starts], ["start", "end"]
    )
    return ragged_to_arrow(spans, list_offsets)


def ragged_to_arrow(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrow_to_ragged(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to flat values and offsets."""
    lengths = pc.list_value_length(list_array).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)
