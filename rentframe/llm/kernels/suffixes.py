"""Suffix arrays and Burrows-Wheeler transforms (BWTs) of string collections.

A collection is an array of positive symbols in which each string is terminated by 0. A suffix
stops at the end of its string, and ties between equal suffixes are broken by string order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rentframe.llm.kernels.ragged import (
    run_start_mask,
    factorize_keys,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a collection by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    slots = np.arange(size)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - slots

    base = int(symbols.max(initial=1)) + 1
    keys = symbols.astype(np.int64)
    depth = 1
    while base ** (depth + 1) <= 1 << 63 - size.bit_length():
        keys *= base
        keys[:-depth] += symbols[depth:] * (suffix_lengths[:-depth] > depth)
        depth += 1

    order = slots.copy()
    rank = np.empty(size, np.int64)
    while len(slots):
        key_order = stable_argsort(keys)
        order[slots] = suffixes = order[slots][key_order]
        is_run_start = run_start_mask(keys[key_order]) | (
            suffix_lengths[suffixes] < depth
        )
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order


class _Stride(NamedTuple):
    """Per-row sort key for the first n symbols (``head``) and n-step LF mapping (``longer``)."""

    head: np.ndarray
    longer: np.ndarray


class BwtBatch:
    """Concatenated BWTs of several collections, with one byte per symbol.

    Each row represents one suffix, identified by ``string``, ``start`` and ``length``. These are
    recovered from the BWTs alone, with strings numbered consecutively across all collections.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.symbols = symbols
        # LF mapping: in a BWT, the n-th row preceded by a symbol maps to the n-th starting with it.
        bins = lengths_to_parent_indices(np.diff(offsets)) << 8 | symbols
        counts = np.bincount(bins, minlength=(len(offsets) - 1) << 8)
        runs = lengths_to_offsets(counts)[:-1], counts
        runs_by_symbol = (table.reshape(-1, 256).T.ravel() for table in runs)
        first_symbol = lengths_to_parent_indices(counts) & 255
        lf_map = np.empty(len(symbols), np.int64)
        lf_map[np.argsort(symbols, kind="stable")] = concat_ranges(*runs_by_symbol)
        self._strides = {1: _Stride(first_symbol, lf_map)}

        rows = np.flatnonzero(first_symbol == 0)
        next_row = np.where(symbols, lf_map, -1)
        labels = np.empty(len(symbols), np.int64)
        active_labels = np.arange(len(rows)) << 32
        while len(rows):
            labels[rows] = active_labels
            is_active = (rows := next_row[rows]) >= 0
            rows = rows[is_active]
            active_labels = active_labels[is_active] + 1
        self.string = (labels >> 32).astype(np.int32)
        self.length = labels.astype(np.int32)
        self.start = (
            np.sort(labels[symbols == 0]).astype(np.int32)[self.string] - self.length
        )

    def merge(self, depth: int, stride: int = 20) -> tuple[np.ndarray, np.ndarray]:
        """Interleave the rows by the first ``depth`` symbols of their suffixes.

        Implements Holt and McMillan's merge (2014), starting from the concatenated BWTs. Each pass
        reads the rows in interleave order and stably sorts them by their preceding symbols, which
        makes the interleave correct for ``stride`` more symbols. Suffixes are never compared, and
        rows from the same BWT keep their relative order.

        Returns the interleave, where ``symbols[interleave]`` is the merged BWT, and the length of
        each row's longest common prefix (LCP) with the previous row. The LCP is derived from the
        pass in which the two rows first fall into different blocks (Egidi and Manzini, 2017); below
        ``depth`` it is accurate to within one stride.
        """
        size = len(self.symbols)
        row_bits = size.bit_length()
        row_mask = (1 << row_bits) - 1
        steps = [min(stride, depth - offset) for offset in range(0, depth, stride)]
        extensions = {
            step: self._extensions(step, row_bits) for step in sorted(set(steps))
        }

        positions = np.arange(size)
        interleave = positions
        block_ids = np.zeros(size, np.int64)
        lcp = np.zeros(size, np.int32)
        for step in steps:
            extended, short_suffixes = extensions[step]
            keys = extended.take(interleave)
            # Suffixes shorter than the step reuse the slots of those that cannot be extended.
            free_slots = np.flatnonzero(keys < 0)
            keys[free_slots], block_ids[free_slots] = short_suffixes, 0
            payload = block_ids << row_bits
            payload |= keys & row_mask
            keys &= ~row_mask
            keys |= positions
            keys.sort()
            payload = payload.take(keys & row_mask)
            interleave = payload & row_mask
            is_block_start = run_start_mask(keys >> row_bits, payload >> row_bits)
            np.cumsum(is_block_start, out=block_ids)
            lcp += ~is_block_start * np.int32(step)
        return interleave, np.minimum(lcp, self.length[interleave])

    def _extensions(self, step: int, row_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix extended left by ``step`` (or -1), and those shorter than ``step``.

        Each suffix is encoded as its prefix sort key packed above its row index.
        """
        prefix_keys, lf_map = self._stride(step, 63 - row_bits)
        packed = prefix_keys << row_bits | np.arange(len(prefix_keys))
        return (
            np.where(self.start < step, -1, packed[lf_map]),
            packed[self.length < step],
        )

    def _stride(self, length: int, key_bits: int) -> _Stride:
        """Build and cache the stride for ``length`` symbols by composing two half-length ones."""
        if length not in self._strides:
            left = self._stride(length // 2, 31)
            right = self._stride(length - length // 2, 31)
            right_keys = np.empty_like(right.head)
            right_keys[left.longer] = right.head * (self.start >= length // 2)
            prefix_keys = left.head << int(right.head.max()).bit_length() | right_keys
            self._strides[length] = _Stride(prefix_keys, left.longer[right.longer])
        prefix_keys, lf_map = self._strides[length]
        if prefix_keys.max() >> key_bits:
            self._strides[length] = _Stride(factorize_keys(prefix_keys)[0], lf_map)
        return self._strides[length]
