"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch search.

The index consists of plain arrays that can be persisted and reloaded without sorting again.
Positions are 32-bit integers, which is sufficient for any string Spark can hold.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from rentframe.llm.kernels.ragged import lengths_to_offsets
from rentframe.llm.kernels.suffixes import suffix_array

SAMPLING_RATE = 16


def build_index_arrays(symbols: np.ndarray) -> dict[str, np.ndarray]:
    """Build the ``FmIndex`` arrays for concatenated, zero-terminated strings of positive symbols."""
    suffixes = suffix_array(symbols)
    bwt = symbols[suffixes - 1]
    counts = np.bincount(symbols)
    is_sampled = (suffixes % SAMPLING_RATE == 0) | (bwt == 0)
    samples = {"is_sampled": _pack_bits(is_sampled), "samples": suffixes[is_sampled]}
    return {"counts": counts} | samples | _build_wavelet_arrays(bwt, len(counts))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 - len(packed) % 4)).view("<u4")


def _build_wavelet_arrays(
    symbols: np.ndarray, alphabet_size: int
) -> dict[str, np.ndarray]:
    levels, zero_counts = [], []
    for level in range(alphabet_size.bit_length()):
        bits = symbols & 1 << level != 0
        zero_positions = np.flatnonzero(~bits)
        levels.append(_pack_bits(bits))
        zero_counts.append(len(zero_positions))
        symbols = symbols.take(np.concatenate([zero_positions, np.flatnonzero(bits)]))
    leaf_start = np.zeros(alphabet_size, np.int64)
    leaf_start[symbols[::-1]] = np.arange(len(symbols))[::-1]
    return {
        "levels": np.stack(levels),
        "zeros": np.array(zero_counts),
        "leaf_start": leaf_start,
    }


class RankBitVector:
    """A packed bit vector with a cumulative popcount per 32-bit word for rank queries."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[(positions >> 5).astype(np.intp)]
            >> (positions & 31).view(np.uint32)
            & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = (positions >> 5).astype(np.intp)
        mask = (1 << (positions & 31).view(np.uint32)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one level per bit, with zeros partitioned before ones."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._levels = list(
            zip(map(RankBitVector, arrays["levels"]), arrays["zeros"].tolist())
        )
        self._leaf_start = arrays["leaf_start"]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each symbol before its position. Symbols must exist in the tree."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            positions = _descend(bits, num_zeros, positions, symbols >> level & 1)
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int32)
        for level, (bits, num_zeros) in enumerate(self._levels):
            bit = bits[positions].astype(np.int32)
            symbols |= bit << level
            positions = _descend(bits, num_zeros, positions, bit)
        return symbols, positions - self._leaf_start[symbols]


def _descend(
    bits: RankBitVector, num_zeros: int, positions: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Map positions to the next level, using arithmetic to avoid branch mispredictions."""
    ones_before = bits.rank(positions)
    zeros_before = positions - ones_before
    return zeros_before + bit * (num_zeros + ones_before - zeros_before)


class FmIndex:
    """An FM-index over a collection of strings, loaded from ``build_index_arrays`` output."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._counts = arrays["counts"]
        self._smaller = lengths_to_offsets(self._counts)
        self._transform = WaveletTree(arrays)
        self._is_sampled = RankBitVector(arrays["is_sampled"])
        self._samples = arrays["samples"]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern, given as a slice of ``symbols``.

        Returns each pattern's first suffix array row and match count. Non-positive symbols never
        match.
        """
        low = np.zeros(len(starts), np.int32)
        high = np.full(len(starts), self._smaller[-1], np.int32)
        active, suffix_length = np.arange(len(starts)), 0
        while len(active):
            suffix_length += 1
            symbol = symbols[starts[active] + lengths[active] - suffix_length].astype(
                np.int32
            )
            is_known = (symbol > 0) & (symbol < len(self._counts))
            is_known[is_known] = self._counts[symbol[is_known]] > 0
            low[active[~is_known]] = high[active[~is_known]] = 0
            active = active[is_known]
            symbol = symbol[is_known]
            ranks = self._transform.rank(symbol, np.stack([low[active], high[active]]))
            low[active], high[active] = self._smaller[symbol] + ranks
            active = active[(ranks[0] < ranks[1]) & (lengths[active] > suffix_length)]
        return low.astype(np.int64), (high - low).astype(np.int64)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            rows = rows.astype(np.int32)
            found = self._is_sampled[rows]
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            symbols, ranks = self._transform.access(rows[~found])
            rows = self._smaller[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions
