"""Vectorized byte-pair encoding (BPE) merges over batches of pre-tokens.

Vectorized merging is quadratic in sequence length, so each pre-token is split into short,
overlapping windows. A token sequence is a text's encoding if and only if every adjacent pair is
the encoding of its own text. Two windows can therefore be joined exactly at any shared token.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rentframe.llm.kernels.ragged import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

NO_MERGE = np.iinfo(np.int32).max

WINDOW_STRIDE = 40
WINDOW_OVERLAP = 24

_SYMBOLS_PER_BATCH = 1 << 16


class MergeRules(NamedTuple):
    """Sorted symbol ``pairs``, packed as ``left << 32 | right``, with ranks and merged symbols.

    The last rule is a sentinel that is larger than any pair.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank (``NO_MERGE`` if no rule matches) and merged symbol."""
        pairs = left << 32 | right
        rule = np.searchsorted(self.pairs, pairs)
        return (
            np.where(self.pairs[rule] == pairs, self.ranks[rule], NO_MERGE),
            self.merged[rule],
        )


def count_merged_symbols(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Count the symbols remaining in each non-empty pre-token after all merges are applied."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - WINDOW_OVERLAP - 1, 0) // WINDOW_STRIDE + 1
    parents = lengths_to_parent_indices(window_counts)
    starts = concat_ranges(0, window_counts) * WINDOW_STRIDE
    sizes = np.minimum(lengths[parents] - starts, WINDOW_STRIDE + WINDOW_OVERLAP)
    token_starts = []
    window_offsets = lengths_to_offsets(sizes)
    for batch in bounded_slices(sizes, _SYMBOLS_PER_BATCH):
        batch_symbols = symbols[
            concat_ranges(offsets[parents[batch]] + starts[batch], sizes[batch])
        ]
        token_starts.append(
            window_offsets[batch.start]
            + _apply_merges(batch_symbols, sizes[batch], rules)
        )
    boundaries = np.concatenate([*token_starts, window_offsets[-1:]])
    first_token = np.searchsorted(boundaries, window_offsets)
    first_window = lengths_to_offsets(window_counts)

    @cache
    def tokenize_window(content: bytes) -> np.ndarray:
        window = np.frombuffer(content, symbols.dtype).copy()
        return np.append(
            _apply_merges(window, np.array([len(window)]), rules), len(window)
        )

    counts = np.diff(first_token)[first_window[:-1]]
    shift = starts - window_offsets[:-1]
    for idx in np.flatnonzero(window_counts > 1):
        window_ids = range(first_window[idx], first_window[idx + 1])
        windows = [
            (boundaries[first_token[n] : first_token[n + 1] + 1] + shift[n]).tolist()
            for n in window_ids
        ]
        counts[idx] = (
            len(
                _merge_window_boundaries(
                    windows, symbols[offsets[idx] :], tokenize_window
                )
            )
            - 1
        )
    return counts


def _apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Apply BPE merges and return the token start positions. Overwrites ``symbols`` in place.

    Each iteration merges the lowest-ranked pair in every unfinished sequence, leftmost on ties.
    """
    is_token_start = np.ones(len(symbols), bool)
    positions = np.arange(len(symbols), dtype=np.int32)
    rank, merged = rules.look_up(symbols, np.roll(symbols, -1))
    sort_keys = rank << 32 | positions
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        sort_keys[offsets[1:] - 1] = NO_MERGE << 32
        min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
        can_merge = min_keys >> 32 < NO_MERGE
        left = min_keys[can_merge].astype(np.int32)
        idx = np.searchsorted(positions, left)

        symbols[left], is_token_start[positions[idx + 1]] = merged[left], False
        for first, second in ((idx - 1, idx), (idx, idx + 2)):
            first_pos = positions[first]
            second_pos = positions.take(second, mode="clip")
            rank, merged[first_pos] = rules.look_up(
                symbols[first_pos], symbols[second_pos]
            )
            sort_keys[first] = rank << 32 | first_pos
        keep = np.repeat(can_merge, lengths)
        keep[idx + 1] = False
        positions = positions[keep]
        sort_keys = sort_keys[keep]
        lengths = lengths[can_merge] - 1
    return np.flatnonzero(is_token_start)


def _merge_window_boundaries(
    windows: list[list[int]],
    symbols: np.ndarray,
    tokenize_window: Callable[[bytes], np.ndarray],
) -> list[int]:
    """Merge the token boundaries of a pre-token's overlapping windows.

    In periodic text, a window may be misaligned with the preceding tokens. It is then retokenized
    from one of their boundaries, backtracking further on each attempt.
    """
    boundaries = windows[0]
    for window in windows[1:]:
        idx = bisect_left(boundaries, window[0])
        while window[0] and not (
            shared := set(pairwise(boundaries[idx:])) & set(pairwise(window))
        ):
            idx = max(2 * idx - len(boundaries), 0)
            window = (
                boundaries[idx]
                + tokenize_window(symbols[boundaries[idx] : window[-1]].tobytes())
            ).tolist()
        splice_pos = window[0] and min(shared)[0]
        boundaries[bisect_left(boundaries, splice_pos) :] = window[
            window.index(splice_pos) :
        ]
    return boundaries
