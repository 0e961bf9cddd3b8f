"""Bin packing within one group: a heuristic and a lower bound for evaluating its result."""

from __future__ import annotations

import numpy as np

from rentframe.llm.kernels.ragged import lengths_to_offsets

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin it fits in.

    Returns each item's bin ID, which is the index of the first item assigned to that bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function maps sizes so that items that fit in one bin still do, making the
    mapped total a valid bound. This tries the identity and the ``k``-step rounding functions with
    every threshold. Items below the threshold are ignored, and items that leave less free space
    than the threshold count as full bins.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    dual_feasible_fns = [(size, capacity)]
    for k in _ROUNDING_STEPS:
        steps, remainder = np.divmod((k + 1) * size, capacity)
        dual_feasible_fns.append(
            (np.where(remainder == 0, k * size, steps * capacity), k * capacity)
        )

    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    full_bins = len(sizes) - lengths_to_offsets(counts)[high]
    bound = 0
    for mapped_sizes, mapped_capacity in dual_feasible_fns:
        totals = lengths_to_offsets(counts * mapped_sizes)
        bound = max(
            bound, (full_bins - (totals[low] - totals[high]) // mapped_capacity).max()
        )
    return int(bound)
