"""Exact Shapley values of trees against background rows, computed per leaf (Lundberg et al. 2020).

A leaf is defined by a few feature range conditions, so each row reduces to a bitmask of the
conditions it fails. A hybrid of the explained row and a background row reaches the leaf if it takes
from the explained row every feature that the background row fails on, and none that the explained
row fails on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import coalesce_batches, matrix, vector
from rentframe.kernels.trees import LEAF, Tree

MAX_LEAF_CONDITIONS = 63

_BLOCK_ROWS = 40_000
_LEAVES_PER_BATCH = 256
_PAIRS_PER_BATCH = 1 << 21
_CONDITION_CACHE_SIZE = 256


class Leaf(NamedTuple):
    """A leaf's contribution to a prediction when its ``features`` are in ``(low, high]``."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _RowBlock:
    """A block of rows that caches condition results, since leaves share most conditions."""

    def __init__(self, features: np.ndarray):
        self.columns = features.T.copy()
        self._outside: dict[tuple[int, float, float], np.ndarray] = {}

    def misses(self, leaf: Leaf) -> np.ndarray:
        """Return each row's bitmask of failed conditions, in the smallest dtype that fits."""
        conditions = list(
            zip(leaf.features.tolist(), leaf.low.tolist(), leaf.high.tolist())
        )
        bitmasks = np.zeros(
            self.columns.shape[1], np.min_scalar_type((1 << len(conditions)) - 1)
        )
        if len(self._outside) > _CONDITION_CACHE_SIZE:
            self._outside.clear()
        for condition in reversed(conditions):
            if condition not in self._outside:
                values, low, high = self.columns[condition[0]], *condition[1:]
                self._outside[condition] = ((values <= low) | (values > high)).view(
                    np.uint8
                )
            bitmasks += bitmasks
            bitmasks |= self._outside[condition]
        return bitmasks


def _count_distinct_patterns(bitmasks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bit patterns and their counts. Only wide bitmasks require a sort."""
    if bitmasks.itemsize > 2:
        return np.unique(bitmasks.astype(np.int64), return_counts=True)
    counts = np.bincount(bitmasks)
    patterns = np.flatnonzero(counts)
    return patterns, counts[patterns]


def extract_leaves(trees: Sequence[Tree]) -> list[Leaf]:
    """Return the leaves of a forest, with values scaled to average over its trees."""
    leaves = []
    for tree in trees:
        node_bounds = [{}]
        for bounds, feature, threshold, value in zip(
            node_bounds, tree.feature.tolist(), tree.cut, tree.value
        ):
            if feature == LEAF:
                low, high = np.reshape(list(bounds.values()), (-1, 2)).T
                leaves.append(
                    Leaf(value / len(trees), np.array(list(bounds), int), low, high)
                )
            else:
                low, high = bounds.get(feature, (-math.inf, math.inf))
                node_bounds.append(bounds | {feature: (low, min(high, threshold))})
                node_bounds.append(bounds | {feature: (max(low, threshold), high)})
    return leaves


def count_misses(
    batches: Iterator[pa.RecordBatch], leaves: Sequence[Leaf]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's background rows by ``leaf`` and bitmask of failed conditions."""
    for block in coalesce_batches(batches, _BLOCK_ROWS):
        rows = _RowBlock(matrix(block["features"]))
        for start in range(0, len(leaves), _LEAVES_PER_BATCH):
            leaf_batch = leaves[start : start + _LEAVES_PER_BATCH]
            counts = [
                _count_distinct_patterns(rows.misses(leaf)) for leaf in leaf_batch
            ]
            leaf = start + np.repeat(
                np.arange(len(counts)), [len(entry[0]) for entry in counts]
            )
            yield pa.record_batch(
                [leaf, *np.hstack(counts)], ["leaf", "misses", "n_rows"]
            )


def sum_shapley_values(
    features: np.ndarray, leaves: Sequence[Leaf], counts: pa.Table
) -> np.ndarray:
    """Sum each row's Shapley values over the background rows. ``counts`` must be sorted by leaf."""
    rows = _RowBlock(features)
    weights = _shapley_weights(max(len(leaf.features) for leaf in leaves))
    leaf_ids, starts = np.unique(vector(counts["leaf"]), return_index=True)
    background_by_leaf = (
        np.split(vector(counts[name]), starts[1:]) for name in ("misses", "n_rows")
    )
    phi = np.zeros_like(rows.columns)
    for leaf_id, background, n_rows in zip(leaf_ids, *background_by_leaf):
        leaf = leaves[leaf_id]
        bitmasks = rows.misses(leaf)
        explained, _ = _count_distinct_patterns(bitmasks)
        chunks = np.array_split(
            explained, len(explained) * len(background) // _PAIRS_PER_BATCH + 1
        )
        bit_idx = np.arange(len(leaf.features))[:, None]
        values = np.hstack(
            [
                _compute_leaf_shapley_values(
                    chunk, background, n_rows, bit_idx, weights
                )
                for chunk in chunks
            ]
        )
        pattern_idx = _find_pattern_indices(bitmasks, explained)
        for feature, pattern_values in zip(leaf.features, leaf.value * values):
            phi[feature] += pattern_values.take(pattern_idx)
    return phi.T


def _find_pattern_indices(bitmasks: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return the index of each row's bitmask in the sorted distinct ``patterns``."""
    if bitmasks.itemsize > 2:
        return np.searchsorted(patterns, bitmasks.astype(np.int64))
    lookup = np.empty(patterns[-1] + 1, np.int64)
    lookup[patterns] = np.arange(len(patterns))
    return lookup.take(bitmasks)


def _shapley_weights(max_conditions: int) -> np.ndarray:
    """Tabulate the probability that a player is last among ``a`` players and precedes ``b`` others."""
    counts = range(max_conditions + 1)
    return np.array(
        [[a and 1 / (a * math.comb(a + b, a)) for b in counts] for a in counts]
    )


def _compute_leaf_shapley_values(
    explained: np.ndarray,
    background: np.ndarray,
    n_rows: np.ndarray,
    bit_idx: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the Shapley values of a leaf's indicator function by condition and explained pattern."""
    n_required = np.bitwise_count(background)[:, None]
    n_excluded = np.bitwise_count(explained)
    reachable = (background[:, None] & explained == 0) * n_rows[:, None]
    gains = (background >> bit_idx & 1).astype(float) @ (
        reachable * weights[n_required, n_excluded]
    )
    return gains - (explained >> bit_idx & 1) * (
        reachable * weights[n_excluded, n_required]
    ).sum(axis=0)
