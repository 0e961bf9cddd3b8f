"""Array-based decision trees: configuration, feature binning and traversal."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import (
    matrix,
    matrix_to_binary_array,
    unpack_binary_array,
    vector,
)

ABSOLUTE_ERROR = "absolute_error"
POISSON = "poisson"
SQUARED_ERROR = "squared_error"
NO_FOLD = -1
LEAF = -1

# Number of levels whose heap indices fit in 31 bits, with room to spare.
_HEAP_LEVELS = 30

_POISSON_STEPS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(16)]
)


def _hash_to_uniform(seed: int, values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom values in [0, 1) that are deterministic across retries.

    The constants are those of the SplitMix64 generator.
    """
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


@dataclass(frozen=True)
class TreeConfig:
    """Training settings for one tree: split criterion, random seed and held-out fold."""

    criterion: str
    seed: int
    held_out: int = NO_FOLD

    @property
    def has_median_leaves(self) -> bool:
        """Whether leaves predict the median label rather than the mean."""
        return self.criterion == ABSOLUTE_ERROR

    def draws(self, ids: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap sample count, drawn from Poisson(1)."""
        return np.searchsorted(_POISSON_STEPS, _hash_to_uniform(self.seed, ids))

    def feature_lots(self, nodes: np.ndarray, n_features: int) -> np.ndarray:
        """Return a random score per node and feature; the lowest-scoring features are sampled."""
        # Negate the inputs to avoid correlation with the bootstrap counts of matching row ids.
        return _hash_to_uniform(
            self.seed, -(nodes[:, None] * n_features + np.arange(n_features))
        )


class Bins:
    """Candidate split thresholds per feature, and representative values for quantizing labels.

    Histogram slot 0 holds the total over all rows, and every other slot holds one bin of one
    feature. A feature's lowest bin is derived from the total and has no slot, so zero-valued
    indicator features add no cost.
    """

    def __init__(self, thresholds: Sequence[np.ndarray], label_marks: np.ndarray):
        self.thresholds = thresholds
        self.label_marks = label_marks
        sizes = [len(edges) for edges in thresholds]
        self.slot_before = np.cumsum([0, *sizes[:-1]])
        self.slot_feature = np.repeat(np.arange(-1, len(sizes)), [1, *sizes])
        self.slots = len(self.slot_feature)
        self.bin_type = np.min_scalar_type(max(sizes))

    def of_features(self, features: pa.Array) -> pa.Array:
        """Map each feature value to its bin index: the number of thresholds below it."""
        values = matrix(features)
        columns = [
            np.searchsorted(edges, values[:, i])
            for i, edges in enumerate(self.thresholds)
        ]
        return matrix_to_binary_array(np.column_stack(columns).astype(self.bin_type))

    def of_labels(self, labels: np.ndarray) -> np.ndarray:
        """Map each label to the index of the nearest value in ``label_marks``."""
        return np.searchsorted(
            (self.label_marks[1:] + self.label_marks[:-1]) / 2, labels
        )

    def threshold(self, feature: np.ndarray, split_bin: np.ndarray) -> np.ndarray:
        """Return the inclusive upper edge of the given bin for each feature."""
        return np.concatenate(self.thresholds)[self.slot_before[feature] + split_bin]

    def channels(self, config: TreeConfig) -> int:
        """Return the number of histogram statistics stored per node and slot."""
        return len(self.label_marks) if config.has_median_leaves else 2


def sort_keys(bins: pa.Array, ids: pa.Array) -> np.ndarray:
    """Return byte-string keys that sort rows by their bins, breaking ties by id."""
    parts = unpack_binary_array(bins, np.uint8), vector(ids).astype(">i8").view(
        np.uint8
    )
    keys = np.hstack([part.reshape(len(ids), -1) for part in parts])
    return keys.view(f"S{keys.shape[1]}").ravel()


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays of nodes in breadth-first order.

    Nodes are identified by index. The children of the n-th internal node (zero-based) are at
    2n + 1 and 2n + 2, so no child pointers are stored. Values at or below ``cut`` go left.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(cls, count: int) -> Tree:
        """Create ``count`` leaf nodes with unset values."""
        nans = np.full(count, np.nan)
        return cls(np.full(count, LEAF, np.int32), nans, nans.copy(), np.zeros(count))

    def with_splits(
        self, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, gain: np.ndarray
    ) -> Tree:
        """Return a copy with the given last-level nodes split and their children appended."""
        new_tree = Tree(*map(np.append, self, Tree.leaves(2 * len(node))))
        new_tree.feature[node], new_tree.cut[node], new_tree.gain[node] = (
            feature,
            cut,
            gain,
        )
        return new_tree

    def levels(self) -> list[slice]:
        """Return the slice of node indices at each depth."""
        levels = [slice(0, 1)]
        while n_splits := np.count_nonzero(self.feature[levels[-1]] != LEAF):
            levels.append(slice(levels[-1].stop, levels[-1].stop + 2 * n_splits))
        return levels

    def numbers(self) -> np.ndarray:
        """Return heap indices (root 1, children 2n and 2n + 1), sequential from depth 30 on."""
        indices = [np.ones(1, np.int64)]
        levels = self.levels()
        for level in levels[: _HEAP_LEVELS - 1]:
            indices.append(child_heap_indices(indices[-1][self.feature[level] != LEAF]))
        n_deep_nodes = len(self.feature) - sum(map(len, indices))
        return np.concatenate([*indices, 2**_HEAP_LEVELS + np.arange(n_deep_nodes)])

    def summed_upwards(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``leaf_values`` over the leaves of each node's subtree."""
        sums, levels = leaf_values.copy(), self.levels()
        for level, children in reversed(list(zip(levels, levels[1:]))):
            sums[level][self.feature[level] != LEAF] = (
                sums[children].reshape(-1, 2).sum(axis=1)
            )
        return sums

    def descend(self, values: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf index for each row."""
        is_split = self.feature != LEAF
        left_child = np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
        )
        row_offsets = np.arange(len(values)) * values.shape[1]
        flat_values = values.ravel()
        node = np.zeros(len(values), np.int64)
        # Rows stay at a leaf: it is its own left child, and no value exceeds its NaN threshold.
        while ((split_feature := self.feature[node]) != LEAF).any():
            node = left_child[node] + (
                flat_values[row_offsets + split_feature] > self.cut[node]
            )
        return node


def child_heap_indices(parent_indices: np.ndarray) -> np.ndarray:
    """Return the heap indices of each node's children. Indices wrap around on 64-bit overflow."""
    return (2 * parent_indices[:, None] + np.arange(2)).ravel()


class Frontier(NamedTuple):
    """Contiguous nodes eligible for splitting: their start offset and their heap indices."""

    start: int
    numbers: np.ndarray

    def part(self, offset: int, count: int) -> Frontier:
        """Return up to ``count`` nodes starting at ``offset``."""
        return Frontier(self.start + offset, self.numbers[offset : offset + count])


@dataclass(frozen=True)
class GrowthState:
    """State for one training pass: trees that split on bins and their frontiers, by tree index.

    Nodes are assigned to tasks in batches of ``batch_nodes``.
    """

    plans: Sequence[TreeConfig]
    bins: Bins
    features_per_node: int
    batch_nodes: int
    trees: Mapping[int, Tree]
    frontiers: Mapping[int, Frontier]

    def within_draw(
        self, config: TreeConfig, nodes: np.ndarray, varies: np.ndarray
    ) -> np.ndarray:
        """Return a per-node mask of the features sampled until enough non-constant ones are found.

        A feature that varies in a subset of a node's rows also varies in the node, so a task that
        sees only its own partition still selects every feature the node will sample.
        """
        scores = config.feature_lots(nodes, varies.shape[1])
        kth = min(self.features_per_node, varies.shape[1]) - 1
        return scores <= np.partition(np.where(varies, scores, 1), kth)[:, kth, None]


def cumulative_mean_predictions(
    values: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Return each row's mean prediction over the first n trees, for every n."""
    predictions = np.array([tree.value[tree.descend(values)] for tree in trees])
    means = predictions.cumsum(axis=0) / np.arange(1, len(predictions) + 1)[:, None]
    return np.clip(means, predictions.min(axis=0), predictions.max(axis=0))
