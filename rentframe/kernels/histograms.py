"""Aggregate a partition of binned training rows into the statistics needed to grow trees.

A histogram is a sparse pair of ``keys`` and ``values``. Each key encodes a node, a slot of
``trees.Bins`` and a channel. The channels are weight and weighted label or, for absolute error, the
weight in each label bin.

Rows should be sorted by their bins. Each block then reaches few nodes, which keeps its histograms
small, and rows with identical bins share one traversal per tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import coalesce_batches, unpack_binary_array, vector
from rentframe.kernels.trees import GrowthState, TreeConfig

_BLOCK_ROWS = 40_000

# A task flushes its buffered histograms early once they exceed this many cells.
_CELLS_PER_TASK = 500_000

# Keys are clustered, so they are aggregated in pages of 2**_PAGE_BITS keys.
_PAGE_BITS = 5

Histogram = tuple[np.ndarray, np.ndarray]


class _TrainingBlock:
    """A block of training rows, with ``bins`` stored once per run of identically binned rows."""

    def __init__(self, rows: pa.Table, bin_dtype: np.dtype):
        self.ids, self.folds, self.labels = (
            vector(rows[name]) for name in ("id", "fold", "label")
        )
        bins = unpack_binary_array(rows["bins"], bin_dtype).reshape(rows.num_rows, -1)
        is_run_start = np.append(True, (bins[1:] != bins[:-1]).any(axis=1))
        self.bins = bins[is_run_start]
        self.run = np.cumsum(is_run_start) - 1
        self.origin = rows["origin"][0].as_py()
        self._draws: dict[int, np.ndarray] = {}

    def weights(self, config: TreeConfig) -> np.ndarray:
        """Return a tree's row sample weights. Samples are cached by seed, shared across a grid."""
        if config.seed not in self._draws:
            self._draws[config.seed] = config.draws(self.ids).astype(np.int8)
        return self._draws[config.seed] * (self.folds != config.held_out)


def packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block into one binary value, which Spark transfers far faster than rows."""
    for rows in coalesce_batches(batches, _BLOCK_ROWS):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        payload = sink.getvalue()
        compressed = pa.compress(payload, "zstd", asbytes=True)
        yield pa.RecordBatch.from_pylist([{"size": payload.size, "packed": compressed}])


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of ``packed_blocks`` into rows, one block at a time."""
    for batch in batches:
        for size, compressed in zip(batch["size"].to_pylist(), batch["packed"]):
            yield from pa.ipc.open_stream(
                pa.decompress(compressed.as_buffer(), size, "zstd")
            )


def _blocks(
    batches: Iterator[pa.RecordBatch], growth: GrowthState
) -> Iterator[_TrainingBlock]:
    return (
        _TrainingBlock(rows, growth.bins.bin_type)
        for rows in coalesce_batches(batches, _BLOCK_ROWS)
    )


def _merge_histograms(histograms: Iterable[Histogram]) -> Histogram:
    """Sum values by key, using a direct bincount if the pages are dense and sorting otherwise."""
    keys, values = (np.concatenate(part) for part in zip(*histograms))
    page = keys >> _PAGE_BITS
    if page.max() < 32 * len(keys):
        is_used = np.zeros(page.max() + 1, bool)
        is_used[page] = True
        used_pages = np.flatnonzero(is_used)
        offsets = np.empty(len(is_used), np.int64)
        offsets[used_pages] = used_pages - np.arange(len(used_pages)) << _PAGE_BITS
        if len(used_pages) << _PAGE_BITS < 16 * len(keys):
            dense = np.bincount(keys - offsets[page], values)
            nonzero = np.flatnonzero(dense != 0)
            return nonzero + offsets[used_pages][nonzero >> _PAGE_BITS], dense[nonzero]
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values)


def _serialize_histogram(
    tree: int, batch: int, origin: int, histogram: Histogram
) -> pa.RecordBatch:
    """Serialize a histogram for the shuffle. Keys are delta-encoded for much better compression."""
    keys, values = histogram
    payload = np.diff(keys, prepend=0).tobytes() + values.tobytes()
    compressed = pa.compress(payload, "zstd", asbytes=True)
    row = {
        "tree": tree,
        "batch": batch,
        "origin": origin,
        "cells": len(keys),
        "packed": compressed,
    }
    return pa.RecordBatch.from_pylist([row])


def sum_histogram_batches(batches: Iterator[pa.RecordBatch]) -> Histogram:
    """Incrementally merge a stream of serialized histograms."""
    buffered = []
    for batch in batches:
        for n_cells, compressed in zip(batch["cells"].to_pylist(), batch["packed"]):
            payload = pa.decompress(compressed.as_buffer(), 16 * n_cells, "zstd")
            key_deltas, values = np.frombuffer(payload, np.int64).reshape(2, n_cells)
            buffered.append((key_deltas.cumsum(), values.view(np.float64)))
            if sum(len(keys) for keys, _ in buffered[1:]) > _CELLS_PER_TASK:
                buffered = [_merge_histograms(buffered)]
    return _merge_histograms(buffered)


def add_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the histograms that share a (tree, batch, origin) grouping key."""
    yield _serialize_histogram(
        *(part.as_py() for part in key), sum_histogram_batches(batches)
    )


def tally(
    batches: Iterator[pa.RecordBatch], growth: GrowthState
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into histograms per tree and batch of frontier nodes."""
    buffered: dict[tuple[int, int], Histogram] = {}
    for block in _blocks(batches, growth):
        for tree, cells in _cells(block, growth):
            key = tree, block.origin
            buffered[key] = _merge_histograms(
                [buffered[key], cells] if key in buffered else [cells]
            )
            if sum(len(keys) for keys, _ in buffered.values()) > _CELLS_PER_TASK:
                yield from _flush_histograms(buffered, growth)
    yield from _flush_histograms(buffered, growth)


def _flush_histograms(
    buffered: dict[tuple[int, int], Histogram], growth: GrowthState
) -> Iterator[pa.RecordBatch]:
    """Flush each buffered histogram as one row per node batch, with batch-relative node indices."""
    while buffered:
        (tree, origin), (keys, values) = buffered.popitem()
        stride = (
            growth.batch_nodes
            * growth.bins.slots
            * growth.bins.channels(growth.plans[tree])
        )
        for batch in range(keys[0] // stride, keys[-1] // stride + 1):
            start, stop = np.searchsorted(keys, [batch * stride, (batch + 1) * stride])
            if start < stop:
                batch_histogram = keys[start:stop] - batch * stride, values[start:stop]
                yield _serialize_histogram(tree, batch, origin, batch_histogram)


def _cells(
    block: _TrainingBlock, growth: GrowthState
) -> Iterator[tuple[int, Histogram]]:
    """Yield each tree's unaggregated histogram cells.

    A sampled row contributes to slot 0 and to its bin for each feature that its node may sample.
    """
    bins = growth.bins
    n_features = block.bins.shape[1]
    cell_run, feature = np.nonzero(block.bins)
    slot = bins.slot_before[feature] + block.bins[cell_run, feature]
    n_label_bins = len(bins.label_marks)
    group_keys, group_idx = np.unique_inverse(
        block.run * n_label_bins + bins.of_labels(block.labels)
    )
    group_run, group_label_bin = np.divmod(group_keys, n_label_bins)
    for tree, frontier in growth.frontiers.items():
        config = growth.plans[tree]
        row_weight = block.weights(config).astype(float)
        run_weight = np.bincount(block.run, row_weight)
        runs = np.flatnonzero(run_weight > 0)
        node = np.full(len(run_weight), -1)
        node[runs] = (
            growth.trees[tree].descend(block.bins.take(runs, axis=0)) - frontier.start
        )
        in_frontier = (node >= 0) & (node < len(frontier.numbers))
        if not len(runs := np.flatnonzero(in_frontier)):
            continue

        # Allocate only for the nodes this block reaches, regardless of the frontier's width.
        sizes = np.bincount(node[runs])
        reached = np.flatnonzero(sizes)
        cells = np.flatnonzero(in_frontier[cell_run])
        pair_idx = (np.cumsum(sizes > 0) - 1)[
            node[cell_run[cells]]
        ] * n_features + feature[cells]
        varies = _varies(sizes[reached], n_features, pair_idx, slot[cells])
        cells = cells[
            growth.within_draw(config, frontier.numbers[reached], varies).ravel()[
                pair_idx
            ]
        ]

        run = np.concatenate([cell_run[cells], runs])
        keys = (
            node[run] * bins.slots + np.append(slot[cells], 0 * runs)
        ) * bins.channels(config)
        if config.has_median_leaves:
            group_weight = np.bincount(group_idx, row_weight)
            sampled = np.flatnonzero(group_weight > 0)
            counts, indices = _stretches(np.bincount(group_run[sampled]), run)
            yield tree, (
                keys.repeat(counts) + group_label_bin[sampled][indices],
                group_weight[sampled][indices],
            )
        else:
            label_sum = np.bincount(block.run, row_weight * block.labels)
            yield tree, (
                np.append(keys, keys + 1),
                np.append(run_weight[run], label_sum[run]),
            )


def _stretches(
    sizes: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given contiguous segment sizes, return the selected segments' sizes and element indices."""
    counts = sizes[selected]
    ends = np.cumsum(counts)
    return counts, np.arange(ends[-1]) + (np.cumsum(sizes)[selected] - ends).repeat(
        counts
    )


def _varies(
    sizes: np.ndarray, n_features: int, pair_idx: np.ndarray, slot: np.ndarray
) -> np.ndarray:
    """Return a mask of the (node, feature) pairs whose rows span multiple bins, including bin 0."""
    nonzero_counts = np.bincount(pair_idx, minlength=len(sizes) * n_features)
    varies = (nonzero_counts > 0) & (nonzero_counts < sizes.repeat(n_features))
    reference_slot = np.empty(len(nonzero_counts), slot.dtype)
    reference_slot[pair_idx] = slot
    varies[pair_idx[reference_slot[pair_idx] != slot]] = True
    return varies.reshape(-1, n_features)


def _iter_sampled_rows(
    block: _TrainingBlock, growth: GrowthState, median_leaves: bool
) -> Iterator[tuple]:
    """Yield (tree id, sampled rows, leaves, weights) for each tree matching ``median_leaves``."""
    for tree_id, tree in growth.trees.items():
        if growth.plans[tree_id].has_median_leaves == median_leaves:
            weight = block.weights(growth.plans[tree_id])
            if len(rows := np.flatnonzero(weight)):
                yield tree_id, rows, tree.descend(block.bins)[block.run[rows]], weight[
                    rows
                ]


def leaf_labels(
    batches: Iterator[pa.RecordBatch], growth: GrowthState
) -> Iterator[pa.RecordBatch]:
    """Yield the total weight per leaf and label for trees that predict the median."""
    for block in _blocks(batches, growth):
        labels, label_codes = np.unique(block.labels, return_inverse=True)
        for tree, rows, leaf, weight in _iter_sampled_rows(
            block, growth, median_leaves=True
        ):
            keys, weights = _merge_histograms(
                [(leaf * len(labels) + label_codes[rows], weight)]
            )
            node, label_idx = np.divmod(keys, len(labels))
            yield pa.record_batch(
                [
                    np.full(len(keys), tree),
                    node,
                    labels[label_idx],
                    weights.astype(np.int64),
                ],
                ["tree", "node", "label", "weight"],
            )


def leaf_totals(
    batches: Iterator[pa.RecordBatch], growth: GrowthState
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted label sum and total weight per leaf for trees that predict the mean."""
    for block in _blocks(batches, growth):
        for tree, rows, leaf, weight in _iter_sampled_rows(
            block, growth, median_leaves=False
        ):
            node = np.unique(leaf)
            label_sums = np.bincount(leaf, weight * block.labels[rows])[node]
            yield pa.record_batch(
                [
                    np.full(len(node), tree),
                    node,
                    label_sums,
                    np.bincount(leaf, weight)[node],
                ],
                ["tree", "node", "total", "weight"],
            )
