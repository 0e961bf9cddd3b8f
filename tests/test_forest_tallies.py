"""Tests for per-task memory use and computation during forest histogram aggregation."""

import numpy as np
import pyarrow as pa

from rentframe.kernels import histograms, trees
from rentframe.kernels.arrays import matrix_to_binary_array
from tests.memory import measure_peak_memory_mb


def make_record_batches(bins):
    ids = np.arange(len(bins))
    labels = np.random.default_rng(1).integers(0, 256, len(bins)).astype(float)
    packed_bins = matrix_to_binary_array(bins.astype(np.uint8))
    columns = {
        "id": ids,
        "fold": 0 * ids,
        "label": labels,
        "bins": packed_bins,
        "origin": 0 * ids,
    }
    return pa.table(columns).to_batches(10_000)


def make_root_growth(num_trees):
    configs = [
        trees.TreeConfig(trees.ABSOLUTE_ERROR, seed) for seed in range(num_trees)
    ]
    bins = trees.Bins([np.arange(255.0)] * 3, np.arange(256.0))
    initial_trees = dict.fromkeys(range(num_trees), trees.Tree.leaves(1))
    frontiers = dict.fromkeys(initial_trees, trees.Frontier(0, np.ones(1, np.int64)))
    return trees.GrowthState(configs, bins, 3, 1, initial_trees, frontiers)


def test_large_histogram_grid_is_fully_aggregated_in_bounded_memory():
    batches = make_record_batches(
        np.random.default_rng(2).integers(1, 256, (60_000, 3))
    )
    state = make_root_growth(60)
    weights = np.zeros(60)

    def accumulate_weights():
        for batch in histograms.tally(iter(batches), state):
            weights[batch["tree"][0].as_py()] += histograms.sum_histogram_batches(
                [batch]
            )[1].sum()

    assert measure_peak_memory_mb(accumulate_weights) < 50
    assert weights.tolist() == [
        4 * config.draws(np.arange(60_000)).sum() for config in state.plans
    ]


def test_adjacent_rows_with_equal_bins_share_one_tree_traversal(monkeypatch):
    traversal_sizes = []
    original_descend = trees.Tree.descend

    def spy_descend(tree, values):
        traversal_sizes.append(len(values))
        return original_descend(tree, values)

    monkeypatch.setattr(trees.Tree, "descend", spy_descend)
    rng = np.random.default_rng(3)
    [batch] = make_record_batches(rng.integers(0, 256, (50, 3)).repeat(100, axis=0))
    adjacent_result = histograms.sum_histogram_batches(
        histograms.tally([batch], make_root_growth(1))
    )
    assert traversal_sizes == [50]
    permuted_result = histograms.sum_histogram_batches(
        histograms.tally([batch.take(rng.permutation(5000))], make_root_growth(1))
    )
    assert np.array_equal(adjacent_result, permuted_result)


def test_batches_round_trip_through_few_packed_blocks():
    batches = make_record_batches(
        np.random.default_rng(4).integers(0, 256, (95_000, 3))
    )
    blocks = pa.Table.from_batches(
        histograms.packed_blocks(iter(batches))
    ).combine_chunks()
    assert len(blocks) == 3
    assert list(histograms.unpack_blocks(blocks.to_batches())) == batches
