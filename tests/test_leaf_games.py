"""Tests for counting rows by the forest leaf conditions they fail, with few and many conditions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rentframe.kernels import leaf_games
from rentframe.kernels.arrays import matrix_to_list_array


def box(n_dims):
    return leaf_games.Leaf(
        7.0, np.arange(n_dims), np.full(n_dims, 0.05), np.full(n_dims, 0.95)
    )


def compute_miss_counts(points, leaves):
    batch = pa.record_batch({"features": matrix_to_list_array(points)})
    return pa.Table.from_batches(leaf_games.count_misses([batch], leaves))


@pytest.mark.parametrize(
    "sides", [0, 1, 8, 9, 16, 17, 33, leaf_games.MAX_LEAF_CONDITIONS]
)
def test_counts_rows_by_failed_condition_bitmask(sides):
    points = np.random.default_rng(1).random((300, 63))
    points[:20] = 0.5
    out_of_bounds = (points[:, :sides] <= 0.05) | (points[:, :sides] > 0.95)
    counts = compute_miss_counts(points, [box(sides)])
    expected = Counter((out_of_bounds @ (1 << np.arange(sides))).tolist())
    assert (
        dict(zip(counts["misses"].to_pylist(), counts["n_rows"].to_pylist()))
        == expected
    )

    predicted = 7.0 * ~out_of_bounds.any(axis=1)
    phi = leaf_games.sum_shapley_values(points, [box(sides)], counts) / len(points)
    assert phi.sum(axis=1) == pytest.approx(predicted - predicted.mean(), abs=1e-9)


def test_condition_shared_across_leaves_is_evaluated_once(monkeypatch):
    comparison_sizes = []

    class SpyArray(np.ndarray):
        def __le__(self, other):
            comparison_sizes.append(self.size)
            return np.asarray(self) <= other

    points = np.random.default_rng(2).random((100, 9))
    monkeypatch.setattr(leaf_games, "matrix", lambda _: points.view(SpyArray))
    compute_miss_counts(points, [box(9)] * 50)
    assert sum(comparison_sizes) == points.size
