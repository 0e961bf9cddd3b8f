"""Compute the mean label of each query's k nearest neighbours for multiple values of k at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import flatten_to_numpy, matrix_to_list_array, vector


def running_means(
    labels: pa.Array, distances: pa.Array, counts: Sequence[int]
) -> pa.Array:
    """Return each query's uniform and inverse-distance-weighted means for each k in ``counts``."""
    is_present = np.arange(max(counts)) < vector(labels.value_lengths())[:, None]
    label_matrix = np.zeros(is_present.shape)
    distance_matrix = np.full(is_present.shape, np.inf)
    label_matrix[is_present], distance_matrix[is_present] = flatten_to_numpy(
        labels
    ), flatten_to_numpy(distances)

    def cumulative_means(weights: np.ndarray) -> np.ndarray:
        return (label_matrix * weights).cumsum(axis=1) / weights.cumsum(axis=1)

    with np.errstate(divide="ignore", invalid="ignore"):
        exact_match_means = cumulative_means(distance_matrix == 0)
        weighted = np.where(
            np.isnan(exact_match_means),
            cumulative_means(1 / distance_matrix),
            exact_match_means,
        )
        stacked = np.stack([cumulative_means(is_present), weighted], axis=2)
    return matrix_to_list_array(
        stacked[:, np.array(counts) - 1].reshape(len(stacked), -1)
    )
