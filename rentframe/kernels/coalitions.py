"""Build masked samples from a row and background rows to compute the row's Shapley values.

A Shapley value is a weighted sum of predictions on these samples, with model-independent weights.
For each background row, only the features that differ from the explained row matter. With
indicator features few differ, so all of their coalitions can usually be enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import to_list_array, matrix, matrix_to_list_array, vector


def _enumerate_coalitions(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all coalition masks and their per-feature Shapley weights."""
    masks = (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1 == 1
    weight_by_size = [
        1 / (n_features * math.comb(n_features - 1, k)) for k in range(n_features)
    ]
    n_other_members = masks.sum(axis=1, keepdims=True) - masks
    return masks, np.where(masks, 1, -1) * np.array(weight_by_size)[n_other_members]


def _sample_coalitions(
    n_features: int, budget: int, seed: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Sample coalition masks and weights from random permutations and their reverses."""
    rng = np.random.default_rng(seed)
    perms = [
        rng.permutation(n_features)
        for _ in range(max(budget // (2 * n_features + 2), 1))
    ]
    ranks = np.array(perms + [n_features - 1 - perm for perm in perms])[:, None, :]
    size = np.arange(n_features + 1)[None, :, None]
    weights = ((ranks == size - 1).astype(float) - (ranks == size)) / len(ranks)
    return (ranks < size).reshape(-1, n_features), weights.reshape(-1, n_features)


def _build_masked_samples(
    row: np.ndarray, background: np.ndarray, budget: int | None, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row's distinct masked samples against the background, and their summed weights.

    The weight matrix has one column per feature, then one for the row's own prediction and one
    for the mean background prediction.
    """
    n_features = len(row)
    samples = [row[None], background]
    weights = [
        np.zeros((1, n_features + 2)),
        np.zeros((len(background), n_features + 2)),
    ]
    weights[0][:, n_features], weights[1][:, n_features + 1] = len(background), 1
    for i, background_row in enumerate(background):
        diff_indices = np.flatnonzero(row != background_row)
        if budget is None or not len(diff_indices):
            masks, coalition_weights = _enumerate_coalitions(len(diff_indices))
        else:
            masks, coalition_weights = _sample_coalitions(
                len(diff_indices), budget, [seed, i]
            )
        samples.append(np.tile(background_row, (len(masks), 1)))
        samples[-1][:, diff_indices] = np.where(
            masks, row[diff_indices], background_row[diff_indices]
        )
        weights.append(np.zeros((len(masks), n_features + 2)))
        weights[-1][:, diff_indices] = coalition_weights

    samples = np.vstack(samples)
    weights = np.vstack(weights)
    order = np.lexsort(samples.T)
    samples, weights = samples[order], weights[order]
    group_starts = np.flatnonzero(
        np.r_[True, (samples[1:] != samples[:-1]).any(axis=1)]
    )
    return samples[group_starts], np.add.reduceat(weights, group_starts)


def blend_rows(
    batches: Iterator[pa.RecordBatch], size: int, budget: int | None, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield masked samples for each explained row against its background rows in ``others``.

    ``size`` is the total background size. Each sample lists its non-zero ``weights`` by ``slot``.
    """
    for batch in batches:
        records = zip(
            vector(batch["lease_id"]), matrix(batch["features"]), batch["others"]
        )
        for lease_id, row, flat_background in records:
            background = vector(flat_background.values).reshape(-1, len(row))
            samples, weights = _build_masked_samples(row, background, budget, seed)
            weights /= size
            sample, slot = np.nonzero(weights)
            entries = pa.StructArray.from_arrays(
                [slot, weights[sample, slot]], ["slot", "weight"]
            )
            yield pa.record_batch(
                {
                    "lease_id": np.full(len(samples), lease_id),
                    "features": matrix_to_list_array(samples),
                    "weights": to_list_array(
                        entries, np.count_nonzero(weights, axis=1)
                    ),
                }
            )
