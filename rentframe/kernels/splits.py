"""Find the best splits for one batch of a tree's frontier nodes from their histogram.

Splitting at a slot sends that bin and all higher bins of the same feature to the right child.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentframe.kernels.histograms import Histogram
from rentframe.kernels.trees import POISSON, Bins, GrowthState, TreeConfig


class _SplitCandidates(NamedTuple):
    """Candidate splits, each with the channel totals of the parent node and the right child."""

    node: np.ndarray
    slot: np.ndarray
    whole: np.ndarray
    right: np.ndarray


def find_best_splits(
    growth: GrowthState, tree: int, batch: int, histogram: Histogram
) -> pa.RecordBatch:
    """Return the split with the largest loss reduction for each splittable node."""
    config, bins = growth.plans[tree], growth.bins
    nodes = growth.frontiers[tree].part(batch * growth.batch_nodes, growth.batch_nodes)
    node, slot, parent, right = _candidates(growth, config, nodes.numbers, histogram)
    parent_loss = _loss(config, bins, parent)
    gain = np.maximum(
        parent_loss - _loss(config, bins, parent - right) - _loss(config, bins, right),
        0,
    )

    # Compare in single precision so that gains differing only by summation order are ties.
    order = np.lexsort((slot, -gain.astype(np.float32), node))
    best = order[np.unique(node[order], return_index=True)[1]]
    if config.has_median_leaves:
        best = best[parent_loss[best] > 0]
    feature = bins.slot_feature[slot[best]]
    return pa.record_batch(
        {
            "tree": np.full(len(best), tree),
            "node": node[best] + nodes.start,
            "feature": feature,
            "cut_bin": slot[best] - bins.slot_before[feature] - 1,
            "gain": gain[best],
        }
    )


def _candidates(
    growth: GrowthState, config: TreeConfig, node_ids: np.ndarray, histogram: Histogram
) -> _SplitCandidates:
    bins, (keys, values) = growth.bins, histogram
    cell, channel = np.divmod(keys, bins.channels(config))
    entry_weight = values if config.has_median_leaves else values * (channel == 0)
    slot_weight = np.bincount(cell, entry_weight, len(node_ids) * bins.slots).reshape(
        -1, bins.slots
    )

    # Densify only the node totals and the non-empty bins of sampled features, one row each.
    cell_mask = _sample_features(growth, config, node_ids, slot_weight)[
        :, bins.slot_feature
    ]
    cell_mask[:, 0] = True
    cell_mask &= slot_weight > 0
    node, slot = np.nonzero(cell_mask)
    cell_to_row = np.cumsum(cell_mask.ravel()) - 1
    entry_mask = cell_mask.ravel()[cell]
    channels = np.zeros((len(node), bins.channels(config)))
    channels[cell_to_row[cell[entry_mask]], channel[entry_mask]] = values[entry_mask]

    group_ids = node * (len(bins.thresholds) + 1) + bins.slot_feature[slot]
    has_left_rows = (
        _reverse_cumsum_by_group(slot_weight[node, slot], group_ids)
        < slot_weight[node, 0]
    )
    right = _reverse_cumsum_by_group(channels, group_ids)[has_left_rows]
    node = node[has_left_rows]
    slot = slot[has_left_rows]
    return _SplitCandidates(node, slot, channels[cell_to_row[node * bins.slots]], right)


def _reverse_cumsum_by_group(rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the reverse cumulative sum per group. ``group_ids`` must be sorted ascending."""
    cumulative = rows.cumsum(axis=0)
    return (
        cumulative[np.searchsorted(group_ids, group_ids, side="right") - 1]
        - cumulative
        + rows
    )


def _sample_features(
    growth: GrowthState,
    config: TreeConfig,
    node_ids: np.ndarray,
    slot_weight: np.ndarray,
) -> np.ndarray:
    """Sample each node's features from those that are not constant within the node."""
    n_features = len(growth.bins.thresholds)
    node, slot = np.nonzero((slot_weight > 0) & (slot_weight < slot_weight[:, :1]))
    varies = np.zeros((len(slot_weight), n_features), bool)
    varies[node, growth.bins.slot_feature[slot]] = True
    return varies & growth.within_draw(config, node_ids, varies)


def _loss(config: TreeConfig, bins: Bins, channels: np.ndarray) -> np.ndarray:
    """Return the loss for each set of rows, omitting a term that is unaffected by splitting."""
    if config.has_median_leaves:
        # Each gap between adjacent labels contributes its width times the smaller side's weight.
        cum_weight = channels.cumsum(axis=1)
        return np.minimum(cum_weight, cum_weight[:, -1:] - cum_weight)[
            :, :-1
        ] @ np.diff(bins.label_marks)
    weight, label_sum = channels.T
    if config.criterion == POISSON:
        return -2 * label_sum * np.log(np.maximum(label_sum / weight, 1e-300))
    return -label_sum * label_sum / weight
