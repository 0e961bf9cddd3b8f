"""Train random forests using squared error, Poisson deviance or absolute error.

MLlib splits on variance only, so trees are grown here level by level from histograms (Panda et al.
2009, "PLANET"). One pass over the data adds a level to every tree, across all criteria and folds
of a grid search. Rows are range-partitioned so that each task holds similar rows, which reach only
a few nodes, and shuffles only the histograms for those nodes.

Trees are stored sparsely, so depth is unlimited. A level with a large frontier takes several
passes, and each task finds the splits for a bounded batch of nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.kernels import histograms, trees
from rentframe.kernels.splits import find_best_splits
from rentframe.kernels.trees import (
    ABSOLUTE_ERROR,
    LEAF,
    NO_FOLD,
    POISSON,
    SQUARED_ERROR,
)
from rentframe.models.dataset import Dataset
from rentframe.models.forest import Forest, iter_trees
from rentframe.models.split import SEED
from rentframe.operators.ranking import exact_quantiles, quantile_arrays
from rentframe.operators.rows import validate_names
from rentframe.runtime import materialise, run_concurrently

# Listed in tie-break order. Friedman's criterion ranks splits exactly like squared error.
CRITERIA = {
    ABSOLUTE_ERROR: ABSOLUTE_ERROR,
    POISSON: POISSON,
    SQUARED_ERROR: SQUARED_ERROR,
    "friedman_mse": SQUARED_ERROR,
}
DEFAULT_TREES = 14

# Task sizing: the minimum number of (row, tree) pairs and the maximum number of rows per task.
MIN_PAIRS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000

# Rows sampled to pick partition boundaries. Affects partition balance, never the fitted trees.
SAMPLE_PER_TASK = 256

# Histograms are summed by tree aggregation; each task merges at most this many upstream tasks.
FAN_IN = 64

# Upper limits on frontier nodes per pass and histogram cells per batch.
NODES_PER_PASS = 1 << 17
CELLS_PER_BATCH = 1 << 23

_BLOCKS_SCHEMA = "size bigint, packed binary"
_HISTOGRAMS_SCHEMA = (
    "tree bigint, batch bigint, origin bigint, cells bigint, packed binary"
)
_SPLITS_SCHEMA = "tree bigint, node bigint, feature bigint, cut_bin bigint, gain double"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters shared by all trees. By default each node samples log2(n_features) features.

    Without a ``max_depth``, trees grow until no node can split.
    """

    max_depth: int | None = 9
    max_bins: int = 64
    features_per_node: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if (self.max_depth or 0) < 0 or self.max_bins < 1:
            raise ValueError(
                "max_depth must not be negative, and max_bins must be positive"
            )

    def plan(
        self, criterion: str, tree_id: int, holdout_fold: int = NO_FOLD
    ) -> trees.TreeConfig:
        """Build the config for one tree.

        The seed varies only with ``tree_id``, so smaller forests are prefixes of larger ones.
        """
        validate_names([criterion], list(CRITERIA))
        return trees.TreeConfig(
            CRITERIA[criterion], _derive_seed(self.seed, tree_id), holdout_fold
        )

    def draws(self, n_features: int) -> int:
        """Return the number of features to sample at each node."""
        return self.features_per_node or max(int(math.log2(n_features)), 1)


DEFAULT_SETTINGS = ForestSettings()


def fit_forest(
    data: Dataset,
    criterion: str = ABSOLUTE_ERROR,
    n_trees: int = DEFAULT_TREES,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> Forest:
    """Fit a random forest on the training rows of a dataset."""
    configs = [settings.plan(criterion, tree_id) for tree_id in range(n_trees)]
    return grow_trees(data, configs, F.lit(0), settings)


def grow_trees(
    data: Dataset,
    configs: Sequence[trees.TreeConfig],
    fold: Column,
    settings: ForestSettings,
) -> Forest:
    """Grow all configured trees together.

    A tree with an empty bootstrap sample, which can happen on tiny datasets, is reseeded and refit.
    """
    if not (data.split.train_rows and data.encoder.features):
        raise ValueError("a forest needs at least one training row and one feature")
    binned_rows = _BinnedRows(data, fold, len(configs), settings)
    while True:
        forest = binned_rows.grow(configs)
        empty_flags = [np.isnan(tree.value).all() for tree in forest.trees]
        if not any(empty_flags):
            return forest
        configs = [
            replace(config, seed=_derive_seed(config.seed)) if is_empty else config
            for config, is_empty in zip(configs, empty_flags)
        ]


def _derive_seed(*parts: int) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest())


def _learn_bins(data: Dataset, max_bins: int) -> trees.Bins:
    """Compute bin edges: exact quantiles for numerics and rent, the scaled zero for indicators."""
    numeric = data.encoder.keep(
        f.name for f in data.encoder.features if f.level is None
    )
    values = F.posexplode(F.array_append(numeric.vector(), F.col("rent")))
    quantiles_df = quantile_arrays(
        data.train.select(values.alias("position", "number")),
        ["position"],
        F.col("number"),
        np.linspace(0, 1, max_bins + 1),
        largest_group=data.split.train_rows,
    )
    *bin_edges, rent_edges = (
        np.unique(row.quantiles) for row in sorted(quantiles_df.collect())
    )
    numeric_cuts = {
        feature: edges[:-1] for feature, edges in zip(numeric.features, bin_edges)
    }
    default_cuts = {f: np.array([0 - f.low / f.span]) for f in data.encoder.features}
    return trees.Bins(list((default_cuts | numeric_cuts).values()), rent_edges)


def _batch_frontiers(
    frontiers: Mapping[int, trees.Frontier],
) -> Iterator[dict[int, trees.Frontier]]:
    """Yield the frontier nodes of all trees in batches of at most ``NODES_PER_PASS``."""
    batch, capacity = {}, NODES_PER_PASS
    for tree_id, rest in frontiers.items():
        while len(rest.numbers):
            batch[tree_id], rest = rest.part(0, capacity), rest.part(
                capacity, len(rest.numbers)
            )
            capacity -= len(batch[tree_id].numbers)
            if not capacity:
                yield batch
                batch, capacity = {}, NODES_PER_PASS
    if batch:
        yield batch


class _BinnedRows:
    """Training rows binned to 1-2 bytes per feature, materialised in blocks reused by each pass."""

    def __init__(
        self, data: Dataset, fold: Column, n_trees: int, settings: ForestSettings
    ):
        self.encoder = data.encoder
        self.settings = settings
        self.size = data.split.train_rows
        self.bins = bins = _learn_bins(data, settings.max_bins)
        parallelism = data.spark.sparkContext.defaultParallelism
        self.tasks = max(
            min(math.ceil(self.size * n_trees / MIN_PAIRS_PER_TASK), parallelism),
            math.ceil(self.size / MAX_ROWS_PER_TASK),
        )
        df = data.train.select(
            F.col("lease_id").alias("id"),
            fold.alias("fold"),
            F.col("rent").alias("label"),
            data.encoder.vector(),
        )
        boundaries = self._borders(df)

        def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                binned = bins.of_features(batch["features"])
                partition_ids = np.searchsorted(
                    boundaries, trees.sort_keys(binned, batch["id"])
                )
                binned_batch = batch.drop_columns("features").append_column(
                    "bins", binned
                )
                yield binned_batch.append_column(
                    "origin", pa.array(partition_ids, pa.int32())
                )

        new_fields = StructType.fromDDL("bins binary, origin int")
        binned_df = df.mapInArrow(
            bin_rows, StructType([*df.drop("features").schema, *new_fields])
        )
        sorted_df = binned_df.repartitionById(
            self.tasks, "origin"
        ).sortWithinPartitions("bins", "id")
        self.blocks = materialise(
            sorted_df.mapInArrow(histograms.packed_blocks, _BLOCKS_SCHEMA)
        )

    def _reduced(
        self, reducer: Callable, state: trees.GrowthState, schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to each partition in a single pass over the rows."""

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reducer(histograms.unpack_blocks(batches), state)

        return self.blocks.mapInArrow(reduce_partition, schema)

    def _borders(self, rows: DataFrame) -> np.ndarray:
        """Compute balanced range partition boundaries. Unlike Spark's, these are deterministic."""
        step = math.ceil(self.size / (self.tasks * SAMPLE_PER_TASK))
        sample = (
            rows.filter(f"xxhash64(id) % {step} = 0").toArrow()
            if self.tasks > 1
            else []
        )
        if not len(sample):
            return np.empty(0, "S1")
        keys = np.sort(
            trees.sort_keys(self.bins.of_features(sample["features"]), sample["id"])
        )
        return keys[np.arange(1, self.tasks) * len(keys) // self.tasks]

    def grow(self, configs: Sequence[trees.TreeConfig]) -> Forest:
        """Grow the trees level by level, then compute leaf values in a final pass."""
        fitted = {tree_id: trees.Tree.leaves(1) for tree_id in range(len(configs))}
        frontiers = dict.fromkeys(fitted, trees.Frontier(0, np.ones(1, np.int64)))
        depth = 0
        while frontiers and depth != self.settings.max_depth:
            states = (
                self._growth(configs, fitted, batch)
                for batch in _batch_frontiers(frontiers)
            )
            splits = pa.concat_tables(
                [self._best_splits(state).toArrow() for state in states]
            )
            parents, frontiers, depth = frontiers, {}, depth + 1
            for tree_id, columns in iter_trees(splits):
                heap_indices = parents[tree_id].numbers[
                    columns["node"] - parents[tree_id].start
                ]
                frontiers[tree_id] = trees.Frontier(
                    len(fitted[tree_id].cut), trees.child_heap_indices(heap_indices)
                )
                split_arrays = (
                    columns[name] for name in ("node", "feature", "cut_bin", "gain")
                )
                fitted[tree_id] = fitted[tree_id].with_splits(*split_arrays)

        leaf_dfs = self._leaves(
            replace(self._growth(configs, fitted, {}), trees=fitted)
        )
        for rents in run_concurrently(
            self.blocks.sparkSession, *(df.toArrow for df in leaf_dfs)
        ):
            for tree_id, columns in iter_trees(rents):
                fitted[tree_id].value[columns["node"]] = columns["rent"].clip(
                    *self.bins.label_marks[[0, -1]]
                )
        for tree in fitted.values():
            is_split = tree.feature != LEAF
            tree.cut[is_split] = self.bins.threshold(
                tree.feature[is_split], tree.cut[is_split].astype(int)
            )
        return Forest(self.encoder, list(fitted.values()))

    def _growth(
        self,
        configs: Sequence[trees.TreeConfig],
        fitted: Mapping[int, trees.Tree],
        frontiers: Mapping[int, trees.Frontier],
    ) -> trees.GrowthState:
        n_sampled = self.settings.draws(len(self.encoder.features))
        cells_per_node = self.bins.slots * max(map(self.bins.channels, configs))
        batch_size = max(CELLS_PER_BATCH // cells_per_node, 1)
        active_trees = {tree_id: fitted[tree_id] for tree_id in frontiers}
        return trees.GrowthState(
            configs, self.bins, n_sampled, batch_size, active_trees, frontiers
        )

    def _best_splits(self, state: trees.GrowthState) -> DataFrame:
        def select_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield find_best_splits(
                state,
                key[0].as_py(),
                key[1].as_py(),
                histograms.sum_histogram_batches(batches),
            )

        histograms_df = self._reduced(histograms.tally, state, _HISTOGRAMS_SCHEMA)
        n_partials = self.tasks
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            rekeyed_df = histograms_df.withColumn(
                "origin", F.col("origin") % n_partials
            )
            groups = rekeyed_df.groupBy("tree", "batch", "origin")
            histograms_df = groups.applyInArrow(
                histograms.add_group, _HISTOGRAMS_SCHEMA
            )
        return histograms_df.groupBy("tree", "batch").applyInArrow(
            select_splits, _SPLITS_SCHEMA
        )

    def _leaves(self, state: trees.GrowthState) -> Iterator[DataFrame]:
        """Yield DataFrames of leaf rents: the exact median or mean of each leaf's sampled rows."""
        leaf_keys = ["tree", "node"]
        if any(config.has_median_leaves for config in state.plans):
            schema = "tree bigint, node bigint, label double, weight bigint"
            labels_df = self._reduced(histograms.leaf_labels, state, schema)
            label, weight = F.col("label"), F.col("weight")
            yield exact_quantiles(
                labels_df, leaf_keys, label, {"rent": 0.5}, weight, self.size
            )
        if not all(config.has_median_leaves for config in state.plans):
            schema = "tree bigint, node bigint, total double, weight double"
            totals_df = self._reduced(histograms.leaf_totals, state, schema)
            yield totals_df.groupBy(*leaf_keys).agg(
                F.expr("sum(total) / sum(weight) AS rent")
            )
