"""A fitted random forest: predictions, feature importances and node table serialisation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentframe.kernels.arrays import matrix, matrix_to_list_array, vector
from rentframe.kernels.trees import LEAF, Tree, cumulative_mean_predictions
from rentframe.models.features import Encoder, Feature
from rentframe.models.presets import CATEGORICAL_FEATURES
from rentframe.runtime import create_small_dataframe

NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, "
    "train_rows bigint, leaf_rent double"
)


@dataclass(frozen=True)
class Forest:
    """Regression trees that reference features by encoder index and store rents in the leaves."""

    encoder: Encoder
    trees: Sequence[Tree]

    @classmethod
    def from_nodes(
        cls, nodes: Sequence[Row], categorical: Sequence[str] = CATEGORICAL_FEATURES
    ) -> Forest:
        """Rebuild a forest from its node table rows, for scoring on unscaled features."""
        names = sorted({node.feature for node in nodes} - {None})
        indices = {name: index for index, name in enumerate(names)} | {None: LEAF}
        sorted_nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_no))
        trees = []
        for _, group in groupby(sorted_nodes, key=lambda node: node.tree_no):
            fields = [
                (indices[node.feature], node.threshold, node.leaf_rent, 0)
                for node in group
            ]
            feature, *node_arrays = np.array(fields, float).T.copy()
            trees.append(Tree(feature.astype(np.int32), *node_arrays))
        return cls(
            Encoder(tuple(Feature.named(name, categorical) for name in names)), trees
        )

    def __len__(self) -> int:
        return len(self.trees)

    def __getitem__(self, tree_slice: slice) -> Forest:
        return Forest(self.encoder, self.trees[tree_slice])

    @property
    def depth(self) -> int:
        """The maximum tree depth, counted in splits from root to leaf."""
        return max(len(tree.levels()) for tree in self.trees) - 1

    def predict(self, leases: DataFrame) -> DataFrame:
        """Add the ``predicted`` rent, which is null where a numeric feature is missing."""
        prediction = self._mean_of_leaves(self.encoder.vector())
        return leases.withColumn(
            "predicted", F.when(self.encoder.is_complete(), prediction)
        )

    def predict_vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` rent to rows that already have ``features``."""
        return df.withColumn("predicted", self._mean_of_leaves("features"))

    def importances(self) -> dict[str, float]:
        """Return each feature's split gain, normalised per tree and averaged across trees."""
        totals = np.zeros(len(self.encoder.features))
        trees_with_gain = [tree for tree in self.trees if tree.gain.any()]
        for tree in trees_with_gain:
            is_split = tree.feature != LEAF
            np.add.at(
                totals, tree.feature[is_split], tree.gain[is_split] / tree.gain.sum()
            )
        return dict(
            zip(self.encoder.names, (totals / max(len(trees_with_gain), 1)).tolist())
        )

    def node_table(self, train_df: DataFrame) -> DataFrame:
        """Return one ``NODE_SCHEMA`` row per node, counting the ``train_df`` rows that reach it.

        Nodes are numbered by ``Tree.numbers``.
        """
        names = dict(enumerate(self.encoder.names))
        rows = (
            (tree_no, node_no, names.get(feature), *fields)
            for tree_no, (tree, counts) in enumerate(
                zip(self.trees, self._rows_per_node(train_df))
            )
            for node_no, feature, *fields in zip(
                tree.numbers().tolist(),
                tree.feature.tolist(),
                tree.cut,
                counts,
                tree.value,
            )
        )
        return create_small_dataframe(train_df.sparkSession, rows, NODE_SCHEMA)

    def _mean_of_leaves(self, features: Column | str) -> Column:
        trees = self.trees

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(cumulative_mean_predictions(matrix(batch), trees)[-1])

        return F.arrow_udf(predict_batch, "double")(features)

    def _rows_per_node(self, leases: DataFrame) -> list[np.ndarray]:
        trees = self.trees

        def find_leaves(batch: pa.Array) -> pa.Array:
            values = matrix(batch)
            return matrix_to_list_array(
                np.column_stack([tree.descend(values) for tree in trees])
            )

        leaves = F.posexplode(
            F.arrow_udf(find_leaves, "array<bigint>")(self.encoder.vector())
        )
        counts_df = (
            leases.select(leaves.alias("tree", "node")).groupBy("tree", "node").count()
        )
        leaf_counts = [np.zeros(len(tree.feature), np.int64) for tree in trees]
        for tree_id, columns in iter_trees(counts_df.toArrow()):
            leaf_counts[tree_id][columns["node"]] = columns["count"]
        return [tree.summed_upwards(counts) for tree, counts in zip(trees, leaf_counts)]


def iter_trees(node_table: pa.Table) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Group a node table by ``tree`` and yield each tree ID with its columns sorted by ``node``."""
    table = node_table.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree_ids, offsets = np.unique(vector(table["tree"]), return_index=True)
    columns = (np.split(vector(column), offsets[1:]) for column in table.columns)
    for tree_id, *tree_columns in zip(tree_ids.tolist(), *columns):
        yield tree_id, dict(zip(table.column_names, tree_columns))
