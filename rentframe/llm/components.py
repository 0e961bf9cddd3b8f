"""Connected components of a graph with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.runtime import StepRunner

LINKS_IN_MEMORY = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its component's ``root``.

    The root is the smallest node in the component. Each iteration contracts every partition's edges
    into stars, merging roots that share a node, and then applies pointer jumping. Edges are
    partitioned by their larger endpoint, so a giant component never lands in a single task. The
    number of iterations is logarithmic in the component's diameter.
    """
    links = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    stars_runner = StepRunner()
    parents_runner = StepRunner()
    while True:
        by_node = links.repartition("node").sortWithinPartitions("node")
        stars = stars_runner.run(
            partial(by_node.mapInArrow, _contract_partition, "node bigint, root bigint")
        )
        parents = parents_runner.run(partial(_aggregate_parents, stars))
        # Both sides are materialised, so AQE can split partitions skewed by a high-degree root.
        joined = stars.join(parents, F.expr("root = child"), "left")
        if parents.filter("n_parents > 1").isEmpty() and joined.dropna().isEmpty():
            return stars
        links = joined.selectExpr("node", "coalesce(parent, root) AS root")


def _aggregate_parents(stars: DataFrame) -> DataFrame:
    by_child = stars.groupBy(F.col("node").alias("child"))
    return by_child.agg(F.min("root").alias("parent"), F.count("*").alias("n_parents"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_IN_MEMORY:
            stars = _contract_edges(pa.concat_batches(buffer))
            yield stars[:-1]
            # Carry the last node over, since its edges may continue in the next batch.
            buffer = [stars[-1:]]
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack(
        [column.to_numpy() for column in links.columns], dtype=np.int64
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[root]}).filter(
        nodes != nodes[root]
    )
