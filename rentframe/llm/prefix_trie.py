"""Build a conversation prefix trie to measure the savings from training on shared prefixes once.

Each conversation is encoded as a key of fixed-width turn IDs. Keys are sorted into balanced range
partitions, so a very common prefix or conversation spans several partitions. Each block of a
partition is loaded into an adaptive radix tree, where byte depths at turn ID boundaries correspond
to trie nodes.

Only nodes on the path to a block's first or last key can have conversations in other blocks. Their
partial metrics are merged afterwards; all other nodes are fully computed within their block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.llm.conversation_keys import (
    ID_BYTES,
    SEGMENT_KEY,
    build_conversation_keys,
)
from rentframe.llm.kernels.radix_tree import RadixTree
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    arrow_to_ragged,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from rentframe.llm.kernels.words import bounded_batches
from rentframe.operators.joins import Lookup
from rentframe.runtime import materialise_as_table

BLOCK_TURNS = 1 << 18
SEGMENT_TURNS = 1 << 12

_PARTS_SCHEMA = """block bigint, prefix binary, parent_prefix binary, conv_id bigint, depth bigint,
    parent_conv_id bigint, n_bytes bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_bytes bigint, ends array<bigint>, is_tip boolean, segment bigint"""
_METRIC_COLUMNS = ["n_bytes", "n_convs", "n_children", "n_leaves", "saved_bytes"]

# Contributions of the subtree below a segment's last node to that node's metrics.
_DESCENDANT_METRIC_COLUMNS = ["more_children", "more_leaves", "more_saved"]


class PrefixTrie(NamedTuple):
    """A trie of conversation prefixes, with nodes keyed by ``(conv_id, depth)``.

    A node represents a prefix of ``depth`` turns; ``conv_id`` is the smallest ID with that prefix.

    ``nodes`` also contains ``parent_conv_id`` (null for the root, at depth 0), ``n_bytes`` (UTF-8
    size of the last turn's text), ``n_convs`` (conversations with the prefix) and ``n_children``.
    ``n_leaves`` and ``saved_bytes`` are aggregated over the node and its descendants.
    ``saved_bytes`` is the saving from keeping each node's text once, not once per conversation.

    ``ends`` lists the conversations that end at each node in ``conv_ids``, sorted ascending. Very
    long lists are split across multiple rows with non-overlapping ID ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by role and text, treating null as empty, and ordered by ``turn``, nulls
    first. Ties, including duplicate rows, are all kept and ordered deterministically by content.
    Rows with a null ``conv_id`` are ignored. A ``conv_id`` in ``conversations`` with no turns
    belongs only to the root. If there are no conversations, the trie has no root.
    Texts and conversations may be of any length.
    """
    short_keys, segments = build_conversation_keys(turns, conversations, SEGMENT_TURNS)
    if segments is None:
        return PrefixTrie(
            *(
                df.drop("segment")
                for df in _build_trie_from_keys(_init_subtree_stats(short_keys))
            )
        )

    segments = _with_subtree_stats(segments)
    head_trie = _build_trie_from_keys(
        _init_subtree_stats(short_keys).unionByName(segments.filter("segment = 0"))
    )
    tail_trie = _build_trie_from_keys(segments.filter("segment > 0"))
    # Each segment after the first starts with an ID for the previous segment's last node.
    segment_depth = F.col("depth") - 1
    depth = F.expr(f"segment * {SEGMENT_TURNS} + depth - 1")
    nodes = head_trie.nodes.union(
        tail_trie.nodes.filter(segment_depth > 0).withColumn("depth", depth)
    )
    ends = tail_trie.ends.filter(segment_depth < SEGMENT_TURNS).withColumn(
        "depth", depth
    )
    ends = head_trie.ends.filter(F.col("depth") < SEGMENT_TURNS).union(ends)
    return PrefixTrie(nodes.drop("segment"), ends.drop("segment"))


def hash_ending_conversations(ends: DataFrame) -> DataFrame:
    """Hash the comma-separated IDs of each node in ``PrefixTrie.ends`` into ``ends_sha256``.

    Partial SHA-256 digests cannot be merged, so each node's rows are hashed sequentially.
    """
    serialized_ids = ends.selectExpr(
        "conv_id",
        "depth",
        "conv_ids[0] AS lowest",
        "binary(array_join(conv_ids, ',')) AS listed",
    )
    sorted_ids = serialized_ids.repartition("conv_id", "depth").sortWithinPartitions(
        *serialized_ids.columns[:3]
    )
    return sorted_ids.mapInArrow(
        _hash_node_batches, "conv_id bigint, depth bigint, ends_sha256 string"
    )


def _init_subtree_stats(keys: DataFrame) -> DataFrame:
    return keys.withColumns(dict.fromkeys(_DESCENDANT_METRIC_COLUMNS, F.expr("0L")))


def _with_subtree_stats(segments: DataFrame) -> DataFrame:
    """Aggregate the subtree below each segment's last node and attribute it to one conversation.

    Summing these metrics along every conversation then counts each subtree once per ancestor.
    """
    subtree_roots = _build_trie_from_keys(
        _init_subtree_stats(segments.filter("segment > 0"))
    ).nodes.filter("depth = 1")
    contributions = subtree_roots.withColumn("segment", F.col("segment") - 1)
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    sums = (
        F.sum(F.expr(metric)).over(reverse_window)
        for metric in ("n_leaves - 1", "saved_bytes")
    )
    stats = segments.select(SEGMENT_KEY).join(contributions, SEGMENT_KEY, "left")
    stats = (
        stats.select(*SEGMENT_KEY, "n_children", *sums)
        .toDF(*SEGMENT_KEY, *_DESCENDANT_METRIC_COLUMNS)
        .fillna(0)
    )
    return materialise_as_table(segments.join(stats, SEGMENT_KEY), large_rows=True)


def _build_trie_from_keys(keys: DataFrame) -> PrefixTrie:
    """Build a trie from conversation keys, including each node's ``segment`` in both DataFrames."""
    sorted_keys = keys.repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id"
    )
    indexed_keys = sorted_keys.withColumn("place", F.monotonically_increasing_id())
    block_nodes = materialise_as_table(
        indexed_keys.mapInArrow(
            partial(_parts, block_bytes=BLOCK_TURNS * ID_BYTES), _PARTS_SCHEMA
        )
    )

    merged_nodes = materialise_as_table(
        _merge_partial_nodes(block_nodes.filter("prefix IS NOT NULL"))
    )
    min_id_lookup = Lookup(
        merged_nodes.selectExpr("prefix AS asked", "conv_id AS smallest"), ["asked"]
    )
    nodes = (
        block_nodes.filter("prefix IS NULL")
        .select(merged_nodes.columns)
        .union(merged_nodes)
    )
    parent_expr = "coalesce(smallest, parent_conv_id) AS parent_conv_id"
    nodes = min_id_lookup.join(nodes.withColumnRenamed("parent_prefix", "asked"))
    ends = min_id_lookup.join(
        block_nodes.filter("size(ends) > 0").withColumnRenamed("prefix", "asked")
    )
    ends = ends.withColumn("conv_id", F.coalesce("smallest", "conv_id"))
    return PrefixTrie(
        nodes.selectExpr("conv_id", "depth", parent_expr, *_METRIC_COLUMNS, "segment"),
        ends.selectExpr("conv_id", "depth", "ends AS conv_ids", "segment"),
    )


def _parts(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in bounded_batches(batches, block_bytes, "key"):
        yield _build_block_nodes(block)


class _RadixTreeNodes:
    """A block's radix tree nodes in key order, with the turn boundaries on each incoming edge.

    Keys are sorted, so each node covers ``n_convs`` consecutive rows starting at ``row``. Its
    incoming edge contains the trie nodes with ``top < depth <= bottom``; this range may be empty.
    """

    def __init__(self, keys: list[bytes]):
        tree = RadixTree()
        for row, key in enumerate(keys):
            tree.insert(key, row)
        nodes, parents = zip(*tree.walk())
        self.parent = np.array(parents)
        self.bottom = np.array([node.depth for node in nodes]) // ID_BYTES
        self.top = np.append(-1, self.bottom[self.parent[1:]])
        self.n_ends = np.array([len(node.values) for node in nodes])

        subtree_ends = list(range(1, len(nodes) + 1))
        self.above = list(parents)
        for idx in reversed(range(len(nodes))):
            subtree_ends[parents[idx]] = max(
                subtree_ends[parents[idx]], subtree_ends[idx]
            )
        self.after = np.array(subtree_ends)
        self.row, self.n_convs = lengths_to_offsets(self.n_ends)[
            :-1
        ], self.subtree_sums(self.n_ends)

        # Keys usually diverge within a turn ID, so the trie parent may be several radix nodes up.
        for idx in np.flatnonzero((self.top == self.bottom)[self.parent]).tolist():
            self.above[idx] = self.above[parents[idx]]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-node values over each subtree, which is contiguous in key order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.after] - prefix_sums[:-1]

    def smallest(self, row_values: np.ndarray) -> np.ndarray:
        """Return the minimum value over the rows in each node's subtree."""
        bounds = np.column_stack([self.row, self.row + self.n_convs]).ravel()
        return np.minimum.reduceat(np.append(row_values, 0), bounds)[::2]


def _build_block_nodes(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build one block's trie nodes, setting ``prefix`` on those that other blocks may share."""
    keys = block["key"].to_pylist()
    conv_ids = block["conv_id"].to_numpy()
    tree = _RadixTreeNodes(keys)
    edge_lengths = tree.bottom - tree.top
    radix_idx = lengths_to_parent_indices(edge_lengths)
    depth = concat_ranges(tree.top + 1, edge_lengths)
    edge_offsets = lengths_to_offsets(edge_lengths)

    parent = np.arange(len(depth)) - 1
    parent[edge_offsets[:-1][edge_lengths > 0]] = (
        edge_offsets[np.array(tree.above)[edge_lengths > 0] + 1] - 1
    )
    n_children = np.bincount(parent[1:], minlength=len(depth))

    turn_sizes, turn_offsets = arrow_to_ragged(block["sizes"])
    first_row = tree.row[radix_idx]
    n_convs = tree.n_convs[radix_idx]
    n_bytes = np.append(0, turn_sizes)[turn_offsets[first_row] + depth] * (depth > 0)
    ends_offsets = lengths_to_offsets(
        tree.n_ends[radix_idx] * (depth == tree.bottom[radix_idx])
    )
    cum_children, cum_leaves, cum_saved_bytes = (
        lengths_to_offsets(block[name].to_numpy())[ends_offsets]
        for name in _DESCENDANT_METRIC_COLUMNS
    )
    cum_leaves += lengths_to_offsets(n_children == 0)
    cum_saved_bytes += lengths_to_offsets((n_convs - 1) * n_bytes)
    subtree_ends = edge_offsets[tree.after[radix_idx]]

    prefix = np.full(len(depth), None)
    prefix[first_row == 0] = _prefix_digests(keys[0])
    prefix[first_row + n_convs == len(keys)] = _prefix_digests(keys[-1])
    prefix = pa.array(prefix, pa.binary())
    parent = pa.array(parent, mask=depth == 0)
    conv_id = pa.array(tree.smallest(conv_ids)[radix_idx])
    return pa.record_batch(
        {
            "block": pa.repeat(block["place"][0], len(depth)),
            "prefix": prefix,
            "parent_prefix": prefix.take(parent),
            "conv_id": conv_id,
            "depth": depth,
            "parent_conv_id": conv_id.take(parent),
            "n_bytes": n_bytes,
            "n_convs": n_convs,
            "n_children": n_children + np.diff(cum_children),
            "n_leaves": cum_leaves[subtree_ends] - cum_leaves[:-1],
            "saved_bytes": cum_saved_bytes[subtree_ends] - cum_saved_bytes[:-1],
            "ends": ragged_to_arrow(conv_ids, ends_offsets),
            "is_tip": n_children == 0,
            "segment": block["segment"].take(first_row),
        }
    )


def _prefix_digests(key: bytes) -> np.ndarray:
    """Hash each turn-aligned prefix of a key, empty prefix first. Digests match across blocks."""
    digests = [b""]
    for start in range(0, len(key), ID_BYTES):
        hash_input = digests[-1] + key[start : start + ID_BYTES]
        digests.append(hashlib.blake2b(hash_input, digest_size=ID_BYTES).digest())
    return np.array(digests, object)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial node metrics across blocks, correcting for double counting.

    Nodes shared with the previous block form a path from the root. The current block has counted
    each of them as a new child and its text as a first occurrence. If the path's last node had no
    children in the previous block, that block also counted one leaf too many.
    """
    was_leaf = F.lag("is_tip").over(Window.partitionBy("prefix").orderBy("block"))
    bottom_up_window = Window.partitionBy("block", "again").orderBy(F.desc("depth"))
    corrections = {
        "n_children": -(F.count("*").over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -F.max("was_tip").over(bottom_up_window).cast("long"),
        "saved_bytes": F.sum("n_bytes").over(bottom_up_window),
    }
    corrected_metrics = {
        name: F.col(name) + F.when(F.col("again"), correction).otherwise(0)
        for name, correction in corrections.items()
    }
    return (
        partial_nodes.withColumn("was_tip", was_leaf)
        .withColumn("again", F.col("was_tip").isNotNull())
        .withColumns(corrected_metrics)
        .groupBy("prefix", "parent_prefix", "depth", "n_bytes")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("conv_id", "parent_conv_id", "segment")
            ),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS[1:]),
        )
    )


def _hash_node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(hashers: dict) -> pa.RecordBatch:
        conv_id, depth = np.array(list(hashers), np.int64).T
        digests = [hasher.hexdigest() for hasher in hashers.values()]
        return pa.record_batch(
            {"conv_id": conv_id, "depth": depth, "ends_sha256": digests}
        )

    hashers = {}
    for batch in batches:
        node_keys = zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist())
        for node_key, serialized_ids in zip(node_keys, batch["listed"].to_pylist()):
            if node_key in hashers:
                hashers[node_key].update(b"," + serialized_ids)
            else:
                hashers[node_key] = hashlib.sha256(serialized_ids)
        if len(hashers) > 1:
            pending = hashers.popitem()
            yield to_record_batch(hashers)
            hashers = dict([pending])
    if hashers:
        yield to_record_batch(hashers)
