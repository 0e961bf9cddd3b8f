"""Test the conversation trie against a reference implementation. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rentframe.llm import prefix_trie, queries
from rentframe.llm.conversation_keys import build_conversation_keys
from rentframe.llm.kernels.radix_tree import RadixTree
from rentframe.llm.prefix_trie import build_prefix_trie
from tests.llm.support import (
    reference_conversations,
    reference_trie,
    collect_rows,
    assert_rows_equal,
    sample,
)


def make_turns_df(spark, rows):
    schema = pa.schema(
        dict(conv_id="int64", turn="int64", role="string", text="string")
    )
    turns = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = (
        f"1 AS {name}" for name in ("key", "step", "depth", "prefix", "n_convs")
    )
    return (
        spark.createDataFrame(turns)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )


def report(spark, rows):
    return collect_rows(
        queries.trie_report(build_prefix_trie(make_turns_df(spark, rows)))
    )


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 127, 128, 255]), max_size=7).map(bytes))
)
def test_tree_keeps_keys_in_order_and_compresses_paths(keys):
    tree = RadixTree()
    for index, key in enumerate(keys):
        tree.insert(key, index)
    nodes, parents = zip(*tree.walk())
    entries = [
        (node.key[: node.depth], index) for node in nodes for index in node.values
    ]
    assert entries == sorted(zip(keys, range(len(keys))))
    for node, parent in zip(nodes[1:], parents[1:]):
        assert node.values or len(node.children) > 1
        assert nodes[parent].children.get(node.key[nodes[parent].depth]) is node


def test_node_resizes_through_four_capacities():
    tree = RadixTree()
    order = random.Random(1).sample(range(256), 256)
    for count, byte in enumerate(order, 1):
        tree.insert(bytes([byte, 9]), byte)
        assert tree.root.children.capacity == min(
            n for n in (4, 16, 48, 256) if n >= count
        )
        assert [node.values[0] for node, _ in tree.walk() if node.values] == sorted(
            order[:count]
        )
        assert [b for b in order if tree.root.children.get(b)] == order[:count]


def test_shared_prefixes_query_matches_reference_on_sample(spark, data_dir):
    rows = sample(data_dir, "conversations", "conv_id", "turn", "role", "text")
    actual = collect_rows(queries.shared_prefixes(spark, data_dir))
    assert_rows_equal(actual, reference_trie(reference_conversations(rows)))


@pytest.mark.parametrize(
    "block_turns, segment_turns", [(1, 99), (40, 99), (1 << 18, 99), (9, 2)]
)
def test_shared_prefixes_and_duplicates_across_blocks(
    spark, monkeypatch, block_turns, segment_turns
):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", segment_turns)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", min(block_turns + 6, 9999)
    )
    rng, rows = random.Random(block_turns), []
    for conv_id in range(-20, 880):
        texts = rng.choices(["yes", "no", "é語", "", None], k=rng.randint(1, 5))
        texts = [["hello", "hi", "bye"], ["hello", *texts], [str(conv_id), *texts]][
            conv_id % 3
        ]
        texts = texts[: 1 if conv_id % 50 == 0 else None]
        rows += [
            (conv_id, n or None, "ua"[n % 2], text) for n, text in enumerate(texts)
        ]
    trie = build_prefix_trie(make_turns_df(session, rows))
    assert_rows_equal(
        collect_rows(queries.trie_report(trie)),
        reference_trie(reference_conversations(rows)),
    )
    assert max(len(row.conv_ids) for row in trie.ends.collect()) <= block_turns


def test_handles_long_conversations_long_texts_roles_and_duplicate_rows(spark):
    rows = [(c, n, "user", f"turn {n % 7}") for c in (0, 1, 2) for n in range(8191 + c)]
    rows += [
        (c, 0, "user", "é" * 1_000_000 + suffix)
        for c, suffix in ((3, "a"), (4, "a"), (5, "b"))
    ]
    rows += [
        (6, 0, "a:b", "c"),
        (7, 0, "a", "b:c"),
        (8, 0, None, None),
        (9, None, "", ""),
    ]
    rows += [(10, 0, "user", "twice")] * 2 + [(2**63 - 1, -4, "user", "twice")]
    actual = report(spark, [*rows, (None, 0, "user", "of no conversation")])
    assert_rows_equal(actual, reference_trie(reference_conversations(rows)))


def test_skewed_conversation_is_split_into_segments(spark):
    turns = spark.range(3000).selectExpr(
        "greatest(id - 2500, 0) AS conv_id", "id AS turn"
    )
    short_convs_df, segments_df = build_conversation_keys(
        turns.selectExpr("*", "'' role", "'' text"), None, 100
    )
    assert short_convs_df.count() == 499
    assert (
        sorted(len(row.sizes) for row in segments_df.collect()) == [2, 100] + [101] * 24
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (c, 0, "user", text)
        for c in range(9)
        for text in random.Random(c).sample("abcd", 4)
    ]
    assert sorted((node["depth"], node["n_convs"]) for node in report(spark, rows)) == [
        (depth, 9) for depth in range(5)
    ]


def test_empty_turns_table(spark):
    assert report(spark, []) == []
    conv_ids_df = spark.range(3).selectExpr("id % 2 AS conv_id")
    actual = collect_rows(
        queries.trie_report(build_prefix_trie(make_turns_df(spark, []), conv_ids_df))
    )
    assert actual == reference_trie({0: (), 1: ()})
