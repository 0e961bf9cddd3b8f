"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "shard",
    "rest",
    "size",
    "words",
    "score",
    "spans",
    "fingerprint",
    "label",
    "a b.c`",
]


def documents(spark, rows, extra_columns=CONFLICTING_COLUMNS):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    table = pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def pages(spark, rows):
    """Build a DataFrame from (page_id, url, html) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS text", "4 AS original"
    )


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def sample(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text of ``num_words`` words made of random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "ré", "su", "ßa", "no", "Li", "語", "po", "de", "an"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with duplicate texts and ids, overlaps, boilerplate, periodic and long texts, and nulls."""
    boilerplate = prose(1, 70)
    long_text = prose(2, 20_000)
    rows = [
        (100 + n, f"{prose(10 + n, n % 7)} {boilerplate} {prose(99 + n, 9)}")
        for n in range(40)
    ]
    rows += [(200 + n, prose(3, 80)) for n in range(20)]
    rows += [
        (300, long_text),
        (-5, long_text[9_001:31_000]),
        (301, long_text[40_000:41_000] + long_text[500:2_000]),
    ]
    rows += [
        (400, "a" * 3000),
        (401, "a" * 49),
        (402, "b" + "a" * 70),
        (403, "na " * 900),
    ]
    rows += [
        (404, "na\t" * 50),
        (405, "\0" * 60),
        (406, "\0" * 55 + "é"),
        (407, "\0" * 55 + "è"),
    ]
    rows += [
        (500, None),
        (501, ""),
        (502, " \n "),
        (503, prose(4, 60) + " " + prose(4, 60)),
    ]
    rows += [
        (600, prose(5, 90)),
        (600, prose(5, 90)),
        (None, prose(5, 90)),
        (None, prose(6, 90)),
    ]
    return rows


def flag_duplicate_positions(rows: list[tuple], window_size: int) -> list[list[bool]]:
    """For (doc_id, sequence) rows, flag positions in any window that also occurs under a lower doc_id."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, sequence)
        for doc_id, sequence in rows
    ]
    min_rank_by_window = {}
    for rank, sequence in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(sequence) - window_size + 1):
            min_rank_by_window.setdefault(sequence[start : start + window_size], rank)
    flags = []
    for rank, sequence in ranked:
        flags.append([False] * len(sequence))
        for start in range(len(sequence) - window_size + 1):
            if min_rank_by_window[sequence[start : start + window_size]] < rank:
                flags[-1][start : start + window_size] = [True] * window_size
    return flags


def flags_to_spans(flags: list[bool]) -> list[dict]:
    return [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer(b"\1+", bytes(flags))
    ]


def reference_simhash(weighted_terms) -> int:
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, 42), weight) for term, weight in weighted_terms
    ]
    total_weight = sum(weight for _, weight in weighted_hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2
        * sum(weight for term_hash, weight in weighted_hashes if term_hash >> bit & 1)
        > total_weight
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr)
    ):
        assert actual_row == expected_row


def reference_conversations(rows: list[tuple]) -> dict[int, tuple]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    ordered = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    return {
        conv_id: tuple(row[3:] for row in group)
        for conv_id, group in groupby(ordered, lambda row: row[0])
    }


def reference_trie(conversations: dict[int, tuple]) -> list[dict]:
    """Build a dict-based trie of conversation turns and return per-node statistics."""
    nodes = [
        {
            "children": {},
            "members": [],
            "ends": [],
            "depth": 0,
            "bytes": 0,
            "parent": None,
        }
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for turn in turns:
            if turn not in node["children"]:
                child_attrs = {
                    "depth": node["depth"] + 1,
                    "bytes": len(turn[1].encode()),
                    "parent": node,
                }
                nodes.append({"children": {}, "members": [], "ends": [], **child_attrs})
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    for node in reversed(nodes):
        children = node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = sum(child["saved"] for child in children)
        node["saved"] += (len(node["members"]) - 1) * node["bytes"]
    return [
        {
            "conv_id": node["members"][0],
            "depth": node["depth"],
            "parent_conv_id": node["parent"] and node["parent"]["members"][0],
            "n_convs": len(node["members"]),
            "n_children": len(node["children"]),
            "n_leaves": node["leaves"],
            "saved_tokens": node["saved"],
            "ends_sha256": sha256(",".join(map(str, node["ends"]))),
        }
        for node in nodes
        if conversations
    ]
