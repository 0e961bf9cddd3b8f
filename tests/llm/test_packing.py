import random
import struct
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentframe.llm import pieces, queries
from rentframe.llm.corpus import read_tokenizer
from rentframe.llm.kernels.bins import best_fit_decreasing, bin_count_lower_bound
from rentframe.llm.packing import assemble_sequences, pack_pieces
from rentframe.runtime import create_small_dataframe
from tests.llm.support import (
    make_edge_case_corpus,
    documents,
    collect_rows,
    assert_rows_equal,
    sample,
)


def reference_chunks(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            packed = struct.pack(f"<{len(chunk)}I", *chunk)
            metadata = {"doc_id": doc_id, "piece": piece, "start": start}
            yield metadata | {"length": len(chunk), "ids": packed}


def count_valid_sequences(rows, capacity):
    """Return the sequence count after validating contiguity, capacity and per-group statistics."""
    sequence_lengths = defaultdict(int)
    groups = defaultdict(set)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        groups[row["pack_group"]].add(row["sequence_id"])
    assert max(sequence_lengths.values()) <= capacity
    for row in rows:
        assert (
            row["group_bound"]
            <= row["group_sequences"]
            == len(groups[row["pack_group"]])
        )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, monkeypatch, name):
    monkeypatch.setattr(pieces, "BATCH_BYTES", 2000)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 150)
    edge_case_text = (
        "It's<|endoftext|>ΟΔΟΣ é ́x\xa0y z \xa0 \x1c 12.5\r\n<|ENDOFTEXT|> 🙂"
    )
    rows = [*make_edge_case_corpus(), (900, edge_case_text)]
    pieces_df = pieces.tokenize_into_pieces(
        documents(spark, rows), read_tokenizer(name), 64
    )
    assert_rows_equal(collect_rows(pieces_df), list(reference_chunks(rows, name, 64)))


@settings(deadline=None, database=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=6))

    def count_next_fit_bins(ordered_sizes):
        n_bins = remaining = 0
        for size in ordered_sizes:
            n_bins, remaining = (
                (n_bins, remaining - size)
                if size <= remaining
                else (n_bins + 1, capacity - size)
            )
        return n_bins

    optimum = min(map(count_next_fit_bins, permutations(sizes)))
    bins = best_fit_decreasing(np.array(sizes), capacity)
    assert np.bincount(bins, sizes).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(sizes), capacity)
    assert sum(sizes) / capacity <= lower_bound <= optimum <= len(set(bins))


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.full(30, 35), 100) == 15
    assert bin_count_lower_bound(np.array([80] * 10 + [30] * 9), 100) == 13


def test_exchange_rounds_reduce_sequence_count_for_small_groups(spark):
    rng = random.Random(1)
    pieces_df = create_small_dataframe(
        spark, [[rng.randint(100, 600)] for _ in range(3000)], "length int"
    )
    baseline_count, count_with_exchanges = (
        count_valid_sequences(
            collect_rows(pack_pieces(pieces_df, 1000, 300, exchanges)), 1000
        )
        for exchanges in (0, 3)
    )
    assert count_with_exchanges < baseline_count


def test_handles_invalid_lengths_and_conflicting_columns(spark):
    rows = [[length, "x", "y"] for length in (5, 5, 5, 10, None, 0, 11)]
    pieces_df = create_small_dataframe(
        spark, rows, "length int, item string, sequence_id string"
    )
    packed = collect_rows(pack_pieces(pieces_df, 10))
    assert [row["item"] for row in packed] == ["x"] * 7
    assert {row["length"] for row in packed if row["sequence_id"] is None} == {
        None,
        0,
        11,
    }
    assert (
        count_valid_sequences([row for row in packed if row["offset"] is not None], 10)
        == 3
    )


def test_assembled_sequences_round_trip_to_pieces(spark):
    rows = make_edge_case_corpus()
    tokenizer_name = queries.PACKING_TOKENIZER
    pieces_df = pieces.tokenize_into_pieces(
        documents(spark, rows), read_tokenizer(tokenizer_name), 300
    )
    actual = []
    for sequence in collect_rows(assemble_sequences(pack_pieces(pieces_df, 300))):
        assert len(sequence["ids"]) == 4 * sequence["length"] <= 4 * 300
        byte_offsets = [4 * piece["offset"] for piece in sequence["pieces"]] + [None]
        for piece, start, end in zip(
            sequence["pieces"], byte_offsets, byte_offsets[1:]
        ):
            ids = sequence["ids"][start:end]
            actual.append(
                {"doc_id": piece["doc_id"], "piece": piece["piece"], "ids": ids}
            )
    expected = reference_chunks(rows, tokenizer_name, 300)
    assert_rows_equal(
        actual, [{key: piece[key] for key in actual[0]} for piece in expected]
    )


def test_empty_table(spark):
    tokenizer = read_tokenizer(queries.PACKING_TOKENIZER)
    packed_df = pack_pieces(
        pieces.tokenize_into_pieces(documents(spark, []), tokenizer)
    )
    assert packed_df.count() == assemble_sequences(packed_df).count() == 0


def test_packing_plan_query_matches_reference_on_sample(run, data_dir):
    docs = sample(data_dir, "documents", "doc_id", "text")
    expected = list(reference_chunks(docs, queries.PACKING_TOKENIZER, 2048))
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    rows = run(queries.packing_plan)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    lower_bound = bin_count_lower_bound(np.array([row["length"] for row in rows]), 2048)
    assert count_valid_sequences(rows, 2048) <= lower_bound * 1.002 + 1
