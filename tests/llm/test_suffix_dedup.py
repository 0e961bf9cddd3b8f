import os
from itertools import accumulate, compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentframe.llm import queries
from rentframe.llm.kernels.suffixes import BwtBatch, suffix_array
from rentframe.llm.kernels.words import to_bytes
from rentframe.llm.suffix_dedup import (
    find_repeated_bytes,
    remove_repeated_bytes,
    transform_blocks,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_corpus,
    flag_duplicate_positions,
    documents,
    prose,
    collect_rows,
    assert_rows_equal,
    sample,
    sha256,
    flags_to_spans,
)

STRINGS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5)


def brute_force(rows, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": flags_to_spans(flags),
            "kept": bytes(compress(data, (not flag for flag in flags))),
        }
        for (doc_id, data), flags in zip(
            encoded, flag_duplicate_positions(encoded, min_bytes)
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 2**30]), max_size=70), min_size=1, max_size=5
    )
)
def test_suffix_array_compares_suffixes_up_to_terminator(strings):
    symbols = [symbol for string in strings for symbol in [*string, 0]]
    expected = sorted(
        range(len(symbols)), key=lambda i: symbols[i : symbols.index(0, i)]
    )
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.sampled_from([1, 3, 10, 23]))
def test_merged_shard_bwts_match_bwt_of_all_strings(shards, stride):
    strings = [string for shard in shards for string in shard]
    blocks = transform_blocks(strings, np.array([0, *accumulate(map(len, shards))]))
    bwt_batch = BwtBatch(*to_bytes(blocks))
    rows, lcp_array = bwt_batch.merge(41, stride)

    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    expected_bwt = [i and strings[n][i - 1] + 1 for _, n, i in suffixes]
    assert bwt_batch.symbols[rows].tolist() == expected_bwt
    assert [*zip(bwt_batch.string[rows], bwt_batch.start[rows])] == [
        s[1:] for s in suffixes
    ]
    for lcp, previous, current in zip(lcp_array[1:], suffixes, suffixes[1:]):
        assert 0 <= len(os.path.commonprefix([previous[0], current[0]])) - lcp < stride


@pytest.mark.parametrize("min_bytes", [50, 13])
def test_edge_cases_match_brute_force_across_shards(spark, tiny_shards, min_bytes):
    rows = make_edge_case_corpus()
    result_df = find_repeated_bytes(documents(spark, rows), min_bytes).drop("text")
    assert_rows_equal(collect_rows(result_df), brute_force(rows, min_bytes))


def test_remove_repeated_bytes_preserves_columns_and_utf8_boundaries(spark):
    prefix = prose(1, 30)
    rows = [(1, prefix + "é"), (2, prefix + "è end"), (3, prefix), (4, None), (5, "")]
    actual = collect_rows(remove_repeated_bytes(documents(spark, rows)))
    expected = [(1, prefix + "é"), (2, " end"), (4, None), (5, "")]
    assert_rows_equal(
        actual,
        [
            {"doc_id": i, "text": t}
            | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
            for i, t in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_bytes(documents(spark, [])).count() == 0


def test_uses_bucketed_scans_without_leaking_catalog_tables(spark):
    tables_before = spark.catalog.listTables()
    result_df = find_repeated_bytes(documents(spark, [(1, "short")]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2
    assert spark.catalog.listTables() == tables_before


def test_repeated_bytes_query_matches_brute_force_on_sample_data(run, data_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]),
        }
        for row in brute_force(sample(data_dir, "documents", "doc_id", "text"), 50)
    ]
    assert_rows_equal(run(queries.repeated_bytes), expected)
