"""Test top-k BM25 search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentframe.llm import lexical_search, queries
from rentframe.llm.kernels import nra
from rentframe.llm.kernels.ragged import lengths_to_offsets
from rentframe.llm.lexical_search import Bm25Params, LexicalIndex
from tests.llm.support import (
    make_edge_case_corpus,
    documents,
    prose,
    collect_rows,
    assert_rows_equal,
)


def make_items_df(spark, rows):
    df = spark.createDataFrame(rows, "item_id bigint, text string").coalesce(2)
    return df.selectExpr("*", "1 AS query", "2 AS term", "3 AS rank", "4 AS doc_id")


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower()))


def reference_search(docs, items, k=10, k1=8, b=75):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freq = Counter(term for _, terms in docs for term in terms)
    total_terms = sum(terms.total() for _, terms in docs)
    item_queries = {}
    hits = []
    for item_id, text in set(items):
        item_queries.setdefault(item_id, Counter()).update(count_terms(text))
    for item_id, query in item_queries.items():
        scored = []
        for doc_id, terms in docs:
            length_norm = 100 - b + b * terms.total() * len(docs) // total_terms
            score = sum(
                query[term]
                * math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
                for term in query.keys() & terms.keys()
            )
            scored.append((-score, doc_id is None, doc_id or 0))
        hits += [
            {
                "item_id": item_id,
                "rank": rank,
                "doc_id": None if is_null else doc_id,
                "score": -score,
            }
            for rank, (score, is_null, doc_id) in enumerate(sorted(scored)[:k], 1)
            if score
        ]
    return hits


def build_postings(impacts: np.ndarray) -> nra.Postings:
    """Build impact-sorted posting lists from a term-document matrix, where 0 means no posting."""
    order = np.argsort(-impacts, axis=1)
    sorted_impacts = np.take_along_axis(impacts, order, axis=1)
    offsets = lengths_to_offsets(np.count_nonzero(impacts, axis=1))
    return nra.Postings(
        order[sorted_impacts > 0],
        sorted_impacts[sorted_impacts > 0],
        offsets,
        impacts.shape[1],
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 15))
def test_top_k_documents_ties_and_scores_match_brute_force(seed, k, min_score):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(0, 4, rng.integers(1, [6, 60])) ** 2
    impacts[0, 0], weights = 1, rng.integers(1, 4, len(impacts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nra, "FIRST_READ", 1)
        result = nra.top_k(
            build_postings(impacts), np.arange(len(impacts)), weights, k, min_score
        )
    scores = weights @ impacts
    top_docs = [
        doc
        for doc in np.argsort(-scores, kind="stable")[:k]
        if scores[doc] >= min_score
    ]
    assert (result.doc.tolist(), result.score.tolist()) == (
        top_docs,
        scores[top_docs].tolist(),
    )


def test_top_k_terminates_early():
    impacts = np.random.default_rng(1).integers(1, 100, (3, 50_000))
    impacts[:, 700:710] += 1000
    result = nra.top_k(build_postings(impacts), np.arange(3), np.ones(3, np.int64), 10)
    assert sorted(result.doc) == list(range(700, 710))
    assert result.reads < impacts.size / 100


def test_benchmark_search_query_matches_duckdb_on_sample(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.execute(queries.BENCHMARK_SEARCH_SQL).fetchall()
    assert expected
    assert sorted(queries.benchmark_search(spark, data_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "shard_bytes, block_bytes", [(3000, 30_000), (1 << 24, 1 << 24)]
)
def test_edge_cases_across_shards_and_blocks(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", block_bytes)
    docs = make_edge_case_corpus() + [
        (700, "ÉCOLE K_9 İ"),
        (701, "école k-9 K"),
        (702, "?!"),
    ]
    docs += [
        (n, "very common copy") for n in random.Random(1).sample(range(1000, 2000), 900)
    ]
    items = [(n, prose(n, 12)) for n in range(1, 8)] + [
        (8, prose(2, 5000)),
        (9, "Common COPY"),
    ] * 2
    items += [
        (10, "École, k 9"),
        (11, "na na NA"),
        (12, None),
        (13, ""),
        (14, "unheard"),
    ]
    items += [(15, "école"), (15, "very"), (None, prose(5, 90)), (16, "K i̇")]
    index = LexicalIndex.build(documents(spark, docs))
    assert_rows_equal(
        collect_rows(index.search(make_items_df(spark, items))),
        reference_search(docs, items),
    )


def test_custom_bm25_parameters(spark):
    docs = [(n, prose(n, 5 + n)) for n in range(60)]
    items = [(1, prose(3, 9))]
    index = LexicalIndex.build(
        documents(spark, docs), Bm25Params(k1_tenths=12, b_percent=100)
    )
    result_df = index.search(make_items_df(spark, items), k=3)
    assert_rows_equal(
        collect_rows(result_df), reference_search(docs, items, 3, 12, 100)
    )


def test_length_normalisation_does_not_overflow_on_large_corpus():
    assert Bm25Params().damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (25 + 7_500_000)
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")], [(1, "word")]])
def test_empty_tables(spark, docs):
    index = LexicalIndex.build(documents(spark, docs))
    assert index.search(
        make_items_df(spark, [(1, "other")] if len(docs) != 1 else [])
    ).isEmpty()
