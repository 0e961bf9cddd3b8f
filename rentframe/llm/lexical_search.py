"""Top-k search with integer BM25 scores over impact-sorted shards, using the NRA algorithm.

The index is partitioned by document into shards of a few megabytes, each with its own posting
lists. This avoids skew from common terms, and neither texts nor postings are shuffled: only
document frequencies and each shard's top hits are. Scores use corpus-wide statistics.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N
documents with at least one term and L terms in total, a term with document frequency df has weight
``floor(1000 ln((2N + 2) / (2df + 1)))``. With term frequency tf in a document of n terms, its
impact is ``1e9 tf div (1000 tf + k1 m)``, where ``m = 100 - b + (b n N) div L``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels import nra
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from rentframe.llm.kernels.words import (
    ALPHANUMERIC,
    bounded_batches,
    count_words,
    split_words,
)
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise_as_table

DEFAULT_TOP_K = 10

SHARD_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 32 << 20

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHARD_SCHEMA = """doc_ids array<bigint>, terms array<binary>, frequencies array<int>,
    impacts array<int>, docs binary, grades binary"""


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 m`` for each document length. The intermediate product may exceed 64 bits."""
        scaled_lengths = (
            self.b_percent * doc_lengths.astype(object) * n_docs // max(n_terms, 1)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


DEFAULT_SCORING = Bm25Params()


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one row per shard, plus the number of documents that have terms.

    Each shard stores its ``doc_ids`` in ascending order and its ``terms`` with their document
    ``frequencies``. ``docs`` holds each term's posting list in descending impact order, and
    ``grades`` holds each posting's index into the shard's distinct ``impacts``.
    """

    shards: DataFrame
    n_docs: int

    @classmethod
    def build(
        cls, docs: DataFrame, params: Bm25Params = DEFAULT_SCORING
    ) -> LexicalIndex:
        """Index each row's full text as a document, including duplicates. Nulls have no terms."""
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        doc_lengths = texts.select("text").mapInArrow(_lengths, "n bigint")
        n_docs, n_terms = doc_lengths.selectExpr(
            "count_if(n > 0)", "coalesce(sum(n), 0)"
        ).first()
        damping = partial(params.damping, n_docs=n_docs, n_terms=n_terms)
        build_shards = partial(_shards, damping=damping, limit=SHARD_BYTES)
        return cls(
            materialise_as_table(
                texts.mapInArrow(build_shards, _SHARD_SCHEMA), large_rows=True
            ),
            n_docs,
        )

    def search(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top k documents per query. ``queries`` must have ``item_id`` and ``text``.

        The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``: weight times
        impact, summed over the query's terms, including repeats. Only positive scores are
        returned, so null, empty or out-of-vocabulary queries produce no rows, as does an empty
        corpus. Ties are broken by ``doc_id``, nulls last. A null ``item_id`` is a valid id.
        Duplicate rows count once, and different texts with the same id are merged into one query.

        Queries are broadcast in blocks based on their byte size; each block scans the index once.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_items, terms = self._weighted_terms(queries)
        total_bytes = terms.agg(F.sum(F.octet_length("term") + 24)).first()[0] or 0
        n_blocks = total_bytes // QUERY_BLOCK_BYTES + 1
        block_id = F.pmod(F.xxhash64("query"), n_blocks)
        hits = [self._search(terms.filter(block_id == i), k) for i in range(n_blocks)]
        order = F.desc("score"), F.asc_nulls_last("doc_id")
        return (
            reduce(DataFrame.union, hits)
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))
            )
            .filter(F.col("rank") <= k)
            .join(query_items, "query")
            .select("item_id", "rank", "doc_id", "score")
        )

    def _weighted_terms(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each item's ``query`` key, and terms with a positive ``weight`` (count * IDF)."""
        lowercased = F.translate(sanitize_text(), _UPPER, _UPPER.lower())
        term = F.explode(
            F.regexp_extract_all(lowercased, F.lit(_TERM), 0).cast("array<binary>")
        )
        keyed_queries = queries.select(
            "item_id", "text", F.to_json(F.struct("item_id")).alias("query")
        )
        query_terms = keyed_queries.distinct().select("query", term.alias("term"))
        query_terms = materialise_as_table(query_terms.groupBy("query", "term").count())

        doc_frequencies = self.shards.selectExpr(
            "inline(arrays_zip(terms, frequencies)) AS (term, df)"
        )
        idf = F.floor(1000 * F.ln((2.0 * self.n_docs + 2) / (2 * F.sum("df") + 1)))
        weights = (
            lookup_join(
                doc_frequencies,
                query_terms.select("term").distinct(),
                ["term"],
                "left_semi",
            )
            .groupBy("term")
            .agg(idf.alias("weight"))
            .filter("weight > 0")
        )
        terms = lookup_join(query_terms, weights, ["term"], "inner")
        terms = materialise_as_table(
            terms.selectExpr("query", "term", "count * weight AS weight")
        )
        return keyed_queries.select("query", "item_id").distinct(), terms

    def _search(self, terms: DataFrame, k: int) -> DataFrame:
        broadcast_terms = terms.sparkSession.sparkContext.broadcast(
            terms.toArrow().sort_by("query")
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _ShardSearcher(broadcast_terms.value, k)
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield searcher.hits(
                        {name: batch[name][row_idx] for name in batch.schema.names}
                    )

        hits = materialise_as_table(
            self.shards.mapInArrow(
                search_partition, "query string, doc_id bigint, score bigint"
            )
        )
        broadcast_terms.destroy()
        return hits


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, 1 << 20):
        yield pa.record_batch({"n": count_words(batch["text"], ALPHANUMERIC)})


def _shards(
    batches: Iterator[pa.RecordBatch], damping: partial, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, limit):
        batch = batch.sort_by("doc_id")
        words = split_words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
        if not len(words.ids):
            continue
        doc_lengths = np.diff(words.offsets)
        term_doc_keys, tf = np.unique_counts(
            words.ids.astype(np.int64) * len(batch)
            + lengths_to_parent_indices(doc_lengths)
        )
        term_idx, doc_idx = np.divmod(term_doc_keys, len(batch))
        impacts = pa.array(
            10**9 * tf // (1000 * tf + damping(doc_lengths)[doc_idx])
        ).dictionary_encode()
        impact_order = np.argsort(-impacts.dictionary.to_numpy())
        impact_rank = np.argsort(impact_order)[impacts.indices.to_numpy()]

        sorted_postings = np.sort(
            (term_idx * len(impact_order) + impact_rank) * len(batch) + doc_idx
        )
        term_rank_keys, doc_idx = np.divmod(sorted_postings, len(batch))
        array_columns = {
            "doc_ids": batch["doc_id"],
            "terms": words.vocabulary,
            "frequencies": np.bincount(term_idx).astype(np.int32),
            "impacts": impacts.dictionary.take(impact_order).cast(pa.int32()),
        }
        yield pa.record_batch(
            {
                name: ragged_to_arrow(values, [0, len(values)])
                for name, values in array_columns.items()
            }
            | {
                "docs": [doc_idx.astype(_smallest_index_dtype(batch)).tobytes()],
                "grades": [
                    (term_rank_keys % len(impact_order))
                    .astype(_smallest_index_dtype(impact_order))
                    .tobytes()
                ],
            }
        )


def _smallest_index_dtype(values: object) -> np.dtype:
    """Return the smallest little-endian unsigned dtype that can hold ``len(values)``."""
    return np.min_scalar_type(len(values)).newbyteorder("<")


class _ShardSearcher:
    """Runs a block of queries against successive shards.

    The task's running top-k scores are used to prune hits from later shards.
    """

    def __init__(self, terms: pa.Table, k: int):
        queries = terms["query"].combine_chunks().dictionary_encode()
        self.names = queries.dictionary
        self.offsets = run_offsets(queries.indices.to_numpy())
        self.terms = terms["term"].combine_chunks().dictionary_encode()
        self.weights = terms["weight"].to_numpy()
        self.k = k
        self.best = [np.zeros(0, np.int64)] * len(self.names)

    def hits(self, shard: dict[str, pa.Scalar]) -> pa.RecordBatch:
        """Return ``query``, ``doc_id`` and ``score`` for the shard's top-k candidates."""
        postings = self._postings(shard)
        term_ids = self.terms.indices.to_numpy()
        has_postings = np.diff(postings.offsets)[term_ids] > 0
        candidates = [np.zeros((3, 0), np.int64)]
        for query_idx, top_scores in enumerate(self.best):
            start, end = self.offsets[query_idx : query_idx + 2]
            if len(term_rows := start + np.flatnonzero(has_postings[start:end])):
                min_score = top_scores[0] if len(top_scores) == self.k else 1
                doc_idx, score, _ = nra.top_k(
                    postings,
                    term_ids[term_rows],
                    self.weights[term_rows],
                    self.k,
                    min_score,
                )
                self.best[query_idx] = np.sort(np.append(top_scores, score))[-self.k :]
                candidates.append(
                    np.stack([np.full(len(doc_idx), query_idx), doc_idx, score])
                )
        query_idx, doc_idx, score = np.concatenate(candidates, axis=1)
        doc_id = shard["doc_ids"].values.take(doc_idx)
        return pa.record_batch(
            {"query": self.names.take(query_idx), "doc_id": doc_id, "score": score}
        )

    def _postings(self, shard: dict[str, pa.Scalar]) -> nra.Postings:
        """Decode the shard's posting list for each query term. Unknown terms get an empty list."""
        doc_ids = shard["doc_ids"].values
        impacts = shard["impacts"].values.to_numpy()
        offsets = lengths_to_offsets(
            np.append(shard["frequencies"].values.to_numpy(), 0)
        )
        term_idx = pc.index_in(self.terms.dictionary, shard["terms"].values)
        term_idx = term_idx.fill_null(len(shard["terms"])).to_numpy()
        lengths = offsets[term_idx + 1] - offsets[term_idx]
        posting_idx = concat_ranges(offsets[term_idx], lengths)
        doc_idx = np.frombuffer(
            shard["docs"].as_buffer(), _smallest_index_dtype(doc_ids)
        )[posting_idx]
        impact_rank = np.frombuffer(
            shard["grades"].as_buffer(), _smallest_index_dtype(impacts)
        )[posting_idx]
        return nra.Postings(
            doc_idx.astype(np.intp),
            impacts[impact_rank],
            lengths_to_offsets(lengths),
            len(doc_ids),
        )
