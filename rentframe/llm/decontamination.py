"""Detect benchmark passages in training documents using one FM-index per shard.

Documents are never shuffled. Each task builds a word-level index over a few megabytes of text at a
time and locates benchmark windows by backward search. Windows whose hash matches no n-gram in the
shard are skipped, so the per-shard cost grows little with benchmark size. A benchmark too large to
broadcast is split into blocks. In that case the indexes are built once and materialised, and each
block scans the stored indexes instead of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import with_pushdown_barrier
from rentframe.llm.corpus import SPANS_TYPE, sanitize_text
from rentframe.llm.kernels.fm_index import FmIndex, build_index_arrays
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    run_start_mask,
    merge_spans,
    factorize_keys,
    lengths_to_parent_indices,
    concat_ranges,
)
from rentframe.llm.kernels.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    bounded_batches,
    from_bytes,
    split_words,
    to_bytes,
)
from rentframe.runtime import StepRunner, materialise_as_table, unique_name

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 32 << 20
WINDOWS_PER_SEARCH = 1 << 15

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_HITS_SCHEMA = f"doc_id bigint, text_hash bigint, n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
_SHARD_SCHEMA = "doc_id array<bigint>, text_hash array<bigint>, arrays binary"


class _Shard(NamedTuple):
    """A batch of tokenized documents and the arrays backing their FM-index."""

    doc_id: pa.Array
    text_hash: pa.Array
    words: TokenizedTexts
    arrays: dict[str, np.ndarray]


_ShardReader = Callable[[Iterator[pa.RecordBatch]], Iterator[_Shard]]


class _Windows(NamedTuple):
    """Benchmark windows of one ``length``, sorted by hash, with their start offsets.

    ``is_new`` is false for a window that duplicates the previous one. ``sieve`` is a bitmap over
    the low bits of the hashes, used as a prefilter to reject most non-matching hashes cheaply.
    """

    length: int
    hashes: np.ndarray
    start: np.ndarray
    is_new: np.ndarray
    sieve: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Find word n-gram overlap between documents and a ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (the merged matches to remove, as
    half-open word ranges), ``item_ids`` (sorted strings) and ``contaminated``: whether at least one
    word in ``words_per_hit`` is part of a match.

    Null and empty texts have no words and never match. Items with a null id still match but are
    omitted from ``item_ids``. Rows are deduplicated by id and text using null-safe equality.
    An empty benchmark produces no hits, and an empty ``docs`` produces no rows.
    """
    return _compute_contamination(docs, benchmark, window_words, words_per_hit).drop(
        "text_hash"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated; keep the rest unchanged."""
    report = _compute_contamination(docs, benchmark, window_words, words_per_hit)
    contaminated = materialise_as_table(
        report.filter("contaminated").select("doc_id", "text_hash")
    )
    return docs.join(
        contaminated, _document_join_condition(docs, contaminated), "left_anti"
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the ``spans`` reported by ``find_contamination`` from each text, keeping every row.

    Each word is removed with its trailing whitespace and punctuation. All other text is preserved
    verbatim, and null text stays null.
    """
    matched = _compute_contamination(
        docs, benchmark, window_words, WORDS_PER_HIT
    ).filter("n_hit > 0")
    hit_col = unique_name("hit")
    words_col = unique_name("words")
    hits = materialise_as_table(
        matched.select(
            F.struct("doc_id", "text_hash", "n_words", "spans").alias(hit_col)
        )
    )
    hit_text = F.when(F.col(hit_col).isNotNull(), sanitize_text())
    prefix = F.regexp_extract(hit_text, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(
        hit_text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    gaps = f"""zip_with(
        array_prepend({hit_col}.spans.end, 0L), array_append({hit_col}.spans.start, {hit_col}.n_words),
        (low, high) -> array_join(slice({words_col}, int(low) + 1, int(high - low)), ''))"""
    return (
        docs.join(hits, _document_join_condition(docs, hits[hit_col]), "left")
        .withColumn(words_col, with_pushdown_barrier(tokens))
        .withColumn(
            "text", F.coalesce(F.concat(prefix, F.array_join(F.expr(gaps), "")), "text")
        )
        .drop(hit_col, words_col)
    )


def _document_join_condition(docs: DataFrame, hits: DataFrame | Column) -> Column:
    same_text = F.xxhash64(docs["text"]) == hits["text_hash"]
    return docs["doc_id"].eqNullSafe(hits["doc_id"]) & same_text


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, words_per_hit: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    )
    per_document = (
        _find_hits(texts, benchmark, window_words)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            _collect_sorted("spans.start").alias("starts"),
            _collect_sorted("spans.end").alias("ends"),
            F.array_distinct(_collect_sorted("item_ids")).alias("item_ids"),
        )
    )
    # Merge spans: with starts and ends sorted, gaps occur where an end precedes the next start.
    merged_spans_expr = """zip_with(
        filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
        filter(ends, (`end`, i) -> i = size(ends) - 1 OR starts[i + 1] > `end`),
        (start, `end`) -> named_struct('start', start, 'end', `end`))"""
    return (
        per_document.withColumn("spans", F.expr(merged_spans_expr))
        .withColumn(
            "n_hit",
            F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "n_hit",
            "spans",
            "item_ids",
            "contaminated",
        )
    )


def _collect_sorted(array_col: str) -> Column:
    return F.sort_array(F.flatten(F.collect_set(array_col)))


def _find_hits(texts: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """Find benchmark matches, splitting the benchmark into blocks small enough to broadcast."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // BENCHMARK_BLOCK_BYTES + 1
    if n_blocks == 1:
        return _search(texts, _build_shards, items.toArrow(), window_words)

    def search_stored_indexes() -> DataFrame:
        shards = materialise_as_table(
            texts.mapInArrow(_serialize_shards, _SHARD_SCHEMA), large_rows=True
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        hits = (
            _search(shards, _deserialize_shards, block, window_words)
            for block in blocks
        )
        return reduce(DataFrame.union, hits)

    return StepRunner().run(search_stored_indexes)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for docs in bounded_batches(batches, SHARD_BYTES):
        words = _words(docs["text"])
        yield _Shard(docs["doc_id"], docs["text_hash"], words, _build_word_index(words))


def _build_word_index(words: TokenizedTexts) -> dict[str, np.ndarray]:
    return build_index_arrays(np.insert(words.ids + 1, words.offsets[1:], 0))


def _serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the texts and yield one ``_SHARD_SCHEMA`` row per shard."""
    for doc_id, text_hash, words, arrays in _build_shards(batches):
        buffer = BytesIO()
        offsets = np.array([0, len(doc_id)])
        vocabulary = dict(zip(("letters", "word_starts"), to_bytes(words.vocabulary)))
        np.savez(buffer, ids=words.ids, offsets=words.offsets, **vocabulary, **arrays)
        keys = {
            "doc_id": ragged_to_arrow(doc_id, offsets),
            "text_hash": ragged_to_arrow(text_hash, offsets),
        }
        yield pa.record_batch(keys | {"arrays": [buffer.getvalue()]})


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for doc_id, text_hash, payload in zip(*batch.columns):
            arrays = dict(np.load(BytesIO(payload.as_py())))
            vocabulary = from_bytes(arrays.pop("letters"), arrays.pop("word_starts"))
            words = TokenizedTexts(arrays.pop("ids"), arrays.pop("offsets"), vocabulary)
            yield _Shard(doc_id.values, text_hash.values, words, arrays)


def _search(
    df: DataFrame, read_shards: _ShardReader, block: pa.Table, window_words: int
) -> DataFrame:
    items = _words(block["text"])
    windows = [tuple(group) for group in _build_windows(items, window_words)]
    item_ids = block["item_id"].combine_chunks()
    broadcast_block = df.sparkSession.sparkContext.broadcast(
        (tuple(items), item_ids, windows)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, window_groups = broadcast_block.value
        search_args = (
            TokenizedTexts(*words),
            ids,
            [_Windows(*fields) for fields in window_groups],
        )
        for shard in read_shards(batches):
            matches = _search_shard(FmIndex(shard.arrays), shard.words, *search_args)
            yield pa.record_batch(
                {"doc_id": shard.doc_id, "text_hash": shard.text_hash} | matches
            )

    hits = materialise_as_table(df.mapInArrow(search_partition, _HITS_SCHEMA))
    broadcast_block.destroy()
    return hits


def _words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _rolling_hashes(words: TokenizedTexts, lengths: list[int]) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every word offset, for each of the ascending ``lengths``."""
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.ids]
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] * _HASH_BASE + word_hashes[length - 1 :]
        if length in lengths:
            yield hashes


def _build_windows(items: TokenizedTexts, window_words: int) -> Iterator[_Windows]:
    word_counts = np.diff(items.offsets)
    window_sizes = np.minimum(word_counts, window_words)
    lengths = np.unique(window_sizes[window_sizes > 0]).tolist()
    for length, hashes in zip(lengths, _rolling_hashes(items, lengths)):
        start = concat_ranges(
            items.offsets[:-1], (word_counts - length + 1) * (window_sizes == length)
        )
        start = start[np.argsort(hashes[start])]
        bitmap = np.zeros(max(2 << len(start).bit_length(), 1 << 16), bool)
        bitmap[hashes[start] & len(bitmap) - 1] = True
        is_new = reduce(
            np.logical_or, (run_start_mask(items.ids[start + i]) for i in range(length))
        )
        yield _Windows(length, hashes[start], start.astype(np.int32), is_new, bitmap)


def _iter_candidate_windows(
    docs: TokenizedTexts, windows: list[_Windows]
) -> Iterator[tuple[_Windows, np.ndarray]]:
    """Yield (window group, indices) batches for windows whose hash occurs in the documents."""
    for group, hashes in zip(
        windows, _rolling_hashes(docs, [w.length for w in windows])
    ):
        hashes = np.sort(
            hashes[group.sieve[hashes.view(np.int64) & len(group.sieve) - 1]]
        )
        first = np.searchsorted(group.hashes, hashes)
        is_match = (group.hashes.take(first, mode="clip") == hashes) & run_start_mask(
            hashes
        )
        counts = (
            np.searchsorted(group.hashes, hashes[is_match], "right") - first[is_match]
        )
        indices = concat_ranges(first[is_match], counts)
        for offset in range(0, len(indices), WINDOWS_PER_SEARCH):
            yield group, indices[offset : offset + WINDOWS_PER_SEARCH]


def _match_windows(
    index: FmIndex, docs: TokenizedTexts, items: TokenizedTexts, windows: list[_Windows]
) -> np.ndarray:
    """Return the item, length, first FM-index row and row count of each matching window."""
    matches = [np.zeros((4, 0), np.int64)]
    word_to_symbol = (
        pc.index_in(items.vocabulary, docs.vocabulary).fill_null(-1).to_numpy() + 1
    )
    for group, indices in _iter_candidate_windows(docs, windows):
        start, length = group.start[indices], group.length
        # Duplicate windows are adjacent, so search only the first of each run.
        is_new = np.append(True, group.is_new[indices[1:]])
        lengths = np.full(len(start), length)
        symbols = word_to_symbol[
            items.ids[start[is_new, None] + np.arange(length)]
        ].ravel()
        row_ranges = index.search(
            symbols, np.arange(0, len(symbols), length), lengths[is_new]
        )
        first_row, n_rows = np.stack(row_ranges)[:, np.cumsum(is_new) - 1]
        item = np.searchsorted(items.offsets, start, "right") - 1
        matches.append(np.stack([item, lengths, first_row, n_rows])[:, n_rows > 0])
    return np.concatenate(matches, axis=1)


def _search_shard(
    index: FmIndex,
    docs: TokenizedTexts,
    items: TokenizedTexts,
    item_ids: pa.Array,
    windows: list[_Windows],
) -> dict:
    offsets = docs.offsets + np.arange(len(docs.offsets))
    item, length, first_row, n_rows = _match_windows(index, docs, items, windows)

    # Deduplicate phrases shared by multiple items so that each is located only once.
    phrase_ids, first = factorize_keys(first_row << 32 | length)
    start = index.locate(concat_ranges(first_row[first], n_rows[first]))
    hit_phrase_ids = lengths_to_parent_indices(n_rows[first])
    phrase_docs = _distinct_rows(
        phrase=hit_phrase_ids, doc=np.searchsorted(offsets, start, "right") - 1
    )
    phrase_items = _distinct_rows(
        phrase=phrase_ids, item_id=item_ids.take(item)
    ).drop_null()
    pairs = phrase_docs.join(
        phrase_items, "phrase", join_type="inner", use_threads=False
    )
    pairs = _distinct_rows(doc=pairs["doc"], item_id=pairs["item_id"]).sort_by("doc")
    list_offsets = np.searchsorted(pairs["doc"].to_numpy(), np.arange(len(offsets)))
    return {
        "n_words": np.diff(docs.offsets),
        "spans": merge_spans(start, start + length[first][hit_phrase_ids], offsets),
        "item_ids": ragged_to_arrow(pairs["item_id"].combine_chunks(), list_offsets),
    }


def _distinct_rows(**columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
