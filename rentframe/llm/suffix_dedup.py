"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard sorts the suffixes of its candidate spans once and shuffles only their BWTs. Each bucket
merges its BWTs by refining their interleave, which also yields the longest common prefix (LCP) of
adjacent suffixes. Each interval of rows with a sufficiently long LCP represents one duplicate
substring, which is kept in the earliest document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentframe.llm.corpus import SPANS_TYPE
from rentframe.llm.kernels.ragged import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)
from rentframe.llm.kernels.stretches import CandidateSpans, Shard, Symbols, WindowConfig
from rentframe.llm.kernels.suffixes import BwtBatch, suffix_array
from rentframe.llm.kernels.words import from_bytes, to_bytes
from rentframe.llm.recurrence import (
    WindowMatches,
    DuplicateSpans,
    ShardedCorpus,
    restore_document_columns,
)

MIN_BYTES = 50

# Shorter n-grams match by chance; longer ones fragment the text into more spans.
_GRAM_SHARE = 0.56


def find_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find substrings of at least ``min_bytes`` that also occur in a document with a smaller ID.

    For each row, returns ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges, half-open),
    ``kept`` (the exact remaining bytes) and ``text`` (the remaining text, without partial UTF-8
    characters). Matches are evaluated on the original input and never cross document boundaries.

    Null text is treated as empty and stays null. Duplicates within a document or between rows with
    the same ID are preserved. Null IDs sort last. Texts are never truncated, and empty input
    returns an empty DataFrame.
    """
    return _deduplicate(docs, min_bytes).drop("rest")


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_bytes`` and drop documents that become empty."""
    return restore_document_columns(
        docs, _deduplicate(docs, min_bytes).filter("n_bytes = 0 OR text != ''")
    )


def _deduplicate(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = ShardedCorpus(
        docs, WindowConfig(_to_byte_symbols, min_bytes, round(min_bytes * _GRAM_SHARE))
    )
    duplicates = corpus.compare(corpus.deal(transform_blocks), _find_repeated_intervals)
    return corpus.finish(
        duplicates,
        _cut,
        f"n_bytes bigint, spans {SPANS_TYPE}, kept binary, text string",
    )


def _to_byte_symbols(texts: pa.ChunkedArray) -> Symbols:
    values, offsets = to_bytes(texts)
    data = values.tobytes()
    return Symbols(values, offsets, lambda start, end: data[start:end])


def transform_blocks(strings: list[bytes], offsets: np.ndarray) -> pa.Array:
    """Return the BWT of each block of UTF-8 strings, with every byte incremented by one."""
    # 0xFF never occurs in UTF-8, so it can safely wrap around to 0, the string terminator.
    symbols = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)
    block_offsets = np.append(0, np.flatnonzero(symbols == 0) + 1)[offsets]
    # Compact the alphabet to the bytes present so the initial sort covers more of each suffix.
    symbol_ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint8)
    suffixes = suffix_array(symbol_ranks[symbols])
    suffixes = suffixes[
        stable_argsort(lengths_to_parent_indices(np.diff(block_offsets))[suffixes])
    ]
    return from_bytes(symbols[suffixes - 1], block_offsets)


def _find_repeated_intervals(blocks: pa.Array, min_bytes: int) -> WindowMatches:
    transforms = BwtBatch(*to_bytes(blocks))
    rows, lcp = transforms.merge(min_bytes)
    has_min_length = transforms.length[rows] >= min_bytes
    rows = rows[has_min_length]
    lcp = lcp[has_min_length]
    interval_offsets = np.append(np.flatnonzero(lcp < min_bytes), len(rows))
    span_idx = transforms.string
    return WindowMatches(
        span_idx[rows], transforms.start[rows], interval_offsets, span_idx
    )


def _cut(
    shard: Shard, candidates: CandidateSpans, repeats: DuplicateSpans
) -> dict[str, pa.Array]:
    counts_by_span = np.bincount(
        repeats.number, minlength=len(candidates.distinct.start)
    )
    counts_by_original = counts_by_span[candidates.numbers]
    repeat_idx = stable_argsort(repeats.number)[
        concat_ranges(
            lengths_to_offsets(counts_by_span)[candidates.numbers], counts_by_original
        )
    ]
    base_offsets = np.repeat(candidates.originals.start, counts_by_original)
    spans = merge_spans(
        np.concatenate(
            [base_offsets + repeats.start[repeat_idx], candidates.copies.start]
        ),
        np.concatenate([base_offsets + repeats.end[repeat_idx], candidates.copies.end]),
        shard.symbols.offsets,
    )

    retained_bytes, texts = [], []
    for data, removed_spans in zip(
        shard.rows["text"].cast(pa.binary()).to_pylist(), spans.to_pylist()
    ):
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            None,
        ]
        parts = [
            (data or b"")[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        retained_bytes.append(b"".join(parts))
        text = "".join(part.decode(errors="ignore") for part in parts)
        texts.append(None if data is None else text)
    return {
        "n_bytes": np.diff(shard.symbols.offsets),
        "spans": spans,
        "kept": pa.array(retained_bytes, pa.binary()),
        "text": pa.array(texts, pa.string()),
    }
