"""Exact passage-level deduplication using Aho-Corasick automata.

Candidate passages are shuffled into buckets and compared word by word to confirm duplicates.
Each shard then compiles its confirmed phrases into automata of bounded size and streams all its
documents through them, so the work per document doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rentframe.llm.corpus import SPANS_TYPE
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    bounded_slices,
    merge_spans,
    factorize_keys,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from rentframe.llm.kernels.stretches import CandidateSpans, Shard, Symbols, WindowConfig
from rentframe.llm.kernels.words import (
    NOT_WHITE_SPACE,
    TokenizedTexts,
    from_bytes,
    split_words,
    to_bytes,
)
from rentframe.llm.recurrence import (
    WindowMatches,
    DuplicateSpans,
    ShardedCorpus,
    restore_document_columns,
)

MIN_WORDS = 50
AUTOMATON_STATES = 1 << 20

_GRAM_WORDS = 25
_DIGIT_BITS = 6


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find every run of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. For each row, returns
    ``doc_id``, ``n_words``, ``spans`` (the maximal removed runs, as half-open word ranges) and
    ``text`` (the remaining words, joined by single spaces). Runs are matched against the original
    input and never cross document boundaries.

    A null text has no words and stays null. Duplicates within a document, or between rows with
    the same id, are kept. Null ids sort last. Texts are never truncated, and empty input produces
    an empty result.
    """
    return _deduplicate_passages(docs, min_words).drop("rest")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Replace ``text`` with that of ``find_repeated_passages``, dropping rows that lose all words."""
    return restore_document_columns(
        docs, _deduplicate_passages(docs, min_words).filter("n_words = 0 OR text != ''")
    )


def _deduplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = ShardedCorpus(
        docs, WindowConfig(_hash_words, min_words, min(min_words, _GRAM_WORDS))
    )
    duplicates = corpus.compare(corpus.deal(_join_with_newlines), _group_equal_windows)
    return corpus.finish(
        duplicates, _cut, f"n_words bigint, spans {SPANS_TYPE}, text string"
    )


def _hash_words(texts: pa.ChunkedArray) -> Symbols:
    words = split_words(texts, NOT_WHITE_SPACE)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    delimited_vocabulary = pc.binary_join_element_wise(words.vocabulary, b"", b" ")
    data, byte_offsets = to_bytes(delimited_vocabulary.take(words.ids))
    data = data.tobytes()
    return Symbols(
        hashes[words.ids],
        words.offsets,
        lambda start, end: data[byte_offsets[start] : byte_offsets[end]],
    )


def _join_with_newlines(passages: list[bytes], offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = to_bytes(
        pa.array([passage + b"\n" for passage in passages], pa.binary())
    )
    return from_bytes(data, byte_offsets[offsets])


def _group_equal_windows(blocks: pa.Array, min_words: int) -> WindowMatches:
    """Group identical word windows, using prefix doubling to assign collision-free n-gram ids."""
    data, _ = to_bytes(blocks)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    words = split_words(from_bytes(data, line_offsets), NOT_WHITE_SPACE)
    ngram_ids = words.ids.astype(np.int64)
    ngram_size = 1
    while ngram_size < min_words:
        shift = min(ngram_size, min_words - ngram_size)
        ngram_ids, _ = factorize_keys(
            ngram_ids[:-shift] * len(words.ids) + ngram_ids[shift:]
        )
        ngram_size += shift

    window_counts = np.diff(words.offsets) - min_words + 1
    passage_idx = lengths_to_parent_indices(window_counts)
    start = concat_ranges(0, window_counts)
    ngram_ids = ngram_ids[words.offsets[passage_idx] + start]
    order = stable_argsort(ngram_ids)
    group_offsets = run_offsets(ngram_ids[order])
    return WindowMatches(
        passage_idx[order],
        start[order],
        group_offsets,
        lengths_to_parent_indices(np.diff(line_offsets)),
    )


def _find_occurrences(
    words: TokenizedTexts, start: np.ndarray, end: np.ndarray, doc_id: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and phrase's minimum ``doc_id`` for every match of the given phrases.

    The automaton scans a state's transitions linearly, so each word id is encoded as a few digits
    in a small base. The first digit has its high bit set to align matches with word boundaries.
    """
    digits_per_word = len(words.vocabulary).bit_length() // _DIGIT_BITS + 1
    digits = np.empty((len(words.ids), digits_per_word), np.uint8)
    for digit_idx in range(digits_per_word):
        digits[:, digit_idx] = (words.ids >> digit_idx * _DIGIT_BITS) % (
            1 << _DIGIT_BITS
        ) + 1
    digits[:, 0] |= 0x80
    encoded_text = digits.tobytes().decode("latin-1")

    min_id_by_phrase: dict[str, int] = {}
    for span_start, span_end, min_doc_id in zip(
        start.tolist(), end.tolist(), doc_id.tolist()
    ):
        phrase = encoded_text[span_start * digits_per_word : span_end * digits_per_word]
        min_id_by_phrase[phrase] = min(
            min_doc_id, min_id_by_phrase.get(phrase, min_doc_id)
        )
    phrases = list(min_id_by_phrase)
    for phrase_slice in bounded_slices(
        np.fromiter(map(len, phrases), np.int64), AUTOMATON_STATES
    ):
        automaton = ahocorasick.Automaton()
        for phrase in phrases[phrase_slice]:
            automaton.add_word(
                phrase, (len(phrase) // digits_per_word, min_id_by_phrase[phrase])
            )
        automaton.make_automaton()
        for last_digit_idx, (length, min_doc_id) in automaton.iter(encoded_text):
            span_end = (last_digit_idx + 1) // digits_per_word
            yield span_end - length, span_end, min_doc_id


def _cut(
    shard: Shard, candidates: CandidateSpans, repeats: DuplicateSpans
) -> dict[str, pa.Array]:
    words = split_words(shard.rows["text"], NOT_WHITE_SPACE)
    confirmed = candidates.distinct.take(repeats.number)
    copies = candidates.copies
    matches = _find_occurrences(
        words,
        np.concatenate([confirmed.start + repeats.start, copies.start]),
        np.concatenate([confirmed.start + repeats.end, copies.end]),
        np.concatenate([confirmed.doc_id, copies.doc_id]),
    )
    start, end, min_duplicate_id = np.fromiter(matches, (np.int64, 3)).T
    doc_idx = np.searchsorted(words.offsets, start, "right") - 1
    is_duplicate = (end <= words.offsets[doc_idx + 1]) & (
        shard.doc_ids[doc_idx] >= min_duplicate_id
    )
    start = start[is_duplicate]
    end = end[is_duplicate]

    n_positions = len(words.ids) + 1
    coverage = np.cumsum(
        np.bincount(start, minlength=n_positions)
        - np.bincount(end, minlength=n_positions)
    )
    keep_mask = coverage[:-1] == 0
    remaining_words = ragged_to_arrow(
        words.vocabulary.take(words.ids[keep_mask]),
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    text = pc.binary_join(remaining_words, b" ").cast(pa.string())
    return {
        "n_words": np.diff(words.offsets),
        "spans": merge_spans(start, end, words.offsets),
        "text": pc.if_else(shard.rows["text"].is_valid(), text, None),
    }
