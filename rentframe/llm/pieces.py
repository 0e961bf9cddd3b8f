"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    arrow_to_ragged,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from rentframe.llm.kernels.words import (
    NOT_WHITE_SPACE,
    bounded_batches,
    from_bytes,
    split_words,
)

SEQUENCE_TOKENS = 2048
BATCH_BYTES = 4 << 20
REMEMBERED_WORDS = 1 << 20

_WORDS_PER_CALL = 256
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: bytes,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    ``tokenizer`` is a serialized ``tokenizers`` definition. Each document is encoded without adding
    special tokens, then ``eos_token_id`` is appended. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 values).

    Null or empty text produces only ``eos_token_id``. Each row is processed independently, even if
    its ``doc_id`` is null or duplicated. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_tokenizer.value)
        for batch in bounded_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = (token_counts - 1) // max_tokens + 1
            doc_idx = lengths_to_parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                token_counts[doc_idx] - piece_idx * max_tokens, max_tokens
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_tokens,
                "length": piece_lengths,
                "ids": from_bytes(
                    ids, lengths_to_offsets(piece_lengths) * ids.itemsize
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class _Encoder:
    """Per-task tokenizer that caches IDs by word if it marks word ends and drops whitespace."""

    def __init__(self, definition: bytes):
        # Disable tokenizer threads because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        end_of_word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_word_wise = bool(end_of_word_suffix) and not len(
            self._ids(" \t\n\v\f\r")
        )
        if self._is_word_wise:
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of the texts as a ragged array of ``(ids, offsets)``."""
        if not self._is_word_wise:
            return arrow_to_ragged(
                pa.array(map(self._ids, texts.to_pylist()), self._word_ids.type)
            )
        words = split_words(texts, NOT_WHITE_SPACE)
        ids, offsets = arrow_to_ragged(self._look_up(words.vocabulary).take(words.ids))
        return ids, offsets[words.offsets]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached.cast(pa.string()))]
        )
        # When the cache is full, keep the earliest words, which tend to be the most frequent.
        self._words = pa.concat_arrays([self._words, uncached])[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_batches = ragged_to_arrow(
            words, np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        )
        batch_texts = pc.binary_join(word_batches, "\n").to_pylist()
        ids = np.concatenate(
            [self._ids(""), *(self._ids(text + "\n") for text in batch_texts)]
        )
        sep_idx = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return ragged_to_arrow(
            np.delete(ids, sep_idx), np.append(0, sep_idx - np.arange(len(sep_idx)))
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)
