"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.llm.kernels.ragged import bounded_slices


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded batch of texts: indices into ``vocabulary``, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def bounded_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes in ``column``, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in bounded_slices(sizes, limit):
            yield batch[row_slice]


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary column."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _word_flags(
    data: np.ndarray, offsets: np.ndarray, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the bytes that belong to a word and for those that continue one."""
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    return in_word, continues_word


def count_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes
) -> np.ndarray:
    """Count the words in each text, where a word is a maximal run of bytes in a ``byte_class``."""
    data, offsets = to_bytes(texts)
    in_word, continues_word = _word_flags(data, offsets, word_byte_table)
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~continues_word[:-1]), offsets)
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes
) -> TokenizedTexts:
    """Tokenize texts into words, where a word is a maximal run of bytes in a ``byte_class``."""
    data, offsets = to_bytes(texts)
    in_word, continues_word = _word_flags(data, offsets, word_byte_table)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    boundaries = np.full(2 * len(starts) + 1, len(data), np.int32)
    boundaries[:-1:2], boundaries[1::2] = (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
    words_and_separators = from_bytes(data, boundaries)
    words = words_and_separators.take(
        np.arange(0, len(words_and_separators), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )
