"""Exact token counts for SentencePiece BPE models, using vectorised merges over pre-tokens."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels.merging import NO_MERGE, MergeRules, count_merged_symbols
from rentframe.llm.kernels.ragged import lengths_to_offsets
from rentframe.llm.kernels.words import bounded_batches, from_bytes, to_bytes

BATCH_BYTES = 4 << 20

_SPACE_MARK = "▁"
_MERGE_BYTES = 1 << 16
_VALIDATION_TEXTS = [
    "",
    " ",
    "  Two  spaces,\ta tab\n",
    "Ａﬁ é \U0010fffd <s> ▁ 2024 unrecognisable",
]


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    ``model`` must be a SentencePiece BPE model with byte fallback and no normalisation other than
    a leading space; other models are rejected. Special-token strings are treated as plain text.
    Null and empty texts have zero tokens, long texts are not truncated, duplicate rows are kept,
    and empty input returns an empty DataFrame.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read_model(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            token_counts = _count_text_tokens(batch["text"], *vocabulary.value)
            yield batch.drop_columns("text").append_column("n_tokens", token_counts)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.expr("coalesce(bigint(octet_length(text)), 0L) AS n_bytes"),
        sanitize_text().alias("text"),
    )
    return texts.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _read_model(model: bytes) -> tuple[np.ndarray, ...]:
    """Return the byte-pair boundary mask, code point to symbol lookup and ``MergeRules`` arrays."""
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    symbols = {
        processor.id_to_piece(i).replace(_SPACE_MARK, " "): i + 1 for i in piece_ids
    }
    ranks = np.unique(
        [-processor.get_score(i) for i in piece_ids], return_inverse=True
    )[1].tolist()

    char_to_symbol = np.zeros(sys.maxunicode + 1, np.int32)
    # Indexed as [second byte, first byte]. Never split inside a multi-byte character.
    is_boundary = np.ones((256, 256), bool)
    is_boundary[0x80:0xC0] = False
    rules = [(np.iinfo(np.int64).max, NO_MERGE, 0)]
    for (piece, symbol), rank in zip(symbols.items(), ranks):
        for first, second in pairwise(piece.encode()):
            is_boundary[second, first] = False
        if len(piece) == 1:
            char_to_symbol[ord(piece)] = symbol
        for pos in range(1, len(piece)):
            if piece[:pos] in symbols and piece[pos:] in symbols:
                rules.append(
                    (symbols[piece[:pos]] << 32 | symbols[piece[pos:]], rank, symbol)
                )
    vocabulary = (
        is_boundary.ravel(),
        char_to_symbol,
        *np.array(sorted(rules)).T.copy(),
    )

    expected = [len(processor.encode(text)) for text in _VALIDATION_TEXTS]
    if (
        _count_text_tokens(pa.array(_VALIDATION_TEXTS), *vocabulary).tolist()
        != expected
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalisation are supported"
        )
    return vocabulary


def _count_text_tokens(
    texts: pa.Array,
    is_boundary: np.ndarray,
    char_to_symbol: np.ndarray,
    *rules: np.ndarray,
) -> np.ndarray:
    """Count tokens per text, splitting into pre-tokens at byte pairs that occur in no piece."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ").cast(texts.type)
    normalised = pc.replace_substring(texts, _SPACE_MARK, " ")
    data, offsets = to_bytes(
        pc.binary_join_element_wise(prefix, normalised, pa.scalar("", texts.type))
    )
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_boundary[data[1:].astype(np.uint16) << 8 | data[:-1]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    pre_tokens = from_bytes(data, starts).dictionary_encode()

    distinct = pa.record_batch({"text": pre_tokens.dictionary.cast(pa.string())})
    counts = [np.zeros(0, np.int64)]
    for batch in bounded_batches([distinct], _MERGE_BYTES):
        counts.append(
            _count_pre_tokens(batch["text"], char_to_symbol, MergeRules(*rules))
        )
    token_offsets = lengths_to_offsets(
        np.concatenate(counts)[pre_tokens.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(starts, offsets)])


def _count_pre_tokens(
    pre_tokens: pa.Array, char_to_symbol: np.ndarray, rules: MergeRules
) -> np.ndarray:
    code_points = np.frombuffer(
        to_bytes(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
    symbols = char_to_symbol[code_points].astype(np.int64)
    # Byte fallback: an out-of-vocabulary character is never merged and yields one token per byte.
    extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") * (
        symbols == 0
    )
    return count_merged_symbols(symbols, offsets, rules) + np.add.reduceat(
        extra_bytes, offsets[:-1]
    )
