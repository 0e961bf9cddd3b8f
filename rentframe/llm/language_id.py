"""Language identification by cross-parsing (Ziv and Merhav 1993).

Each text is greedily split into the longest phrases that occur in a language's reference text, in
one pass with the reference's suffix automaton. More similar texts need fewer phrases. A longer
reference also yields longer phrases, so each phrase costs the bits needed to encode its position.
The language with the fewest bits, i.e. the lowest cross entropy, is predicted.

Documents are parsed in full on the map side, and only their phrase counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels.ragged import ragged_to_arrow, bounded_slices
from rentframe.llm.kernels.suffix_automaton import (
    build_automaton,
    normalize_bytes,
    flag_phrase_starts,
)
from rentframe.llm.kernels.words import bounded_batches, to_bytes
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise_as_table

UNDETERMINED = "und"

MAX_EXAMPLES = 256
REFERENCE_CHARS = 1 << 18

PARSE_BYTES = 8 << 20
BROADCAST_BYTES = 128 << 20

# Oversample by roughly this factor, then keep the first examples in hash order.
_OVERSAMPLING_FACTOR = 4

_AUTOMATA_SCHEMA = "lang string, reference_bytes bigint, cells binary"
_PARSES_SCHEMA = """doc_id bigint, text_hash bigint, has_letter boolean, n_bytes bigint,
    parses array<struct<bits: double, lang: string, phrases: bigint>>"""


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per ``lang``, in an ordinary table that can be saved and reloaded."""

    automata: DataFrame

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and the prediction's ``bits_per_byte``.

        Predictions depend only on the text. They ignore case and which ASCII digits, spaces or
        punctuation separate words. Ties are broken by ascending language name. ``score`` is the
        predicted language's normalized weight, with each language weighted by
        ``2 ** (-bits / sqrt(n_bytes))``, because noise grows with the square root of the length.

        Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Rows are deduplicated on id and text with null-safe equality.
        Empty input produces an empty result.
        """
        is_classifiable = "has_letter AND size(parses) > 0"
        weight = "pow(2, (parses[0].bits - parse.bits) / sqrt(n_bytes))"
        total_weight = f"aggregate(parses, 0D, (total, parse) -> total + {weight})"
        return self._parses(docs).selectExpr(
            "doc_id",
            f"if({is_classifiable}, parses[0].lang, '{UNDETERMINED}') AS lang_pred",
            f"if({is_classifiable}, 1 / {total_weight}, 0D) AS score",
            f"if({is_classifiable}, parses[0].bits / n_bytes, NULL) AS bits_per_byte",
        )

    def cross_parse(self, docs: DataFrame) -> DataFrame:
        """Return the ``phrases`` and ``bits`` used by ``predict``, per ``doc_id`` and ``lang``."""
        return self._parses(docs).selectExpr("doc_id", "inline(parses)")

    def _parses(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            sanitize_text().alias("text"),
        )
        return (
            reduce(
                DataFrame.union,
                [_parse_texts(texts, block) for block in self._blocks()],
            )
            .groupBy("doc_id", "text_hash", "has_letter", "n_bytes")
            .agg(F.sort_array(F.flatten(F.collect_set("parses"))).alias("parses"))
        )

    def _blocks(self) -> Iterator[pa.Table]:
        """Collect the automata to the driver in blocks small enough to broadcast."""
        sizes = self.automata.select(
            "lang", F.octet_length("cells").alias("size")
        ).toArrow()
        blocks = list(bounded_slices(sizes["size"].to_numpy(), BROADCAST_BYTES)) or [
            slice(0)
        ]
        for block in blocks:
            languages = sizes["lang"][block].to_pylist()
            yield self.automata.filter(F.col("lang").isin(languages)).toArrow()


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    reference_chars: int = REFERENCE_CHARS,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` that has a ``text`` containing a letter.

    Each language is trained on at most ``max_examples`` rows, sampled by text hash, so duplicates
    count once and the sample is independent of ids and row order. The ``reference_chars`` budget
    is split evenly across examples; a text over its budget contributes a substring at an offset
    derived from its hash. Rows with a null text or language are skipped. If no rows remain, the
    model has no languages.
    """
    if not 1 <= max_examples <= reference_chars:
        raise ValueError("max_examples must be from 1 to reference_chars")
    texts = (
        labelled_docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("lot", F.xxhash64("text"))
    )
    distinct_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("offered")
    )
    lang_window = Window.partitionBy("lang")
    examples = (
        lookup_join(texts, distinct_counts, ["lang"], "inner")
        .filter(
            F.col("lot") / 2.0**64 + 0.5
            <= _OVERSAMPLING_FACTOR * (max_examples + 8) / F.col("offered")
        )
        .dropDuplicates(["lang", "lot"])
        .withColumn("place", F.row_number().over(lang_window.orderBy("lot")))
        .filter(F.col("place") <= max_examples)
        .withColumn(
            "share", (reference_chars / F.count("*").over(lang_window)).cast("int")
        )
        .withColumn(
            "start", F.expr("int(pmod(lot, greatest(length(text) - share + 1, 1)))")
        )
        .selectExpr("lang", "place", "substr(text, start + 1, share) AS text")
    )
    n_partitions = labelled_docs.sparkSession.sparkContext.defaultParallelism
    by_language = (
        materialise_as_table(examples)
        .repartitionByRange(n_partitions, "lang")
        .groupBy("lang")
    )
    return LanguageModel(
        materialise_as_table(
            by_language.applyInArrow(_build_language_automaton, _AUTOMATA_SCHEMA)
        )
    )


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_bytes(*to_bytes(pc.utf8_lower(texts)))


def _build_language_automaton(examples: pa.Table) -> pa.Table:
    reference = _normalize_texts(examples.sort_by("place")["text"]).tobytes()
    automaton = build_automaton(reference).tobytes()
    lang = examples["lang"][:1]
    return pa.table(
        {"lang": lang, "reference_bytes": [len(reference)], "cells": [automaton]}
    )


def _parse_texts(texts: DataFrame, automata: pa.Table) -> DataFrame:
    broadcast_automata = texts.sparkSession.sparkContext.broadcast(automata)
    max_batch_bytes = PARSE_BYTES

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, max_batch_bytes):
            key_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                key_columns | _parse_batch(batch["text"], broadcast_automata.value)
            )

    parses = materialise_as_table(texts.mapInArrow(parse_partition, _PARSES_SCHEMA))
    broadcast_automata.destroy()
    return parses


def _parse_batch(texts: pa.Array, automata: pa.Table) -> dict:
    normalized = _normalize_texts(texts)
    offsets = np.append(0, np.flatnonzero(normalized == 0) + 1)
    phrase_counts = np.empty((len(texts), len(automata)), np.int64)
    for lang_idx, automaton in enumerate(automata["cells"]):
        is_phrase_start = flag_phrase_starts(
            np.frombuffer(automaton.as_py(), np.int32), normalized
        )
        # Subtract one because each text's NUL terminator is parsed as its own phrase.
        phrase_counts[:, lang_idx] = (
            np.add.reduceat(is_phrase_start, offsets[:-1], dtype=np.int32) - 1
        )

    # Each phrase encodes either an offset in the reference text or one of 256 literal bytes.
    bits = phrase_counts * np.log2(automata["reference_bytes"].to_numpy() + 256)
    languages = (
        automata["lang"]
        .combine_chunks()
        .take(np.tile(np.arange(len(automata)), len(texts)))
    )
    columns = [bits.ravel(), languages, phrase_counts.ravel()]
    parses = pa.StructArray.from_arrays(columns, ["bits", "lang", "phrases"])
    return {
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "n_bytes": np.diff(offsets) - 1,
        "parses": ragged_to_arrow(parses, np.arange(len(texts) + 1) * len(automata)),
    }
