"""Counterfactual sentence generation by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.kernels.words import bounded_batches

# English identity terms. Terms in the same group can be substituted for each other.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "homosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "african", "european"),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "german",
        "turkish",
        "japanese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
)

_BATCH_BYTES = 1 << 20


def generate_counterfactual_pairs(
    docs_df: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with its ``swapped`` variants.

    Each variant rotates all identity terms by the same offset within their groups, so every term
    is replaced by each of its alternatives. Null texts and sentences without identity terms
    produce no rows.
    """
    term_lookup = {
        term.lower(): (group, idx) for group in groups for idx, term in enumerate(group)
    }
    alternatives = "|".join(map(re.escape, term_lookup)) or "$."
    term_regex = re.compile(rf"\b(?:{alternatives})\b")

    def swap_term(term: str, shift: int) -> str:
        group, idx = term_lookup[term]
        return group[(idx + shift) % len(group)].lower()

    def generate_variants(sentence: str) -> Iterator[str]:
        group_sizes = (
            len(term_lookup[term][0]) for term in term_regex.findall(sentence)
        )
        for shift in range(1, max(group_sizes, default=0)):
            yield term_regex.sub(
                lambda match, shift=shift: swap_term(match[0], shift), sentence
            )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            texts = pc.utf8_lower(batch["text"])
            texts = texts.filter(
                pc.match_substring_regex(texts, alternatives)
            ).to_pylist()
            sentences = (
                part.strip() for text in texts for part in re.split(r"[.!?\n]+", text)
            )
            pairs = [
                (sentence, swapped)
                for sentence in sentences
                for swapped in generate_variants(sentence)
            ]
            if pairs:
                yield pa.record_batch(list(zip(*pairs)), ["sentence", "swapped"])

    texts_df = docs_df.select(sanitize_text().alias("text"))
    return texts_df.mapInArrow(generate_pairs, "sentence string, swapped string")
