"""Weighted SimHash fingerprints (Charikar, 2002) and similarity search with permuted block tables.

Everything here runs in the JVM, as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.hamming import (
    BITS,
    MAX_WEIGHT,
    HashTable,
    find_close_pairs,
    explode_shingles,
    simhash,
    split_bits,
)
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise_as_table

RADIUS = 3

_WORD = r"[\p{L}\p{M}\p{N}]+"
_LEADING_BLOCKS = 3


def fingerprint_documents(docs: DataFrame, term_words: int = 2) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for each document.

    Fingerprints of similar texts differ in few bits. A shingle is ``term_words`` consecutive
    lowercased alphanumeric words. Each occurrence is weighted by its byte length, capped at 24,
    since longer shingles are rarer. The weights need no corpus statistics, so fingerprints are
    comparable across corpora.

    A text with no words is treated as a single shingle. Null is treated as the empty string, with
    fingerprint 0. Rows are deduplicated by id and text using null-safe equality. Different texts
    with the same id get separate rows, distinguished by the text's XXH64 hash. Empty input produces
    an empty DataFrame.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    words = F.when(F.col("text").rlike(_WORD), words).otherwise(F.array("text"))
    keys = "doc_id", F.xxhash64("text").alias("text_hash")
    shingles = explode_shingles(texts.select(*keys, words.alias("words")), term_words)
    weight = F.least(F.octet_length("shingle"), F.lit(MAX_WEIGHT))
    return simhash(shingles, weight.cast("long"))


def fingerprint_similarity(fingerprint: str, other: str) -> Column:
    """Return the fraction of matching bits in two fingerprints: about 0.5 for unrelated texts."""
    return 1 - F.bit_count(F.col(fingerprint).bitwiseXOR(F.col(other))) / BITS


def find_similar_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS
) -> DataFrame:
    """Return all pairs of distinct fingerprints within Hamming distance ``radius``.

    The result has ``low``, ``high`` and ``distance``. Fingerprints are deduplicated, so exact
    duplicates are not expanded into pairs.
    """
    return find_close_pairs(fingerprints, radius, permuted_block_tables)


def count_similar(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Count the other documents within Hamming distance ``radius`` of each document.

    Returns ``doc_id``, ``fingerprint`` and ``n_similar``, plus ``text_hash`` if the input has it.
    """
    columns = ["doc_id", *({"text_hash"} & set(fingerprints.columns)), "fingerprint"]
    fingerprints = materialise_as_table(fingerprints.select(columns))
    counts = materialise_as_table(
        fingerprints.dropna(subset="fingerprint").groupBy("fingerprint").count()
    )
    symmetric_pairs = "stack(2, low, high, high, low) AS (centre, fingerprint)"
    neighbours = (
        find_similar_fingerprints(counts, radius)
        .selectExpr(symmetric_pairs)
        .join(counts, "fingerprint")
    )
    duplicates = counts.filter("count > 1").selectExpr(
        "fingerprint", "count - 1 AS others"
    )
    grouped = duplicates.union(neighbours.select("centre", "count")).groupBy(
        "fingerprint"
    )
    joined = lookup_join(
        fingerprints, grouped.agg(F.sum("others").alias("n")), ["fingerprint"]
    )
    return joined.selectExpr(*columns, "coalesce(n, 0L) AS n_similar")


def permuted_block_tables(radius: int) -> Iterator[HashTable]:
    """Yield the permuted hash tables of Manku, Jain and Das Sarma (2007).

    Fingerprints within ``radius`` match in at least three of ``radius + 3`` blocks. Each table
    represents a permutation that moves three blocks to the front, and is keyed by that prefix.
    """
    masks = [sum(block) for block in split_bits(radius + _LEADING_BLOCKS)]
    for leading in combinations(masks, _LEADING_BLOCKS):
        skipped = (mask for mask in masks if mask < leading[-1] and mask not in leading)
        yield HashTable(sum(leading), tuple(skipped))
