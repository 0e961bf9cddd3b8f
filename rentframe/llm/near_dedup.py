"""Near-duplicate document detection using SimHash and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.components import connected_components
from rentframe.llm.corpus import sanitize_text
from rentframe.llm.hamming import (
    HashTable,
    find_close_pairs,
    explode_shingles,
    simhash,
    split_bits,
)
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise_as_table, unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_WORD = r"[^\x20\x09-\x0D]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group.

    Texts are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is
    set in more than half of the shingle hashes. Groups are the connected components formed by
    linking fingerprints within Hamming distance ``max_distance``.

    Null texts and texts without words get fingerprint 0 and are grouped as usual. Rows are
    deduplicated on id and text, so different texts with the same id each get a row. Rows with a
    null id are excluded. Empty input produces an empty result.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all null-id rows.

    Ties on id are broken by the lowest text hash.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    join_keys = ["doc_id", unique_name("text_hash")]
    representatives = (
        groups.filter("first = struct(doc_id, text_hash)")
        .select("first.*")
        .toDF(*join_keys)
    )
    hashed_docs = docs.withColumn(join_keys[1], F.xxhash64("text"))
    deduplicated = (
        hashed_docs.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(join_keys[1])
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Map each ``(doc_id, text_hash)`` to its ``fingerprint`` and group representative, ``first``."""
    lowercased = F.translate(sanitize_text(), _LETTERS.upper(), _LETTERS)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")
    tokenized_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words)
    shingles = explode_shingles(
        tokenized_docs.filter("doc_id IS NOT NULL"), shingle_words
    )
    fingerprints = materialise_as_table(
        simhash(shingles, F.expr("bigint(shingle != '')"))
    )

    # Build edges between distinct fingerprints, not documents, so exact duplicates add no pairs.
    aggregates = F.expr("min(struct(doc_id, text_hash)) AS first"), F.count("*").alias(
        "size"
    )
    distinct_fingerprints = materialise_as_table(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )
    edges = find_close_pairs(
        distinct_fingerprints, max_distance, deletion_variant_tables
    ).select("low", "high")
    components = materialise_as_table(
        distinct_fingerprints.join(
            connected_components(edges), F.expr("fingerprint = node"), "left"
        ).selectExpr(
            "fingerprint", "first", "size", "coalesce(root, fingerprint) AS root"
        )
    )
    representatives = components.groupBy("root").agg(
        F.expr("min(first) first"), F.expr("sum(size) size")
    )
    duplicate_groups = components.select("fingerprint", "root").join(
        representatives.filter("size > 1"), "root"
    )
    joined = lookup_join(
        fingerprints, duplicate_groups.select("fingerprint", "first"), ["fingerprint"]
    )
    return joined.withColumn(
        "first", F.expr("coalesce(first, struct(doc_id, text_hash))")
    )


def deletion_variant_tables(radius: int) -> Iterator[HashTable]:
    """Yield one hash table per bit, keyed on the other bits of its segment (Zhang et al., 2013).

    With ``radius // 2 + 1`` segments, values within ``radius`` differ by at most one bit in some
    segment, and match there once that bit is masked. Fewer segments mean longer keys and so fewer
    false positives.
    """
    for segment in split_bits(radius // 2 + 1):
        for wildcard in segment:
            # Identical segments match under every wildcard, so only the first table emits the pair.
            yield HashTable(
                sum(segment) - wildcard, () if wildcard == segment[0] else (wildcard,)
            )
