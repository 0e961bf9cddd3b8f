"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.llm.corpus import read_table, read_tokenizer
from rentframe.llm.decontamination import find_contamination
from rentframe.llm.extraction import extract_main_text
from rentframe.llm.hamming import to_hex
from rentframe.llm.language_id import train_language_model
from rentframe.llm.lexical_search import LexicalIndex
from rentframe.llm.near_dedup import find_near_duplicate_groups
from rentframe.llm.packing import pack_pieces
from rentframe.llm.phrase_dedup import find_repeated_passages
from rentframe.llm.pieces import tokenize_into_pieces
from rentframe.llm.prefix_trie import (
    PrefixTrie,
    build_prefix_trie,
    hash_ending_conversations,
)
from rentframe.llm.suffix_dedup import find_repeated_bytes
from rentframe.llm.token_counts import count_tokens
from rentframe.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from rentframe.llm.warc import read_warc, write_warc
from rentframe.runtime import passing_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

_HOLDOUT_FILTER_SQL = "crc32(string(doc_id)) % 3 = 1"
_REMOVED_COUNT_SQL = (
    "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
)

# DuckDB equivalent of ``benchmark_search``. Scores every document that shares a term with an item.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_doc, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT false, 0, item_id, text FROM benchmark),
counts AS MATERIALIZED (
    SELECT is_doc, row_no, id, term, count(*) AS tf
    FROM (SELECT is_doc, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counts WHERE is_doc),
postings AS (
    SELECT row_no, id AS doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        25 + 75 * sum(tf) OVER (PARTITION BY row_no) * n_docs // n_terms AS m
    FROM counts, corpus WHERE is_doc),
scores AS (
    SELECT item.id AS item_id, doc_id,
        sum(item.tf * w::BIGINT * (1000000000 * p.tf // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE NOT item.is_doc GROUP BY item.id, p.row_no, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back. Files are deleted on application exit."""
    archive_dir = passing_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_warc(spark, archive_dir).select(columns)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as duplicates of 50-byte strings in earlier documents."""
    return find_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        _REMOVED_COUNT_SQL,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence, with a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, read_tokenizer(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_FILTER_SQL})"
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout split, labelled or not."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    prediction_expr = f"int(score >= {THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{_HOLDOUT_FILTER_SQL} AS held_out", "score", prediction_expr
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item IDs."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document as duplicates of 50-word passages in earlier documents."""
    deduplicated = find_repeated_passages(read_table(spark, data_dir, "documents"))
    checksum_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduplicated.selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_SQL, checksum_expr
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, read_tokenizer(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """List trie nodes with a digest of the conversations ending at each. Counts bytes as tokens."""
    return trie.nodes.join(
        hash_ending_conversations(trie.ends), ["conv_id", "depth"], "left"
    ).selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_bytes AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared conversation prefixes and the savings from deduplicating them."""
    return trie_report(build_prefix_trie(read_table(spark, data_dir, "conversations")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_model(
        docs.filter(f"NOT ({_HOLDOUT_FILTER_SQL})")
    ).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{_HOLDOUT_FILTER_SQL} AS held_out", *predictions.columns[1:]
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))
