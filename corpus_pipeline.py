"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns. Handling of null, empty
and duplicate rows follows the underlying operator; an empty corpus stays empty throughout.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.llm.corpus import read_table, read_tokenizer
from rentframe.llm.decontamination import decontaminate
from rentframe.llm.near_dedup import drop_near_duplicates
from rentframe.llm.packing import pack_pieces
from rentframe.llm.pieces import tokenize_into_pieces
from rentframe.llm.queries import PACKING_TOKENIZER, toxicity_model
from rentframe.llm.suffix_dedup import remove_repeated_bytes
from rentframe.runtime import StepRunner


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occur in earlier documents, and recompute ``n_chars`` if present."""
    deduped_df = remove_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and sequence position."""
    return pack_pieces(tokenize_into_pieces(docs, read_tokenizer(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet.

    Once an output is written, the previous output and the stage's temporary tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    runner = StepRunner()
    for _, stage in STAGES:
        docs = runner.run(partial(stage, spark, docs, sf_dir))
    return docs
