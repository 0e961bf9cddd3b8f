"""Tests for the corpus pipeline. All toxic texts are synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentframe.llm.corpus import read_tokenizer
from rentframe.llm.queries import PACKING_TOKENIZER
from rentframe.runtime import create_small_dataframe, materialise_as_table
from tests.llm.support import documents, prose, collect_rows

PASSAGE, ITEM = prose(1000, 60), prose(1001, 30)


def write_tables(spark, folder, rows, toxicity_labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = create_small_dataframe(
        spark, toxicity_labels.items(), "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {n: prose(n, 80) + " you idiot" * (n % 4 == 0) for n in range(80)}
    texts |= {
        100: prose(100, 40) + " what an idiot, you idiot",
        101: texts[1].replace("ka", "KA"),
    }
    texts |= {102: f"{prose(102, 30)}\n{PASSAGE}", 103: f"{PASSAGE}|own words"}
    texts |= {104: f"{prose(104, 30)} {ITEM}", 105: None, 106: ""}
    texts |= {107: prose(107, 30_000), None: prose(108, 50)}
    toxicity_labels = {n: int(n % 4 == 0) for n in range(80)}
    docs = write_tables(
        spark, tmp_path, [*texts.items(), (2, texts[2])], toxicity_labels
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_drops = [{100, *range(0, 80, 4)}, {101, 106}, set(), {104}]
    expected_updates = [{}, {}, {103: "|own words"}, {}]
    for (name, stage), dropped_ids, updates in zip(
        filters, expected_drops, expected_updates, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialise_as_table(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updates
        assert docs.dtypes == input_dtypes, name
        actual = docs.select("doc_id", "text", "n_chars").collect()
        assert {row[:2] for row in actual} == set(texts.items()), name
        assert all(
            row.n_chars == len(row.text) for row in actual if row.text is not None
        ), name

    pieces = sorted(
        collect_rows(pack(spark, docs, str(tmp_path))), key=lambda piece: piece["start"]
    )
    tokenizer = Tokenizer.from_buffer(read_tokenizer(PACKING_TOKENIZER))
    assert {piece["doc_id"] for piece in pieces} == set(texts)
    for doc_id, text in texts.items():
        ids = b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, 0]
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 2048


def test_empty_corpus_yields_no_rows_and_keeps_only_final_checkpoint(spark, tmp_path):
    write_tables(spark, tmp_path, [], {})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*_*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(set(checkpoint_dir.glob("*_*")) - existing_paths) == 1
