"""Test cross-parsing against a naive longest-match search, and language ID on held-out data."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentframe.llm import language_id, queries
from rentframe.llm.corpus import read_table
from rentframe.llm.kernels import suffix_automaton
from rentframe.llm.kernels.suffix_automaton import build_automaton, flag_phrase_starts
from rentframe.llm.language_id import train_language_model
from tests.llm.support import documents, prose, collect_rows, assert_rows_equal, sample

# Synthetic test sentences.
LANGUAGE_SAMPLES = {
    "de": "Der Mieter zahlt die Miete jeden Monat, und die Wohnung liegt nahe der Haltestelle.",
    "en": "The tenant pays the rent every month, and the flat is near the station.",
    "ja": "借主は毎月家賃を払います。部屋は駅の近くにあります。",
    "ru": "Жилец платит аренду каждый месяц, и квартира находится рядом со станцией.",
}


def make_labelled_df(spark, rows):
    df = spark.createDataFrame(list(rows), "lang string, text string").coalesce(2)
    return df.selectExpr(
        "*", *(f"1 AS {name}" for name in ("lot", "place", "offered", "share"))
    )


def reference_starts(reference: bytes, text: bytes) -> list[int]:
    starts, start = [], 0
    while start < len(text):
        starts.append(start)
        end = start + 1
        while (
            end < len(text)
            and 0 not in (phrase := text[start : end + 1])
            and phrase in reference
        ):
            end += 1
        start = end
    return starts


def normalise_text(text: str | None) -> bytes:
    return re.sub(rb"[^a-z\x80-\xFF]+", b" ", (text or "").lower().encode())


short_byte_strings = st.lists(st.sampled_from(b"aaab \0\xff"), max_size=90).map(bytes)


@settings(deadline=None, max_examples=300)
@given(short_byte_strings, short_byte_strings.filter(len), st.sampled_from([1, 3, 16]))
def test_phrases_are_longest_matches_for_any_lane_size(reference, text, lane_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "LANE_BYTES", lane_bytes)
        starts = flag_phrase_starts(
            build_automaton(reference), np.frombuffer(text, np.uint8)
        )
    assert np.flatnonzero(starts).tolist() == reference_starts(reference, text)


@pytest.mark.parametrize(
    "reference, text",
    [
        (b"aaa", b"a" * 50_000),
        (
            prose(1, 3000).encode(),
            prose(2, 3000).encode() + prose(1, 3000).encode()[5000:9000],
        ),
        (random.Random(1).randbytes(20_000), random.Random(2).randbytes(5000)),
    ],
    ids=["periodic", "prose", "noise"],
)
def test_parses_long_texts_with_bounded_automaton_size(reference, text):
    automaton = build_automaton(reference)
    starts = flag_phrase_starts(automaton, np.frombuffer(text, np.uint8))
    assert np.flatnonzero(starts).tolist() == reference_starts(reference, text)
    assert automaton.nbytes < 20 * len(reference) + 2000


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(sample(data_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(0 <= row["score"] <= 1 for row in predictions)
    eval_rows = [
        r
        for r in predictions
        if r["held_out"] and r["lang_pred"] != "und" and labels[r["doc_id"]]
    ]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows
    ) > 0.97 * len(eval_rows)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, tmp_path
):
    docs = read_table(spark, data_dir, "documents")
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs.withColumn("lang", corrupted_lang).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        *(
            collect_rows(queries.languages(spark, str(folder)))
            for folder in (tmp_path, data_dir)
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_edge_cases_match_reference_cross_parse(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(language_id, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(language_id, "PARSE_BYTES", 100)
    rows = [*LANGUAGE_SAMPLES.items()] * 2 + [
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "12 ?"),
    ]
    model = train_language_model(make_labelled_df(spark, rows))
    expected = {
        "THE MONTHLY RENT: 12!": "en",
        "die Wohnung\0des Mieters": "de",
        "駅の近く": "ja",
        "АРЕНДА квартиры": "ru",
        "the flat " * 30 + "die Miete und der Monat " * 9000: "de",
        "12 345 … 🙂": "und",
        "": "und",
        None: "und",
    }
    ids = [None, *range(1, len(expected))]
    docs = documents(spark, list(zip(ids, expected)) * 2)
    predictions = collect_rows(model.predict(docs))
    assert sorted(
        repr((row["doc_id"], row["lang_pred"])) for row in predictions
    ) == sorted(map(repr, zip(ids, expected.values())))
    for row in predictions:
        assert row["score"] == 0 if row["lang_pred"] == "und" else row["score"] > 0.5

    parses = {(row.doc_id, row.lang): row for row in model.cross_parse(docs).collect()}
    assert len(parses) == len(expected) * len(LANGUAGE_SAMPLES)
    for (doc_id, lang), row in parses.items():
        reference = normalise_text(LANGUAGE_SAMPLES[lang])
        text = normalise_text(list(expected)[ids.index(doc_id)])
        assert row.phrases == len(reference_starts(reference, text))
        assert row.bits == pytest.approx(
            row.phrases * math.log2(len(reference + b"\0") + 256)
        )


def test_training_sample_is_bounded_and_robust_to_class_imbalance_and_duplicates(spark):
    rows = [("big", prose(n, 200)) for n in range(300)] + [("tiny", "a")]
    rows += [("copied", LANGUAGE_SAMPLES["en"])] * 500
    model = train_language_model(
        make_labelled_df(spark, rows), max_examples=10, reference_chars=3000
    )
    sizes = dict(model.automata.select("lang", "reference_bytes").collect())
    assert 3000 <= sizes["big"] <= 4 * 3000
    assert sizes["copied"] == len(normalise_text(LANGUAGE_SAMPLES["en"])) + 1
    predictions_df = model.predict(
        documents(spark, [(1, prose(999, 30)), (2, "the rent")])
    )
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == {
        1: "big",
        2: "copied",
    }


def test_ties_and_empty_tables(spark):
    docs = documents(spark, [(1, "word")])
    tied_model = train_language_model(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert tied_model.predict(docs).first()[:3] == (1, "a", 0.5)
    assert tied_model.predict(documents(spark, [])).isEmpty()
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert empty_model.predict(docs).collect() == [(1, "und", 0, None)]
