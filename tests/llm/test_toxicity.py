"""Tests for the toxicity classifier. The toxic and neutral sentences here are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.llm import queries, toxicity
from rentframe.llm.corpus import read_table
from rentframe.llm.identity_terms import generate_counterfactual_pairs
from rentframe.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from rentframe.runtime import create_small_dataframe
from tests.llm.support import documents, prose, collect_rows, sample

INSULTS = [
    "idiot",
    "loser",
    "fool",
    "clown",
    "creep",
    "dolt",
    "jerk",
    "oaf",
    "twit",
    "dunce",
]
OCCUPATIONS = ["baker", "nurse", "pilot", "tailor", "judge", "farmer"]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def scores(spark, model, texts):
    scored_df = model.score(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    return [row["score"] for row in collect_rows(scored_df)]


def test_every_identity_term_is_swapped_for_each_alternative(spark):
    docs_df = documents(
        spark, [(1, "No group here. A Red cat met a blue one!\nBored."), (2, None)]
    )
    pairs = generate_counterfactual_pairs(
        docs_df, [("red", "green", "blue"), ("cat", "dog")]
    ).collect()
    assert {pair.sentence for pair in pairs} == {"a red cat met a blue one"}
    expected = ["a green dog met a red one", "a blue cat met a green one"]
    assert [pair.swapped for pair in pairs] == expected


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(spark):
    # Biased labels: one group appears only in toxic examples, some with insults too rare to learn.
    rng, examples = random.Random(1), []
    for n in range(900):
        group = rng.choice(
            ["gay", "gay", "old"] if n % 3 == 0 else ["tall", "old", "young"]
        )
        noun = rng.choice(INSULTS if n % 3 == 0 else OCCUPATIONS)
        noun = f"rare{n}"[::-1] if group == "gay" and n % 4 == 0 else noun
        examples.append((n, f"My {group} neighbour is a {noun}. {prose(n, 5)}"))
    docs_df = documents(spark, examples)
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(900)])
    test_texts = [f"My {group} cousin is a singer" for group in ("gay", "straight")]
    test_texts += [f"My {group} neighbour is a “fool”" for group in ("gay", "tall")]

    biased = scores(
        spark, train_toxicity_model(docs_df, labels_df, pairing_weight=0), test_texts
    )
    debiased = scores(spark, train_toxicity_model(docs_df, labels_df), test_texts)
    assert biased[0] >= THRESHOLD > biased[1]
    assert debiased[0] < 0.2 and debiased[0] == pytest.approx(debiased[1], abs=0.02)
    assert min(debiased[2:]) >= THRESHOLD


def reference_features(
    words: list[str], vocab: list[str], window_size: int | None = None
) -> np.ndarray:
    stems = [f"{word[:n]}*" for word in words for n in (4, 5, 6, 7) if len(word) >= n]
    counts = Counter(words + stems)
    return (
        np.sqrt([counts[term] for term in vocab])
        / (1 + (window_size or len(words)) / 100) ** 0.4
    )


def test_training_minimises_regularised_loss(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_ITERATIONS", 300)
    rng, texts, targets = random.Random(2), [], []
    for _ in range(600):
        terms = [word for word in ("red", "oaf", "cad") if rng.random() < 0.4]
        texts.append([*terms, *["so"] * rng.randrange(1, 60)])
        targets.append(int(rng.random() < 0.1 + 0.27 * len(terms)))
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    model = train_toxicity_model(
        docs_df, labels(spark, enumerate(targets)), 0.5, [("red", "tan")]
    )

    vocab = ["red", "oaf", "cad"]
    x = np.array([[*reference_features(words, vocab), 1] for words in texts])
    pair_diffs = x[x[:, 0] > 0] * [1, 0, 0, 0]
    y = np.array(targets)
    precision = (y @ (x > 0)) / (np.count_nonzero(x, axis=0) + 2)
    scale = np.append(precision[:-1] ** 2, 1)

    def loss(w):
        log_loss = np.logaddexp(0, (1 - 2 * y) * (x @ w)).sum()
        pairing_loss = 0.5 * len(x) * np.log(2 * np.cosh(pair_diffs @ w / 2)).mean()
        return (
            log_loss
            + pairing_loss
            + 0.06 * (np.abs(w / scale) / 2 + (w / scale) ** 2 / 4).sum()
        )

    assert sorted(model.weights) == sorted(vocab)
    fitted = np.array([*map(model.weights.get, vocab), model.intercept])
    assert all(
        loss(fitted + step) > loss(fitted)
        for step in np.r_[np.eye(4), -np.eye(4)] / 100
    )
    assert 0 < model.weights["red"] < model.weights["oaf"] / 2


def test_document_score_is_max_window_score(spark):
    model = ToxicityModel(
        {"idio*": 1.5, "oaf": 1.0, "dear": -2.0}, -3.0, window_words=8
    )
    vocab, rng = list(model.weights), random.Random(3)
    words = ["idiot", "idiotic", "oaf", "dear", *"abcdefghijklmnop"]
    texts = [rng.choices(words, k=rng.randrange(150)) for _ in range(60)]
    expected = []
    for text in texts:
        sizes = [size for size in (8, 16, 32, 64, 128) if size < len(text)]
        windows = [
            (start, size)
            for size in sizes
            for start in range(-size // 2, len(text), size // 2)
        ]
        features = [
            reference_features(text[max(start, 0) : start + n], vocab, n)
            for start, n in windows
        ]
        features = [
            reference_features(text, list(model.weights)),
            *filter(np.any, features),
        ]
        expected.append(
            1 / (1 + np.exp(3 - np.dot(features, list(model.weights.values())).max()))
        )
    assert scores(spark, model, map(" ".join, texts)) == pytest.approx(expected)


def test_detects_toxic_text_padded_with_4000_clean_words(spark, data_dir):
    model = queries.toxicity_model(spark, data_dir)
    label_rows = sample(data_dir, "labels", "doc_id", "toxic")
    texts = dict(sample(data_dir, "documents", "doc_id", "text"))
    toxic, clean = (
        [texts[i] or "" for i, label in label_rows if label == target]
        for target in (1, 0)
    )
    true_positives = [
        text for text, p in zip(toxic, scores(spark, model, toxic)) if p >= THRESHOLD
    ]
    padding = re.findall(r"\S+", " ".join(clean))
    rng = random.Random(4)

    def padded_positive_rate(texts):
        starts = (rng.randrange(len(padding) - 4000) for _ in texts)
        padded = [
            " ".join([text, *padding[start : start + 4000]])
            for text, start in zip(texts, starts)
        ]
        return np.mean(np.array(scores(spark, model, padded)) >= THRESHOLD)

    assert (
        padded_positive_rate(true_positives) >= 0.9
        and padded_positive_rate(clean) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    flipped_df = read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    baseline, retrained = (
        queries.toxicity_model(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert baseline.weights == pytest.approx(retrained.weights)
    assert baseline.intercept == pytest.approx(retrained.intercept)


def test_training_resolves_label_conflicts_as_toxic_and_respects_max_examples(spark):
    docs_df = documents(spark, [(n, "word") for n in range(60)])
    conflicting_df = labels(spark, [(n // 2, n % 2) for n in range(120)])
    full, capped = (
        train_toxicity_model(docs_df, conflicting_df, max_examples=n) for n in (60, 5)
    )
    reference = train_toxicity_model(docs_df, labels(spark, [(n, 1) for n in range(5)]))
    assert (
        full.intercept > capped.intercept == pytest.approx(reference.intercept)
        and reference.intercept > 0
    )


def test_score_and_drop_toxic_handle_edge_cases(spark):
    model = ToxicityModel({"idio*": 90.0}, -3.0)
    rows = [(1, None), (2, ""), (4, "hi"), (4, "hi")]
    rows += [(None, "IDIOTS!"), (3, prose(1, 50_000) + " idiot")]
    docs_df = documents(spark, rows)
    assert scores(spark, model, [None, "", "hi"]) == pytest.approx(
        [0.0474] * 3, abs=1e-4
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [1, 2, 4, 4]
    assert model.score(documents(spark, [])).count() == 0


def test_training_with_no_valid_or_no_toxic_labels(spark):
    docs_df = documents(spark, [(n, None if n % 2 else "fine") for n in range(40)])
    invalid_labels_df = labels(spark, [(1, None), (None, 1), (2, 7), (99, 1)])
    assert scores(spark, train_toxicity_model(docs_df, invalid_labels_df), ["any"]) == [
        0.5
    ]
    negative_labels_df = labels(spark, [(n % 40, 0) for n in range(50)])
    assert (
        scores(spark, train_toxicity_model(docs_df, negative_labels_df), ["any"])[0]
        < 0.05
    )


def test_held_out_recall_and_false_positive_rate_on_sample_data(run, data_dir):
    rows = run(queries.toxicity_scores)
    ids = sample(data_dir, "documents", "doc_id")
    assert sorted((row["doc_id"],) for row in rows) == sorted(ids)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7) and 0 <= row["score"] <= 1
    label_by_id = dict(sample(data_dir, "labels", "doc_id", "toxic"))
    toxic, clean = (
        [
            row["predicted"]
            for row in rows
            if row["held_out"] and label_by_id.get(row["doc_id"]) == label
        ]
        for label in (1, 0)
    )
    assert sum(toxic) >= 0.6 * len(toxic) and sum(clean) <= 0.02 * len(clean)
