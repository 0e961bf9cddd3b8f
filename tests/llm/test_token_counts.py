import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rentframe.llm import queries, token_counts
from rentframe.llm.corpus import read_tokenizer
from rentframe.llm.kernels import merging
from rentframe.llm.token_counts import count_tokens
from tests.llm.support import (
    make_edge_case_corpus,
    documents,
    prose,
    collect_rows,
    assert_rows_equal,
    sample,
)


@pytest.fixture(scope="module")
def model():
    return read_tokenizer(queries.COUNTING_TOKENIZER)


def reference_token_counts(model, rows):
    tokenizer = SentencePieceProcessor(model_proto=model)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(tokenizer.encode(text)),
        }
        for doc_id, text in texts
    ]


def test_counts_match_sentencepiece_on_edge_cases_and_random_text(
    spark, monkeypatch, model
):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        *"aaeetnrs  ▁\n\t.-=0é語🙂\U0010fffd\0�",
        "<s>",
        "<0x41>",
        "ing",
        "    ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [" " * n + "x" for n in (*range(40), 300, 5000)]
    texts += ["=" * 999, "ab" * 700, prose(1, 2000).replace(" ", "")]
    rows = make_edge_case_corpus() + list(enumerate(texts, 1000))
    assert_rows_equal(
        collect_rows(count_tokens(documents(spark, rows), model)),
        reference_token_counts(model, rows),
    )


@pytest.mark.parametrize("stride, overlap", [(40, 24), (5, 2)])
def test_windowed_merging_handles_text_without_spaces(
    monkeypatch, model, stride, overlap
):
    monkeypatch.setattr(merging, "WINDOW_STRIDE", stride)
    monkeypatch.setattr(merging, "WINDOW_OVERLAP", overlap)
    rng = random.Random(2)
    fragments = ["a", "=", " ", "-", "*", "ab", "the", "ing", "é", "aab", "0", "tion"]
    texts = [
        prefix + fragment * 700 + "z"
        for fragment in fragments
        for prefix in ("", "x", "the")
    ]
    texts += ["".join(rng.choices("acgt", k=3000)), prose(1, 900).replace(" ", "\n")]
    texts += ["".join(rng.choice(fragments) * rng.randrange(60) for _ in range(40))]
    counts = token_counts._count_text_tokens(
        pa.array(texts), *token_counts._read_model(model)
    )
    assert counts.tolist() == [
        row["n_tokens"] for row in reference_token_counts(model, enumerate(texts))
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, model, rows):
    assert_rows_equal(
        collect_rows(count_tokens(documents(spark, rows), model)),
        reference_token_counts(model, rows),
    )


def test_rejects_model_with_normalisation(spark, model):
    # Append a protobuf field that enables remove_extra_whitespaces.
    with pytest.raises(ValueError, match="no normalisation"):
        count_tokens(documents(spark, []), model + b"\x1a\x02\x20\x01")


def test_token_counts_query_matches_reference_on_sample_data(run, data_dir, model):
    counts = reference_token_counts(
        model, sample(data_dir, "documents", "doc_id", "text")
    )
    expected = [row | {"over_limit": row["n_tokens"] > 4096} for row in counts]
    assert_rows_equal(run(queries.token_counts), expected)
