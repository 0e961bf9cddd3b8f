import pytest

from rentframe.llm import phrase_dedup, queries
from rentframe.llm.phrase_dedup import find_repeated_passages, remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_corpus,
    flag_duplicate_positions,
    documents,
    prose,
    collect_rows,
    assert_rows_equal,
    sample,
    sha256,
    flags_to_spans,
)


def brute_force(rows, min_words):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    duplicate_flags = flag_duplicate_positions(tokenized, min_words)
    return [
        {
            "doc_id": doc_id,
            "n_words": len(words),
            "spans": flags_to_spans(flags),
            "text": text
            and b" ".join(w for w, is_dup in zip(words, flags) if not is_dup).decode(),
        }
        for (_, text), (doc_id, words), flags in zip(rows, tokenized, duplicate_flags)
    ]


@pytest.mark.parametrize("min_words", [50, 3])
def test_edge_cases_across_shards_and_automata(
    spark, tiny_shards, monkeypatch, min_words
):
    monkeypatch.setattr(phrase_dedup, "AUTOMATON_STATES", 500)
    rows = make_edge_case_corpus()
    result_df = find_repeated_passages(documents(spark, rows), min_words)
    assert_rows_equal(collect_rows(result_df), brute_force(rows, min_words))


def test_matches_do_not_cross_document_boundaries(spark):
    words = prose(1, 50).split()
    texts = [words, words, words[:20], words[20:], ["x" + words[0], *words[1:]]]
    docs = documents(spark, list(enumerate(map(" ".join, texts)))).coalesce(1)
    actual = collect_rows(find_repeated_passages(docs))
    assert [row["doc_id"] for row in actual if row["spans"]] == [1]


def test_removal_keeps_columns_and_drops_emptied_documents(spark):
    passage = prose(1, 60)
    rows = [(1, passage), (2, f"own\n{passage}\twords"), (3, passage), (4, None)]
    actual = collect_rows(remove_repeated_passages(documents(spark, rows)))
    expected = [(1, passage), (2, "own words"), (4, None)]
    assert_rows_equal(
        actual,
        [
            {"doc_id": i, "text": t}
            | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
            for i, t in expected
        ],
    )


def test_empty_table(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference_on_sample(run, data_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": row["n_words"],
            "n_removed": sum(span["end"] - span["start"] for span in row["spans"]),
            "kept_sha256": sha256(row["text"] or ""),
        }
        for row in brute_force(sample(data_dir, "documents", "doc_id", "text"), 50)
    ]
    assert_rows_equal(run(queries.repeated_passages), expected)
