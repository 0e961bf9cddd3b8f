"""Test that logs and other templated text do not cause bucket skew. All data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rentframe.llm import recurrence
from rentframe.llm.phrase_dedup import find_repeated_passages
from rentframe.llm.suffix_dedup import find_repeated_bytes
from rentframe.runtime import materialise_as_table
from tests.llm import test_phrase_dedup, test_suffix_dedup
from tests.llm.support import documents, prose, collect_rows, assert_rows_equal

FIXED_WORDS = prose(1, 40)


def log_line(chance):
    request_id = chance.getrandbits(48)
    worker_id = chance.getrandbits(48)
    return f"{request_id:012x} INFO request handled by worker pool {worker_id:012x}"


def form_line(chance):
    return " ".join([FIXED_WORDS, *(f"{chance.getrandbits(20):x}" for _ in range(10))])


@pytest.mark.parametrize(
    "line, find, brute_force",
    [
        (log_line, find_repeated_bytes, test_suffix_dedup.brute_force),
        (form_line, find_repeated_passages, test_phrase_dedup.brute_force),
    ],
)
def test_templated_text_matches_brute_force_without_bucket_skew(
    spark, monkeypatch, line, find, brute_force
):
    rng = random.Random(1)
    bucket_sizes = []
    original_compare = recurrence.ShardedCorpus.compare
    lines_by_doc = [[line(rng) for _ in range(400)] for _ in range(20)]
    for doc_lines in lines_by_doc[1:]:
        doc_lines[rng.randrange(400)] = rng.choice(lines_by_doc[0])
    rows = list(enumerate(map("\n".join, lines_by_doc)))

    def compare_spy(corpus, blocks, match):
        blocks = materialise_as_table(blocks)
        sizes_df = blocks.groupBy("bucket").agg(F.sum(F.octet_length("content")))
        bucket_sizes.extend(size for _, size in sizes_df.collect())
        return original_compare(corpus, blocks, match)

    monkeypatch.setattr(recurrence.ShardedCorpus, "compare", compare_spy)
    monkeypatch.setattr(recurrence, "BUCKET_SYMBOLS", 1 << 13)
    monkeypatch.setattr(recurrence, "CROWDED_SPELLINGS", 256)
    expected = brute_force(rows, 50)
    assert_rows_equal(
        collect_rows(find(documents(spark, rows)).select(*expected[0])), expected
    )
    assert max(bucket_sizes) < sum(len(text) for _, text in rows) / 10
