import random
import re
from itertools import combinations

import pytest

from rentframe.llm import components, hamming, queries
from rentframe.llm.components import connected_components
from rentframe.llm.fingerprints import (
    count_similar,
    fingerprint_documents,
    permuted_block_tables,
)
from rentframe.llm.near_dedup import (
    deletion_variant_tables,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rentframe.runtime import create_small_dataframe
from tests.llm.support import (
    make_edge_case_corpus,
    documents,
    reference_components,
    reference_simhash,
    prose,
    collect_rows,
    assert_rows_equal,
    sample,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_clusters(rows):
    hashes = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 2, bool(words)))
        hashes[doc_id] = reference_simhash(
            (b" ".join(words[i : i + 3]), 1) for i in starts
        )
    hashes.pop(None, None)
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 2
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{hashes[doc_id]:016x}",
            "component_id": root,
        }
        for doc_id, root in reference_components(hashes, edges).items()
    ]


@pytest.mark.parametrize(
    "scheme, radius",
    [(deletion_variant_tables, radius) for radius in (0, 2, 5)]
    + [(permuted_block_tables, radius) for radius in (1, 3)],
)
def test_find_close_pairs_is_exact_with_skewed_buckets(
    spark, monkeypatch, scheme, radius
):
    monkeypatch.setattr(hamming, "BUCKET_FINGERPRINTS", 40)
    rng = random.Random(radius)
    values = {0, 1, 2**63, 2**64 - 1}
    for bit_positions in (range(64), range(64), range(57, 64), range(9)):
        centre = rng.getrandbits(64)
        for _ in range(130):
            flipped_bits = rng.sample(bit_positions, rng.randrange(7))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(map(signed, values))
    df = create_small_dataframe(
        spark, [[v] for v in [*values, *values[:9], None]], "fingerprint bigint"
    )
    pairs = ((a, b, distance(a, b)) for a, b in combinations(values, 2))
    expected = [pair for pair in pairs if pair[2] <= radius]
    assert sorted(hamming.find_close_pairs(df, radius, scheme).collect()) == expected


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    nodes = random.Random(1).sample(range(-500, 500), 700)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[401:]),
    ]
    components_df = connected_components(
        create_small_dataframe(session, edges, "a bigint, b bigint")
    )
    expected = [
        pair
        for pair in reference_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_near_duplicate_groups_match_reference_on_edge_cases(spark):
    long_text = prose(7, 3000)
    rows = make_edge_case_corpus() + [
        (700 + n, long_text[15 * n :].replace("to", "TO")) for n in range(12)
    ]
    rows += [(800, "one"), (801, "ONE"), (802, "two words"), (803, "É"), (804, "é")]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    groups_df = groups_df.withColumn("fingerprint", hamming.to_hex("fingerprint"))
    assert_rows_equal(collect_rows(groups_df), reference_clusters(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [(3, "a b c"), (2, "A  b c"), (2, "A  b c"), (None, "a b c")]
    rows += [(5, None), (4, ""), (6, "d")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row["doc_id"] for row in collect_rows(deduped_df)), key=str) == [
        2,
        4,
        6,
        None,
    ]


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    text_a, text_b = prose(1, 40), prose(2, 40)
    docs_df = documents(
        spark, [(1, text_a), (1, text_b), (2, text_a), (3, text_b), (3, prose(3, 40))]
    )
    deduped_df = drop_near_duplicates(docs_df.where("doc_id < 3"))
    assert sorted(deduped_df.select("doc_id", "text").collect()) == sorted(
        [(1, text_a), (1, text_b)]
    )
    groups = sorted(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert groups == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 3)]


def test_near_duplicates_query_matches_reference_on_sample_data(run, data_dir):
    rows = sample(data_dir, "documents", "doc_id", "text")
    assert_rows_equal(run(queries.near_duplicates), reference_clusters(rows))


def test_weighted_fingerprints_and_neighbour_counts_match_reference(spark):
    long_text = prose(7, 3000)
    rows = (
        make_edge_case_corpus()
        + [(700 + n, long_text[40 * n :]) for n in range(12)]
        + [(800, "?!")]
    )
    rows += [(900, long_text), (900, prose(8, 200))]
    weighted_terms = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower()) or [text or ""]
        bigrams = (
            " ".join(words[i : i + 2]).encode() for i in range(max(len(words) - 1, 1))
        )
        weighted_terms[doc_id, text or ""] = [
            (bigram, min(len(bigram), 24)) for bigram in bigrams
        ]
    hashes = {
        key: signed(reference_simhash(terms)) for key, terms in weighted_terms.items()
    }
    expected = [
        {"doc_id": i, "fingerprint": a}
        | {"n_similar": sum(distance(a, b) <= 3 for b in hashes.values()) - 1}
        for (i, _), a in hashes.items()
    ]
    result_df = count_similar(fingerprint_documents(documents(spark, rows)))
    assert_rows_equal(collect_rows(result_df.drop("text_hash")), expected)


def test_fingerprint_plan_has_no_python_udfs(spark):
    plan = (
        fingerprint_documents(documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas", plan.toString())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert count_similar(fingerprint_documents(documents(spark, []))).count() == 0
