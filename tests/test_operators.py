"""Tests for joins, ranks, quantiles and profiling. Lowered thresholds trigger large-data paths."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.operators import joins, profiling, quartiles, ranking
from rentframe.operators.cleaning import clean_leases
from rentframe.plans import revisions
from rentframe.plans.extract import parse_all_documents
from rentframe.sources.json_feeds import LEASE_FEED
from tests.support import (
    assert_same_rows,
    group_rows,
    make_lease_response,
    get_physical_plan,
    make_raw_lease,
    to_records,
    table,
)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles keep many partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "", *"abcdefg"], [8, 3, *[1] * 8], k=2000)
    rows = [
        {"id": n, "key": key, "value": float(rng.randrange(-50, 400))}
        for n, key in enumerate(keys)
    ]
    return [*rows, {"id": -1, "key": "single", "value": 7.0}]


SKEWED_SCHEMA = "id bigint, key string, value double"


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_join(spark, skewed, monkeypatch, how, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "PAIRS_PER_TASK", 150)
    lookup = [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    joined_df = joins.lookup_join(
        table(spark, SKEWED_SCHEMA, skewed),
        table(spark, "key string, tag int", lookup),
        ["key"],
        how,
    )
    expected = []
    for row in skewed:
        matches = [row | {"tag": tag} for key, tag in lookup if key == row["key"]]
        rows_by_join_type = {"inner": matches, "left": matches or [row | {"tag": None}]}
        expected += rows_by_join_type.get(
            how, [row] * (bool(matches) == (how == "left_semi"))
        )
    assert_same_rows(joined_df, expected)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) != broadcast


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, uncoalesced
):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 20)
    joined_df = joins.salted_join(
        table(spark, SKEWED_SCHEMA, skewed),
        table(spark, "key string", [("hot",)]),
        ["key"],
    )
    hot_key_rows = group_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "key"
    )["hot"]
    assert (
        max(map(len, group_rows(hot_key_rows, "task").values())) < len(hot_key_rows) / 3
    )


def test_ranks_are_consecutive_across_partitions(spark, skewed, uncoalesced):
    ranked_df = ranking.with_rank(
        table(spark, SKEWED_SCHEMA, skewed), ["key"], [F.desc("value"), "id"]
    )
    expected = [
        row | {"rank_no": rank_no}
        for rows in group_rows(skewed, "key").values()
        for rank_no, row in enumerate(
            sorted(rows, key=lambda r: (-r["value"], r["id"])), 1
        )
    ]
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize("values_in_memory", [10, 100_000])
def test_weighted_quantiles_are_exact(
    spark, skewed, monkeypatch, uncoalesced, values_in_memory
):
    monkeypatch.setattr(ranking, "VALUES_IN_MEMORY", values_in_memory)
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.9, "greatest": 1}
    df = table(spark, SKEWED_SCHEMA, [*skewed, {"id": 0, "key": "no values"}])
    quantiles_df = ranking.exact_quantiles(
        df, ["key"], F.col("value"), probabilities, F.expr("pmod(id, 3) + 1")
    )
    expected = []
    for key, group in group_rows(skewed, "key").items():
        values = [row["value"] for row in group for _ in range(row["id"] % 3 + 1)]
        quantiles = {name: np.quantile(values, p) for name, p in probabilities.items()}
        expected.append({"key": key, "n_values": len(values)} | quantiles)
    assert_same_rows(quantiles_df, expected)
    assert ("percentile" in get_physical_plan(quantiles_df)) == (values_in_memory > 10)


def test_correlation_of_constant_and_empty_columns_is_null(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, 0.0, 0.1, None),
        (math.nan, 9.0, 0.1, None),
        (3.0, math.inf, 0.1, None),
    ]
    df = table(spark, "a double, b double, flat double, absent double", rows)
    actual = {
        row[:2]: row[2:] for row in profiling.correlations(df, df.columns).collect()
    }
    assert len(actual) == 16
    assert actual["a", "b"] == actual["b", "a"] == (2, -1)
    assert (actual["a", "flat"], actual["absent", "a"]) == ((3, None), (0, None))


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first_bin(spark):
    df = table(
        spark,
        "a double, flat int, absent int",
        [(0.0, 5), (4.0, 5), (10.0, 5), (math.nan, 5)],
    )
    counts_df = profiling.pair_histograms(df, df.columns).filter("column_b = 'flat'")
    assert sorted(counts_df.collect()) == [
        ("a", "flat", 0, 0, 1),
        ("a", "flat", 4, 0, 1),
        ("a", "flat", 9, 0, 1),
        ("flat", "flat", 0, 0, 4),
    ]


def test_profile_counts_nan_as_missing_and_handles_empty_table(spark):
    df = table(spark, "`a b` double, c string", [(math.nan, "NaN"), (0.0, "")])
    assert profiling.table_profile(df).collect() == [
        ("a b", "double", 2, 1),
        ("c", "string", 2, 2),
    ]
    assert [
        row.row_count for row in profiling.table_profile(df.limit(0)).collect()
    ] == [0, 0]


def test_value_counts_can_exclude_nulls(spark):
    df = table(spark, "n int", zip([2, None, None, 1, 2]))
    assert profiling.value_counts(df, ["n"], keep_nulls=False).collect() == [
        ("n", "2", 2, 1),
        ("n", "1", 1, 2),
    ]


def test_approximate_distinct_ignores_duplicates_and_counts_empty_strings(spark):
    unique_df = spark.range(200_000).selectExpr(
        "string(id) AS many", "'' AS blank", "string(NULL) AS none"
    )
    columns = {name: name for name in unique_df.columns}
    original, duplicated = (
        to_records(profiling.approximate_distinct(df, [], columns).drop("n_rows"))
        for df in (unique_df, unique_df.union(unique_df).repartition(3))
    )
    assert (
        original
        == duplicated
        == [{"many": pytest.approx(200_000, rel=0.02), "blank": 1, "none": 0}]
    )


def test_quartile_positions_with_duplicate_and_invalid_quartiles(spark):
    leases_df = clean_leases(
        table(
            spark,
            schemas.RAW_LEASES,
            [
                make_raw_lease(1, rent="4200", street=None),
                make_raw_lease(2, area_sqft="<0", street=None),
            ],
        )
    )
    lease = to_records(leases_df)[0]
    ranges = [(4.0, 4.0), (4.0, 4.0), (4.5, 5.0), (1.0, 2.0), (math.nan, 9.0)]
    quartiles_df = table(
        spark,
        schemas.RENT_QUARTILES,
        [lease | {"psf25": a, "psf75": b} for a, b in ranges],
    )
    assert quartiles.quartile_positions(leases_df, quartiles_df).collect() == [
        ("04", "2023Q1", 1, 2, 1, 6)
    ]


def test_revisions_compare_documents_as_multisets(spark):
    responses = [
        make_lease_response(9, [1, 1, 2], 1),
        make_lease_response(3, [1, 3, 3], 2),
        make_lease_response(4, [], 2),
        make_lease_response(5, [], 3),
    ]
    valid_df = parse_all_documents(
        table(spark, schemas.LEASE_RESPONSES, responses), LEASE_FEED
    ).accepted
    changes_df = revisions.lease_revisions(valid_df).drop("ref_period", "slice_id")
    assert sorted(changes_df.collect()) == [
        (3, 9, 1, 2, 2),
        (4, 3, 0, 0, 3),
        (5, 4, 0, 0, 0),
    ]
