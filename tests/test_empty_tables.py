"""Test that all queries run concurrently on empty tables without leaking views or databases."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rentframe import schemas
from rentframe.cli import available_queries
from tests.support import table

QUERIES = available_queries()

# These reports return one row per column, field or variable pair, even for empty input.
FIXED_ROW_COUNTS = {
    "extract_and_profile_feeds": 23,
    "feature_correlations": 100,
    "lease_table_profile": 58,
    "strict_lease_load": 7,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.INPUT_TABLES.items():
        table(spark, schema, []).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def snapshot_resources(spark):
    feed_copies = Path(spark.conf.get("spark.checkpoint.dir")).glob("*_feed_*")
    return spark.catalog.listDatabases(), spark.catalog.listTables(), set(feed_copies)


def test_every_query_on_empty_tables(spark, empty_dir):
    resources_before = snapshot_resources(spark)
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, empty_dir).collect()), QUERIES.values()
        )
    assert {
        name: count for name, count in zip(QUERIES, row_counts) if count
    } == FIXED_ROW_COUNTS
    assert snapshot_resources(spark) == resources_before
