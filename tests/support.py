"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark, schema: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts, treating missing keys as null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_records(rows) -> list[dict]:
    """Convert a DataFrame or an iterable of dicts to a list of dicts."""
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def select_columns(rows, *columns: str) -> list[dict]:
    """Return the rows with only the given columns."""
    return [{column: row[column] for column in columns} for row in to_records(rows)]


def group_rows(rows, *columns: str) -> dict:
    """Group rows by the given columns, using tuple keys when there is more than one column."""
    groups = {}
    for row in to_records(rows):
        key = tuple(row[column] for column in columns)
        groups.setdefault(key if len(key) > 1 else key[0], []).append(row)
    return groups


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row: dict) -> tuple:
        exact = [repr(row[name]) for name in sorted(row) if name not in float_cols]
        floats = [row[name] for name in sorted(row) if name in float_cols]
        return exact, [
            -math.inf if v is None or v != v else float(f"{v:.7g}") for v in floats
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=abs_tol)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def make_raw_lease(lease_id: int, **overrides) -> dict:
    """Build a valid raw lease record with optional field overrides."""
    return {
        "lease_id": lease_id,
        "area_sqm": "90-100",
        "lease_date": "0223",
        "property_type": "Non-landed Properties",
        "district": "04",
        "area_sqft": "1000-1100",
        "no_of_bedroom": "2",
        "rent": "4500",
        "street": "FIRST STREET",
        "x": "30800.01",
        "y": "31490.49",
        "project": "FIRST COURT",
        "ref_period": "2023Q1",
        **overrides,
    }


def make_lease_response(
    doc_id: int, rents: Iterable = (), day: int = 1, **overrides
) -> dict:
    """Build a valid lease response with one lease per rent, fetched on ``day`` of March 2024."""
    leases = [
        {"leaseDate": "0223", "areaSqft": "900-1100", "rent": rent} for rent in rents
    ]
    return {
        "doc_id": doc_id,
        "ref_period": "2023Q1",
        "slice_id": 0,
        "fetched_at": datetime(2024, 3, day),
        "http_status": 200,
        "body": json.dumps(
            {"Result": [{"x": "28001.642", "y": "38744.572", "rental": leases}]}
        ),
        **overrides,
    }


def assert_ranked(ranking) -> None:
    """Assert that each segment's rows are ranked by descending importance, then feature name."""
    for rows in group_rows(ranking, "segment").values():
        ordered = sorted(rows, key=lambda row: (-row["importance"], row["feature"]))
        assert [row["rank_no"] for row in ordered] == list(range(1, len(rows) + 1))


def sum_operator_metric(df: DataFrame, operator_suffix: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over plan operators with the given name suffix."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().endswith(operator_suffix) and node.metrics().contains(
            metric
        ):
            total += node.metrics().apply(metric).value()
    return total
