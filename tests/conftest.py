"""Shared fixtures. The sample tables lie in folders below ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from rentframe.models import forest_growth, split
from rentframe.operators import joins, neighbours, ranking
from rentframe.queries.workspace import Workspace
from rentframe.session import build_session

LOW_LIMITS = [
    (joins, "BROADCAST_BYTES", 0),
    (joins, "PAIRS_PER_TASK", 100),
    (neighbours, "BROADCAST_BYTES", 0),
    (neighbours, "MEMBERS_PER_TASK", 200),
    (ranking, "VALUES_IN_MEMORY", 1),
    (split, "ROWS_PER_SORT", 1),
    (forest_growth, "MAX_ROWS_PER_TASK", 1000),
    (forest_growth, "FAN_IN", 2),
]


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder of tables, below TEST_DATA_DIR"
    )
    parser.addoption(
        "--spark", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    parser.addoption(
        "--as-if-large", action="store_true", help="run queries on the big-data paths"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **dict(
                setting.split("=", 1) for setting in request.config.getoption("--spark")
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def output_root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="session")
def run(request, spark, data_dir, output_root):
    """Run a query on the sample tables, at most once per session, and give its rows as dicts."""

    @cache
    def rows_of(query, as_if_large=False):
        def folder(_, name):
            return f"{output_root}/{query.__name__}{'_large' * as_if_large}/{name}"

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Workspace, "folder", folder)
            if as_if_large or request.config.getoption("--as-if-large"):
                for limit in LOW_LIMITS:
                    patch.setattr(*limit)
            return query(spark, data_dir).toArrow().to_pylist()

    return rows_of


@pytest.fixture(scope="session")
def written(spark, run, output_root):
    """Give the rows of a Parquet folder that a query wrote on its way."""

    def rows_in(query, folder):
        run(query)
        return (
            spark.read.parquet(f"{output_root}/{query.__name__}/{folder}")
            .toArrow()
            .to_pylist()
        )

    return rows_in
