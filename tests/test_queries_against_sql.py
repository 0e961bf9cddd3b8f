"""Every query that has a statement in SQL gives the rows that DuckDB gives for it."""

import duckdb
import pytest

from rentframe import schemas
from rentframe.queries import (
    estimates,
    features,
    leases,
    quartiles,
    sql,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def select(data_dir):
    with duckdb.connect() as database:
        for name in schemas.INPUT_TABLES:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

        def rows(name: str) -> list[dict]:
            result = database.execute(sql.build_statement(name))
            columns = [column for column, *_ in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]

        yield rows


@pytest.mark.parametrize(
    "query",
    [
        features.build_model_tables,
        quartiles.rent_trend_report,
        estimates.project_rent_premiums,
    ],
)
def test_salted_joins_and_ranged_quantiles_change_no_row(run, select, query):
    assert_same_rows(run(query, as_if_large=True), select(query.__name__))


def test_approximate_quartiles_are_within_a_hundredth_of_their_rank(run, select):
    values = {}
    for lease in select("segmented_leases"):
        if lease["rent_psf"] is not None:
            key = lease["district"], lease["ref_period"]
            values.setdefault(key, []).append(lease["rent_psf"])
    rows = run(quartiles.approx_district_quartiles)
    assert len(rows) == len(values)
    for row in rows:
        group = values[row["district"], row["ref_period"]]
        assert row["leases"] == len(group)
        for name, level in (("psf25", 0.25), ("median_psf", 0.5), ("psf75", 0.75)):
            assert (
                sum(value < row[name] for value in group)
                <= (level + 0.01) * len(group) + 1
            )
            assert (
                sum(value <= row[name] for value in group)
                >= (level - 0.01) * len(group) - 1
            )
