"""Test that hierarchical grid counts match pairwise counts on dense stops at a much lower cost."""

import pytest

from rentframe.functions import geodesy
from rentframe.operators import proximity
from rentframe.runtime import materialise
from tests.support import sum_operator_metric


def make_dense_positions(spark, size: int, seed: int):
    """Generate positions in a 500 m square, with 10% clustered within 1 m and a few outliers."""
    width_expr = "CASE WHEN id % 10 = 0 THEN 1 WHEN id % 50 = 1 THEN 3000 ELSE 500 END"
    x, y = (
        f"30000 + {width_expr} * (xxhash64(id, {n}) / pow(2, 64))"
        for n in (seed, seed + 1)
    )
    return spark.range(0, size, 1, 2).selectExpr(f"{x} AS x", f"{y} AS y")


def make_stops_df(positions_df):
    return materialise(
        geodesy.with_geographic_coordinates(positions_df).select(
            "longitude", "latitude"
        )
    )


@pytest.fixture(scope="module")
def stops(spark):
    return make_stops_df(
        make_dense_positions(spark, 1500, 1).union(make_dense_positions(spark, 200, 1))
    )


def test_radius_counts_match_pairwise_counts(spark, stops):
    leases_df = make_dense_positions(spark, 600, 3)
    pairs_df = proximity.RadiusSearch(stops).pairs(proximity.lease_locations(leases_df))
    actual = proximity.with_stop_count(leases_df, stops).collect()
    expected = {(x, y): n for x, y, n in pairs_df.groupBy("x", "y").count().collect()}
    assert {(x, y): n for x, y, n in actual if n} == expected
    assert len(actual) == 600 > len(expected) and max(expected.values()) > 1000


def test_buffer_counts_match_pairwise_counts(spark, stops):
    buffers = {"wide": 0.4, "narrow": 0.05}
    positions = stops.toPandas().to_numpy()
    for lease in proximity.with_buffer_counts(
        make_dense_positions(spark, 300, 3), stops, buffers
    ).collect():
        distances = ((positions - (lease.longitude, lease.latitude)) ** 2).sum(
            axis=1
        ) ** 0.5
        assert [lease[name] for name in buffers] == [
            (distances <= km / proximity.KM_PER_DEGREE).sum() for km in buffers.values()
        ]


def test_join_rows_per_location_scale_with_sqrt_of_stop_count(spark):
    locations_df = materialise(
        proximity.lease_locations(make_dense_positions(spark, 100, 3))
    )

    def count_join_rows_per_location(size):
        uniform_df = make_dense_positions(spark, size, 1).where(
            "hypot(x - 30000, y - 30000) > 1"
        )
        counts_df = proximity.StopCounter(make_stops_df(uniform_df)).per_location(
            locations_df
        )
        return sum_operator_metric(counts_df, "Join", "numOutputRows") / 100

    rows_10k = count_join_rows_per_location(10_000)
    rows_40k = count_join_rows_per_location(40_000)
    assert rows_40k < 2.5 * rows_10k and rows_40k < 40_000 / 10
