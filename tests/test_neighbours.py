"""Tests comparing broadcast and cell-based neighbour joins and Shapley values with brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.models import knn, shapley
from rentframe.models.features import Encoder, Feature
from rentframe.operators import neighbours
from rentframe.operators.neighbours import NeighbourIndex
from tests import plain_models
from tests.support import group_rows, table

POINT_SCHEMA = "id bigint, features array<double>, label double, fold int"


@pytest.fixture(scope="module")
def cloud():
    """Generate points on a grid to force distance ties. A third of the points are identical."""
    rng = np.random.default_rng(7)
    points = np.hstack(
        [rng.integers(0, 7, (1500, 3)) / 6, np.eye(5)[rng.integers(0, 5, 1500), 1:]]
    )
    points[:500] = points[0]
    points[-5:] += rng.normal(0, 3, (5, 7))
    return points, rng.permutation(1500) - 700, rng.integers(0, 3, 1500)


@pytest.fixture(params=["broadcast", "cells", "crowded cells"])
def members(spark, cloud, request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(neighbours, "BROADCAST_BYTES", 0)
    if request.param == "crowded cells":
        monkeypatch.setattr(neighbours, "MAX_CELLS", 2)
        monkeypatch.setattr(neighbours, "MEMBERS_PER_TASK", 80)
        monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 300)
    points, ids, folds = (array.tolist() for array in cloud)
    return table(spark, POINT_SCHEMA, zip(ids, points, map(float, ids), folds))


@pytest.mark.parametrize("other_folds", [False, True])
def test_nearest_matches_brute_force(members, cloud, other_folds):
    points, ids, folds = cloud
    exclude_fn = (lambda i: folds == folds[i]) if other_folds else None
    indices, distances = plain_models.nearest(points, ids, points, 6, exclude_fn)
    actual = group_rows(
        NeighbourIndex.build(members, 6).nearest(members, other_folds=other_folds), "id"
    )
    for query_idx, lease_id in enumerate(ids):
        [result] = actual[lease_id]
        assert [n["id"] for n in result["neighbours"]] == ids[
            indices[query_idx]
        ].tolist()
        assert [n["distance"] for n in result["neighbours"]] == pytest.approx(
            distances[query_idx], rel=1e-12, abs=0
        )


def test_radius_search_matches_brute_force(members, cloud):
    points, ids, _ = cloud
    queries_df = members.filter("id < -600").withColumn("radius", F.lit(0.34))
    actual = group_rows(
        NeighbourIndex.build(members, len(ids)).within(queries_df), "id"
    )
    for point, lease_id in zip(points[ids < -600], ids[ids < -600]):
        expected_ids = ids[np.linalg.norm(points - point, axis=1) <= 0.34]
        assert sorted(pair["neighbour"]["id"] for pair in actual[lease_id]) == sorted(
            expected_ids
        )


def test_slack_bounds_approximate_neighbour_distance(members, cloud):
    points, ids, _ = cloud
    actual = group_rows(
        NeighbourIndex.build(members, 5).nearest(members, slack=0.5), "id"
    )
    distances = np.array(
        [[n["distance"] for n in actual[i][0]["neighbours"]] for i in ids]
    )
    assert (
        distances <= 1.5 * plain_models.nearest(points, ids, points, 5)[1] + 1e-4
    ).all()


@pytest.mark.parametrize("limit", [0, neighbours.BROADCAST_BYTES])
def test_index_with_fewer_than_k_points(spark, monkeypatch, limit):
    monkeypatch.setattr(neighbours, "BROADCAST_BYTES", limit)
    df = table(spark, POINT_SCHEMA, [(1, [0.0], 10.0, 0), (2, [3.0], 40.0, 0)])
    query_df = table(spark, "features array<double>", [([1.0],)])
    mean_cols = [knn.neighbour_mean(weighting) for weighting in knn.WEIGHTINGS]
    assert NeighbourIndex.build(df, 5).nearest(query_df).select(
        *mean_cols
    ).collect() == [(25, 20)]
    empty_index = NeighbourIndex.build(df.limit(0), 5)
    assert empty_index.nearest(query_df).select(*mean_cols).collect() == [(None, None)]


def test_zero_distance_neighbours_receive_all_weight(spark):
    df = table(
        spark,
        POINT_SCHEMA,
        [(1, [0.1], 10.0, 0), (2, [0.1], 20.0, 0), (3, [1.1], 90.0, 0)],
    )
    neighbours_df = NeighbourIndex.build(df, 3).nearest(df.filter("id = 1"))
    assert neighbours_df.select(knn.neighbour_mean("distance")).collect() == [(15,)]


@pytest.mark.parametrize(("budget", "tolerance"), [(None, 1e-9), (63, 0.25)])
def test_shapley_values_match_mean_marginal_contributions(spark, budget, tolerance):
    def model(v):
        return (
            3 * v[..., 0] * v[..., 1]
            + np.maximum(v[..., 2], v[..., 3]) * v[..., 0]
            + 5 * v[..., 4]
        )

    def predict(df):
        a, b, c, d, e = (F.col("features")[n] for n in range(5))
        return df.withColumn("predicted", 3 * a * b + F.greatest(c, d) * a + 5 * e)

    values = np.random.default_rng(8).integers(0, 9, (12, 6)).astype(float)
    leases_df = table(
        spark,
        "lease_id bigint, " + ", ".join(f"{name} double" for name in "abcdef"),
        [(n, *row) for n, row in enumerate(values.tolist())],
    )
    encoder = Encoder(tuple(map(Feature, "abcdef")))
    shapley_df = shapley.shapley_values(
        predict,
        encoder,
        leases_df.filter("lease_id < 3"),
        leases_df.filter("lease_id > 1"),
        budget,
    )
    for lease_id, rows in group_rows(shapley_df, "lease_id").items():
        expected = np.zeros(6)
        for permutation in itertools.permutations(range(6)):
            samples = values[2:].copy()
            for feature in permutation:
                previous_mean = model(samples).mean()
                samples[:, feature] = values[lease_id, feature]
                expected[feature] += (model(samples).mean() - previous_mean) / 720
        phi = [row["phi"] for row in rows]
        assert phi == pytest.approx(expected, abs=tolerance * np.abs(expected).max())
        assert (sum(phi), phi[5]) == (pytest.approx(expected.sum()), 0)
