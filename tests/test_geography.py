"""Tests for coordinate projection, geodesic distances and spatial joins."""

import math

import numpy as np
import pytest

from rentframe import schemas
from rentframe.functions import geodesy
from rentframe.operators import joins, neighbours, proximity
from tests import plain_geodesy
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    get_physical_plan,
    to_records,
    table,
)

PAIR_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"


def compute_distances(spark, pairs):
    distances_df = geodesy.with_distance(
        table(spark, PAIR_SCHEMA, pairs), ("lon1", "lat1"), ("lon2", "lat2")
    )
    return [row["distance_m"] for row in to_records(distances_df)]


def test_projection_has_millimetre_accuracy_over_full_range(spark):
    points = (
        np.random.default_rng(4).uniform([-1e6, -8e6], [1e6, 8e6], (300, 2)).tolist()
    )
    geographic_df = geodesy.with_geographic_coordinates(
        table(spark, "x double, y double", [*points, (0.0, 0.0)])
    )
    for row, round_trip_row in zip(
        to_records(geographic_df),
        to_records(geodesy.with_grid_coordinates(geographic_df)),
    ):
        assert (row["longitude"], row["latitude"]) == pytest.approx(
            plain_geodesy.svy21_to_degrees(row["x"], row["y"]), abs=1e-9
        )
        near_meridian = abs(row["longitude"] - geodesy.SVY21.origin_longitude) <= 10
        assert round_trip_row == pytest.approx(
            row if near_meridian else row | {"x": None, "y": None}, abs=1e-4
        )


def test_out_of_range_coordinates_convert_to_null(spark):
    invalid_coords = [
        (0.0, 0.0),
        (1.3, 103.8),
        (103.8, 80.5),
        (None, 1.3),
        (103.8, math.nan),
        (math.inf, 1.0),
    ]
    projected_df = geodesy.with_grid_coordinates(
        table(spark, "longitude double, latitude double", invalid_coords)
    )
    assert set(group_rows(projected_df, "x", "y")) == {(None, None)}
    invalid_grid_df = table(
        spark,
        "x double, y double",
        [(1_000_001.0, 0.0), (0.0, -8_000_001.0), (1e300, 1e300)],
    )
    assert set(
        group_rows(
            geodesy.with_geographic_coordinates(invalid_grid_df),
            "longitude",
            "latitude",
        )
    ) == {(None, None)}


def test_distances_match_published_geodesics(spark):
    # Flinders Peak to Buninyong, Karney's nearly antipodal pair, and meridian and equatorial arcs.
    expected = {
        (
            144.42486788889,
            -37.95103341667,
            143.92649552778,
            -37.65282113889,
        ): 54_972.271,
        (0.0, -30.0, 179.8, 29.9): 19_989_832.828,
        (0.0, 0.0, 0.0, 90.0): 10_001_965.729,
        (10.0, 20.0, -170.0, -20.0): 20_003_931.459,
        (0.0, 0.0, 180.0, 0.0): 20_003_931.459,
        (175.0, 0.0, -175.0, 0.0): 1_113_194.908,
        (103.8, 1.3, 103.8, 1.3): 0.0,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=1e-3
    )


def test_distances_match_reference_at_all_scales(spark):
    rng = np.random.default_rng(5)
    starts = rng.uniform([-180, -60], [180, 60], (400, 2))
    ends = starts + rng.uniform(-1, 1, (400, 2)) * [150, 29] * 10 ** rng.uniform(
        -5, 0, (400, 1)
    )
    pairs = np.hstack([starts, ends])
    assert compute_distances(spark, pairs.tolist()) == pytest.approx(
        plain_geodesy.geodesic_distances(*pairs.T), abs=2e-4
    )


@pytest.fixture(scope="module")
def town():
    """Generate equatorial and high-latitude leases and stops, with a hotspot and invalid rows."""
    rng = np.random.default_rng(6)
    centres = np.array([[28_000, 38_000], [-900_000, 7_900_000]])
    positions = (
        centres[rng.integers(0, 2, 60)] + rng.uniform(-900, 900, (60, 2))
    ).tolist()
    stop_points = centres[rng.integers(0, 2, 200)] + rng.uniform(-900, 900, (200, 2))
    stop_coords = [
        plain_geodesy.svy21_to_degrees(*point)
        for point in [*stop_points, *[positions[0]] * 100]
    ]
    stop_coords += [
        (None, 1.3),
        (math.nan, 1.3),
        (1.3, 103.8),
        (0.0, 0.0),
        (math.inf, math.inf),
    ]
    stops = [
        {
            "stop_seq": 1000 - n,
            "details": str(n) if n else None,
            "longitude": lon,
            "latitude": lat,
        }
        for n, (lon, lat) in enumerate(stop_coords)
    ]
    positions += [positions[0]] * 30 + [(0.0, 0.0), (5e6, 0.0), (0.0, -7.9e6)]
    return [
        {"lease_id": n, "x": x, "y": y} for n, (x, y) in enumerate(positions)
    ], stops


@pytest.fixture(params=["broadcast", "shuffled"])
def frames(spark, town, request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "PAIRS_PER_TASK", 10)
        monkeypatch.setattr(neighbours, "BROADCAST_BYTES", 0)
    return table(spark, "lease_id bigint, x double, y double", town[0]), table(
        spark, schemas.RAW_STOPS, town[1]
    )


@pytest.fixture(scope="module")
def all_pairs(town):
    leases, stops = town
    longitudes, latitudes, valid_stops = plain_geodesy.filter_valid_stops(stops)
    pairs = []
    for lease in leases:
        lon, lat = plain_geodesy.svy21_to_degrees(lease["x"], lease["y"])
        geodesic_m = plain_geodesy.geodesic_distances(lon, lat, longitudes, latitudes)
        planar_km = np.hypot(longitudes - lon, latitudes - lat) * 111.32
        pairs.append(
            (
                lease,
                [
                    stop | {"distance_m": m, "km": km}
                    for stop, m, km in zip(valid_stops, geodesic_m, planar_km)
                    if m >= 0
                ],
            )
        )
    return pairs


def test_stop_counts_match_brute_force(frames, all_pairs):
    counts_df = proximity.with_stop_count(*frames)
    expected = [
        lease | {"num_bus_stops": sum(s["distance_m"] < 300 for s in stops)}
        for lease, stops in all_pairs
    ]
    assert sorted(to_records(counts_df), key=lambda row: row["lease_id"]) == expected
    assert not any(
        operator in get_physical_plan(counts_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_buffers_match_brute_force(frames, all_pairs):
    expected_pairs, expected_counts = [], []
    for lease, stops in all_pairs:
        stops_in_buffer = select_columns(
            [stop for stop in stops if stop["km"] <= 0.3], "stop_seq", "details"
        )
        expected_pairs += [
            lease | stop | {"num_bus_stops": len(stops_in_buffer)}
            for stop in stops_in_buffer or [{"stop_seq": None, "details": None}]
        ]
        expected_counts.append(
            lease
            | {
                "near": len(stops_in_buffer),
                "far": len([s for s in stops if s["km"] <= 1]),
            }
        )
    assert_same_rows(proximity.buffer_pairs(*frames, km=0.3), expected_pairs)
    counts_df = proximity.with_buffer_counts(*frames, {"near": 0.3, "far": 1})
    assert_same_rows(counts_df.drop("longitude", "latitude"), expected_counts)


def test_nearest_stop_matches_brute_force(frames, all_pairs):
    null_stop = dict.fromkeys(["stop_seq", "details", "distance_m"])
    expected = {
        (lease["x"], lease["y"]): lease
        | min(stops, key=lambda s: (s["distance_m"], s["stop_seq"]), default=null_stop)
        for lease, stops in all_pairs
    }
    nearest_df = proximity.nearest_stops(
        proximity.lease_locations(frames[0]), frames[1]
    )
    assert_same_rows(
        nearest_df, select_columns(expected.values(), *nearest_df.columns), abs_tol=1e-3
    )


def test_radius_uses_ellipsoidal_distance(spark):
    boundary_stops = [
        (
            n,
            str(n),
            *plain_geodesy.svy21_to_degrees(28001.642, 38744.572 + offset_m)[::-1],
        )
        for n, offset_m in enumerate((299.99, 300.01))
    ]
    origin_df = table(spark, "x double, y double", [(28001.642, 38744.572)])
    stops_df = table(spark, schemas.RAW_STOPS, boundary_stops)
    assert proximity.with_stop_count(origin_df, stops_df).first().num_bus_stops == 1


def test_empty_stops_yield_zero_count_and_null_nearest_stop(spark):
    leases_df = table(spark, "x double, y double", [(1.0, 2.0)])
    stops_df = table(spark, schemas.RAW_STOPS, [])
    assert proximity.with_stop_count(leases_df, stops_df).collect() == [(1, 2, 0)]
    assert proximity.nearest_stops(
        proximity.lease_locations(leases_df), stops_df
    ).collect() == [(1, 2, None, None, None)]
