"""Reference geodesy functions that cross-check the library using independent algorithms."""

from __future__ import annotations

import numpy as np

RADIUS, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _integrate(integrand, start, end):
    """Integrate by Gauss-Legendre quadrature; the bounds may be arrays or complex."""
    points = (start + (end - start) * (node + 1) / 2 for node in _NODES)
    return (
        sum(weight * integrand(point) for weight, point in zip(_WEIGHTS, points))
        * (end - start)
        / 2
    )


def _meridian_radius(latitude):
    return (
        RADIUS
        * (1 - ECCENTRICITY_SQUARED)
        / (1 - ECCENTRICITY_SQUARED * np.sin(latitude) ** 2) ** 1.5
    )


def _flattening_term(latitude):
    return np.sqrt(ECCENTRICITY_SQUARED) * np.arctanh(
        np.sqrt(ECCENTRICITY_SQUARED) * np.sin(latitude)
    )


def svy21_to_degrees(x: float, y: float) -> tuple[float, float]:
    """Convert SVY21 coordinates to (longitude, latitude) by inverting the complex meridian arc."""
    if abs(x) > 1e6 or abs(y) > 8e6:
        return np.nan, np.nan
    origin_arc = _integrate(_meridian_radius, 0, np.radians(1 + 22 / 60))
    arc = complex(y - 38744.572 + origin_arc, x - 28001.642)
    complex_lat = arc / RADIUS
    for _ in range(5):
        complex_lat -= (
            _integrate(_meridian_radius, 0, complex_lat) - arc
        ) / _meridian_radius(complex_lat)
    mercator = np.arctanh(np.sin(complex_lat)) - _flattening_term(complex_lat)
    latitude = 0.0
    for _ in range(9):
        latitude = np.arcsin(np.tanh(mercator.real + _flattening_term(latitude)))
    return 103 + 50 / 60 + float(np.degrees(mercator.imag)), float(np.degrees(latitude))


def geodesic_distances(longitude, latitude, longitudes, latitudes):
    """Compute geodesic distances using Bessel's integrals; not valid for near-antipodal points."""
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(v)))
        for v in (latitude, latitudes)
    )
    sphere_dlon = dlon = np.radians(np.abs((longitudes - longitude + 180) % 360 - 180))
    for _ in range(10):
        east = np.cos(u2) * np.sin(sphere_dlon)
        north = np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(sphere_dlon)
        up = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(sphere_dlon)
        azimuth = np.arctan2(east, north)
        start = np.arctan2(np.tan(u1), np.cos(azimuth))
        end = start + np.arctan2(np.hypot(east, north), up)
        clairaut = np.sin(azimuth) * np.cos(u1)

        def distance_integrand(angle, clairaut=clairaut):
            return np.sqrt(
                1
                + ECCENTRICITY_SQUARED
                / (1 - ECCENTRICITY_SQUARED)
                * (1 - clairaut**2)
                * np.sin(angle) ** 2
            )

        lon_integral = _integrate(
            lambda angle: 1 / (1 + (1 - FLATTENING) * distance_integrand(angle)),
            start,
            end,
        )
        sphere_dlon = dlon + ECCENTRICITY_SQUARED * clairaut * lon_integral
    return RADIUS * (1 - FLATTENING) * _integrate(distance_integrand, start, end)


def filter_valid_stops(stops: list[dict]) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """Return the longitudes, latitudes and rows of stops with non-null, in-range coordinates."""
    non_null = [
        stop for stop in stops if None not in (stop["latitude"], stop["longitude"])
    ]
    valid = [
        stop
        for stop in non_null
        if abs(stop["latitude"]) <= 90 and abs(stop["longitude"]) <= 180
    ]
    return (
        *(
            np.array([stop[axis] for stop in valid])
            for axis in ("longitude", "latitude")
        ),
        valid,
    )
