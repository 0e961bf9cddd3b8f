"""Map projection and distances on the WGS84 ellipsoid, all as native Spark expressions.

The projection uses Krueger's series to fourth order (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers"). Long distances use the equations of Vincenty (1975).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql

# WGS84: equatorial radius in metres, and flattening.
EQUATOR_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)
MEAN_RADIUS = (2 * EQUATOR_RADIUS + POLAR_RADIUS) / 3
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
MIN_METRES_PER_DEGREE = math.radians(POLAR_RADIUS**2 / EQUATOR_RADIUS)

# Up to this distance, a chord-to-arc correction using the mean radius is accurate to 0.1 mm.
MAX_SHORT_DISTANCE_M = 20_000

# Coordinates beyond these limits are treated as invalid and are not converted.
MAX_LATITUDE = 80
MAX_DEGREES_FROM_MERIDIAN = 10
MAX_EASTING = 1_000_000
MAX_NORTHING = 8_000_000

_N = FLATTENING / (2 - FLATTENING)
_MERIDIAN_RADIUS = EQUATOR_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_SPHERE_TO_GRID = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_GRID_TO_SPHERE = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_SPHERE_TO_LATITUDE = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


@dataclass(frozen=True)
class Grid:
    """A transverse Mercator grid on WGS84, with its origin in degrees and offsets in metres."""

    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    scale: float = 1.0

    @property
    def radius(self) -> float:
        """Grid metres per radian along the central meridian."""
        return self.scale * _MERIDIAN_RADIUS

    @property
    def equator_northing(self) -> float:
        """The northing at which the central meridian meets the equator."""
        sin_lat = math.sin(math.radians(self.origin_latitude))
        isometric_lat = math.atanh(sin_lat) - ECCENTRICITY * math.atanh(
            ECCENTRICITY * sin_lat
        )
        conformal_lat = math.atan(math.sinh(isometric_lat))
        terms = (
            c * math.sin(2 * j * conformal_lat)
            for j, c in enumerate(_SPHERE_TO_GRID, 1)
        )
        return self.false_northing - self.radius * (conformal_lat + sum(terms))


# Singapore's national grid, EPSG:3414.
SVY21 = Grid(
    1 + 22 / 60, 103 + 50 / 60, false_easting=28001.642, false_northing=38744.572
)


def _series_sql(coefficients: Sequence[float], term: str) -> str:
    """Return SQL that sums ``coefficient * term``, substituting 2, 4, 6, ... for ``{k}``."""
    parts = (
        f"{double_sql(c)} * {term.format(k=2 * j)}"
        for j, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(parts)})"


def _with_staged_columns(df: DataFrame, *stages: Mapping[str, str]) -> DataFrame:
    """Add the last stage's columns; earlier stages define temporary columns, each computed once.

    The last stage uses a generator to block predicate pushdown. Otherwise a downstream filter would
    inline every stage and be pushed down, even below an aggregation meant to reduce the work.
    """
    *temp_stages, output_exprs = stages
    for stage in temp_stages:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in stage.items()))
    fields = ", ".join(f"{sql} AS {name}" for name, sql in output_exprs.items())
    result_df = df.drop(*output_exprs).selectExpr(
        "*", f"inline(array(struct({fields})))"
    )
    return result_df.drop(*(name for stage in temp_stages for name in stage))


def with_grid_coordinates(df: DataFrame, grid: Grid = SVY21) -> DataFrame:
    """Project ``latitude``/``longitude`` to easting ``x``, northing ``y``; null if out of range."""
    e = double_sql(ECCENTRICITY)
    radius = double_sql(grid.radius)
    offset = f"longitude - {double_sql(grid.origin_longitude)}"
    in_range = f"abs(latitude) <= {MAX_LATITUDE} AND abs({offset}) <= {MAX_DEGREES_FROM_MERIDIAN}"
    east_series = _series_sql(_SPHERE_TO_GRID, "cos({k} * _north) * sinh({k} * _east)")
    north_series = _series_sql(_SPHERE_TO_GRID, "sin({k} * _north) * cosh({k} * _east)")
    return _with_staged_columns(
        df,
        {
            "_sine": f"if({in_range}, sin(radians(latitude)), NULL)",
            "_turn": f"radians({offset})",
        },
        {"_slope": f"sinh(atanh(_sine) - {e} * atanh({e} * _sine))"},
        {
            "_north": "atan2(_slope, cos(_turn))",
            "_east": "atanh(sin(_turn) / hypot(1, _slope))",
        },
        {
            "x": f"{double_sql(grid.false_easting)} + {radius} * (_east + {east_series})",
            "y": f"{double_sql(grid.equator_northing)} + {radius} * (_north + {north_series})",
        },
    )


def with_geographic_coordinates(df: DataFrame, grid: Grid = SVY21) -> DataFrame:
    """Add ``longitude``/``latitude`` from easting ``x``, northing ``y``; null if out of range."""
    radius = double_sql(grid.radius)
    in_range = f"abs(x) <= {MAX_EASTING} AND abs(y) <= {MAX_NORTHING}"
    return _with_staged_columns(
        df,
        {
            "_x": f"if({in_range}, (x - {double_sql(grid.false_easting)}) / {radius}, NULL)",
            "_y": f"(y - {double_sql(grid.equator_northing)}) / {radius}",
        },
        {
            "_east": "_x - "
            + _series_sql(_GRID_TO_SPHERE, "cos({k} * _y) * sinh({k} * _x)"),
            "_north": "_y - "
            + _series_sql(_GRID_TO_SPHERE, "sin({k} * _y) * cosh({k} * _x)"),
        },
        {
            "_rise": "asin(sin(_north) / cosh(_east))",
            "_turn": "atan2(sinh(_east), cos(_north))",
        },
        {
            "longitude": f"{double_sql(grid.origin_longitude)} + degrees(_turn)",
            "latitude": "degrees(_rise + "
            + _series_sql(_SPHERE_TO_LATITUDE, "sin({k} * _rise)")
            + ")",
        },
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Emulate a let expression in SQL: evaluate each binding once, in order, then ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def to_ecef(longitude: str, latitude: str) -> Column:
    """Return earth-centred, earth-fixed (ECEF) coordinates in metres as an [x, y, z] array."""
    lon = f"radians({longitude})"
    lat = f"radians({latitude})"
    denominator = f"sqrt(1 - {double_sql(ECCENTRICITY**2)} * sin({lat}) * sin({lat}))"
    radius = f"{double_sql(EQUATOR_RADIUS)} / {denominator}"
    return F.expr(
        f"array({radius} * cos({lat}) * cos({lon}), {radius} * cos({lat}) * sin({lon}), "
        f"{radius} * sin({lat}) * {double_sql(1 - ECCENTRICITY**2)})"
    )


def short_distance(start: str, end: str) -> Column:
    """Return surface distance in metres for ECEF points up to ``MAX_SHORT_DISTANCE_M`` apart."""
    chord_sq = " + ".join(
        f"pow({start}[{axis}] - {end}[{axis}], 2)" for axis in range(3)
    )
    return F.expr(
        f"sqrt({chord_sq}) * (1 + ({chord_sq}) / {double_sql(24 * MEAN_RADIUS**2)})"
    )


def max_chord_length(path_length: Column) -> Column:
    """Return an upper bound on the chord length for a surface path of the given length.

    The ellipsoid's curvature is lowest at the poles, so an arc there has the longest chord.
    """
    diameter = 2 * EQUATOR_RADIUS**2 / POLAR_RADIUS
    return F.sin(path_length / diameter) * diameter


def _auxiliary_sphere_sql(supplement: str, body: str) -> str:
    """Bind auxiliary sphere terms in ``body`` for a longitude difference of ``pi - supplement``."""
    return _let_sql(
        body,
        arc=f"""named_struct(
            'sine', hypot(_cos2 * sin({supplement}),
                          _sin_sum - 2 * _sin1 * _cos2 * pow(sin({supplement} / 2), 2)),
            'cosine', _sin1 * _sin2 - _cos1 * _cos2 * cos({supplement}))""",
        angle="atan2(arc.sine, arc.cosine)",
        heading=f"_cos1 * _cos2 * sin({supplement}) / arc.sine",
        tilt="greatest(1 - heading * heading, 1e-300)",
        middle="least(1, greatest(-1, arc.cosine - 2 * _sin1 * _sin2 / tilt))",
    )


def _longitude_bisection_sql() -> str:
    """Return SQL that solves Vincenty's longitude equation by bisection.

    Vincenty's fixed-point iteration fails for nearly antipodal points; bisection always converges.
    """
    f = double_sql(FLATTENING)
    lon_correction = _let_sql(
        f"(1 - c) * {f} * heading"
        " * (angle + c * arc.sine * (middle + c * arc.cosine * (2 * middle * middle - 1)))",
        c=f"{f} / 16 * tilt * (4 + {f} * (4 - 3 * tilt))",
    )
    step = _let_sql(
        f"if(trial + {_auxiliary_sphere_sql('trial', lon_correction)} <= _gap, trial, found)",
        trial="found + _gap / pow(2, halving)",
    )
    return f"aggregate(sequence(1, 64), 0D, (found, halving) -> {step})"


def _geodesic_distance_sql() -> str:
    """Return SQL for the geodesic distance, given the bisection result in ``_shortfall``."""
    distance = _let_sql(
        f"""{double_sql(POLAR_RADIUS)} * (1 + k * k / 4) / (1 - k) * (angle - b * arc.sine * (
            middle + b / 4 * (arc.cosine * (2 * middle * middle - 1)
            - b / 6 * middle * (4 * arc.sine * arc.sine - 3) * (4 * middle * middle - 3))))""",
        k=f"1 - 2 / (1 + sqrt(1 + tilt * {double_sql((EQUATOR_RADIUS / POLAR_RADIUS) ** 2 - 1)}))",
        b="k * (1 - 3 * k * k / 8)",
    )
    return _auxiliary_sphere_sql("_shortfall", distance)


def with_distance(
    pairs_df: DataFrame, start: tuple[str, str], end: tuple[str, str]
) -> DataFrame:
    """Add ``distance_m``, the geodesic distance on the ellipsoid, accurate to 1 mm at any range.

    ``start`` and ``end`` are (longitude, latitude) column names. The iterative solver runs only
    for pairs more than ``MAX_SHORT_DISTANCE_M`` apart.
    """
    reduced_lats = [
        f"atan({double_sql(1 - FLATTENING)} * tan(radians({latitude})))"
        for _, latitude in (start, end)
    ]
    sin_sum = f"sin({reduced_lats[0]} + {reduced_lats[1]})"
    ecef_df = pairs_df.withColumns({"_start": to_ecef(*start), "_end": to_ecef(*end)})
    return _with_staged_columns(
        ecef_df.withColumn("_short", short_distance("_start", "_end")),
        {
            "_sin1": f"sin({reduced_lats[0]})",
            "_cos1": f"cos({reduced_lats[0]})",
            "_sin2": f"sin({reduced_lats[1]})",
            "_cos2": f"cos({reduced_lats[1]})",
            # Opposite latitudes can have two shortest paths; a 0.06 mm offset breaks the tie.
            "_sin_sum": f"if(abs({sin_sum}) < 1e-11, 1e-11, {sin_sum})",
            "_gap": f"radians(abs(pmod({end[0]} - {start[0]}, 360) - 180))",
        },
        {
            "_shortfall": f"if(_short > {MAX_SHORT_DISTANCE_M}, {_longitude_bisection_sql()}, NULL)"
        },
        {
            "distance_m": f"if(_short > {MAX_SHORT_DISTANCE_M}, {_geodesic_distance_sql()}, _short)"
        },
    ).drop("_start", "_end", "_short")
