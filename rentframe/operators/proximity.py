"""Spatial joins between properties and bus stops.

Each distinct property position is processed once, regardless of how many leases share it.
Positions and stops are equi-joined on small grid cells, so each position is only compared with
nearby stops. In dense areas, stops are counted by cluster rather than individually.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions import geodesy
from rentframe.functions.expressions import double_sql
from rentframe.operators.joins import lookup_join
from rentframe.operators.neighbours import NeighbourIndex
from rentframe.operators.rows import first_per_key
from rentframe.operators.stop_cells import STOP_LON_LAT_COLUMNS, NestedCells, StopCells
from rentframe.runtime import materialise

WALKING_RADIUS_M = 300.0
KM_PER_DEGREE = 111.32

POSITION = ("x", "y")
_LON_LAT_COLUMNS = ("longitude", "latitude")
_DEGREE_DISTANCE_SQL = (
    "sqrt(pow(longitude - stop_longitude, 2) + pow(latitude - stop_latitude, 2))"
)

# Exceeds the length of one degree anywhere on Earth, in any direction.
_METRES_PER_DEGREE_UPPER_BOUND = 112_000


def deduplicate_stops_by_name(stops: DataFrame) -> DataFrame:
    """Keep the first record for each stop name, even if later records have other coordinates."""
    return first_per_key(stops, ["details"], ["stop_seq"])


def lease_locations(leases: DataFrame) -> DataFrame:
    """Return each distinct property position with its longitude, latitude and ``leases`` count."""
    lease_counts = leases.groupBy(*POSITION).agg(F.count("*").alias("leases"))
    return geodesy.with_geographic_coordinates(lease_counts).select(
        *POSITION, *_LON_LAT_COLUMNS, "leases"
    )


def _placed(stops: DataFrame) -> DataFrame:
    valid_stops = stops.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return valid_stops.withColumnsRenamed(
        dict(zip(_LON_LAT_COLUMNS, STOP_LON_LAT_COLUMNS))
    )


def _count_stops_by_position(stops: DataFrame) -> DataFrame:
    return stops.groupBy(*_LON_LAT_COLUMNS).agg(F.count("*").alias("stops"))


class RadiusSearch:
    """Finds stops whose ellipsoidal distance from a location is strictly less than ``radius_m``."""

    _cell_kind = StopCells

    def __init__(self, stops: DataFrame, radius_m: float = WALKING_RADIUS_M):
        if not 0 < radius_m <= geodesy.MAX_SHORT_DISTANCE_M:
            raise ValueError(
                f"the radius must be above 0 and at most {geodesy.MAX_SHORT_DISTANCE_M} m"
            )
        self._radius_m = radius_m
        radius_deg = radius_m / geodesy.MIN_METRES_PER_DEGREE
        self._stretch = f"sec(radians(abs(latitude) + {double_sql(radius_deg)}))"
        self._distance = geodesy.short_distance("_here", "_there")
        ecef_columns = {"_there": geodesy.to_ecef(*STOP_LON_LAT_COLUMNS)}
        self._cells = self._cell_kind(_placed(stops), radius_deg, ecef_columns)

    def pairs(self, locations: DataFrame) -> DataFrame:
        """Return one row per location and stop within the radius, with ``distance_m``."""
        return (
            self._candidates(
                locations.withColumn("_here", geodesy.to_ecef(*_LON_LAT_COLUMNS))
            )
            .withColumn("distance_m", self._distance)
            .filter(F.col("distance_m") < self._radius_m)
            .drop("_here", "_there")
        )

    def _candidates(self, locations: DataFrame) -> DataFrame:
        return self._cells.around(locations, self._stretch)


class _ClusterSearch(RadiusSearch):
    """A radius search whose pairs carry a ``stops`` count and may represent a whole cluster."""

    _cell_kind = NestedCells

    def _candidates(self, locations: DataFrame) -> DataFrame:
        margin = F.abs(self._distance - self._radius_m) / _METRES_PER_DEGREE_UPPER_BOUND
        return self._cells.uncut_around(locations, margin, self._stretch)


class StopCounter:
    """Counts the stops less than ``radius_m`` from each lease. Reusable across batches."""

    def __init__(self, stops: DataFrame, radius_m: float = WALKING_RADIUS_M):
        self._search = _ClusterSearch(_count_stops_by_position(stops), radius_m)

    def add_to(
        self, leases: DataFrame, positions: DataFrame | None = None
    ) -> DataFrame:
        """Add ``num_bus_stops`` to every lease.

        To avoid an extra scan of ``leases``, pass ``positions``: any cheaper DataFrame that
        contains all of their x and y coordinates.
        """
        counts = self.per_location(
            lease_locations(leases if positions is None else positions)
        )
        return lookup_join(leases, counts, POSITION).fillna({"num_bus_stops": 0})

    def per_location(self, locations: DataFrame) -> DataFrame:
        """Return x, y and ``num_bus_stops`` for locations with at least one nearby stop."""
        pairs = self._search.pairs(locations)
        return pairs.groupBy(*POSITION).agg(F.sum("stops").alias("num_bus_stops"))


def with_stop_count(
    leases: DataFrame, stops: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Add ``num_bus_stops``, the count of stops less than ``radius_m`` from each leased property."""
    return StopCounter(stops, radius_m).add_to(leases)


def stops_in_buffer(locations: DataFrame, stops: DataFrame, km: float) -> DataFrame:
    """Join locations to the stops within a radius of ``km / 111.32`` degrees, inclusive.

    Distance is Euclidean in the longitude/latitude plane and is added as ``degrees_apart``.
    """
    pairs = StopCells(_placed(stops), _buffer_degrees(km)).around(locations)
    pairs = pairs.withColumn("degrees_apart", F.expr(_DEGREE_DISTANCE_SQL))
    return pairs.filter(F.col("degrees_apart") <= _buffer_degrees(km))


def _buffer_degrees(km: float) -> float:
    if km <= 0:
        raise ValueError("the buffer must be wider than 0 km")
    return km / KM_PER_DEGREE


def with_buffer_counts(
    leases: DataFrame, stops: DataFrame, buffers_km: Mapping[str, float]
) -> DataFrame:
    """Add longitude, latitude and a stop count per named buffer, using a single spatial join."""
    locations = materialise(lease_locations(leases).drop("leases"))
    radii = {name: _buffer_degrees(km) for name, km in buffers_km.items()}
    distance = F.expr(_DEGREE_DISTANCE_SQL)
    max_radius = max(radii.values())
    margin = F.array_min(
        F.array(*(F.abs(distance - radius) for radius in radii.values()))
    )
    cells = NestedCells(_placed(_count_stops_by_position(stops)), max_radius)
    pairs = cells.uncut_around(locations, margin).filter(distance <= max_radius)
    buffer_stops = {
        name: F.when(distance <= radius, F.col("stops"))
        for name, radius in radii.items()
    }
    counts = pairs.groupBy(*POSITION).agg(
        *(F.sum(n).alias(name) for name, n in buffer_stops.items())
    )
    locations_with_counts = locations.join(counts, list(POSITION), "left").fillna(
        0, list(buffers_km)
    )
    return lookup_join(leases, locations_with_counts, POSITION)


def buffer_pairs(
    leases: DataFrame, stops: DataFrame, km: float, positions: DataFrame | None = None
) -> DataFrame:
    """Left join each lease to the stops in its buffer, with null stop columns if there are none.

    Every row includes the lease's ``num_bus_stops``. The count is computed per position before the
    join fans out the leases, so the large result is never shuffled. See ``StopCounter.add_to`` for
    ``positions``.
    """
    stop_columns = [name for name in stops.columns if name not in _LON_LAT_COLUMNS]
    pairs = stops_in_buffer(
        lease_locations(leases if positions is None else positions), stops, km
    )
    pairs = materialise(pairs.select(*POSITION, *stop_columns))
    counts = pairs.groupBy(*POSITION).agg(F.count("*").alias("num_bus_stops"))
    pairs_with_counts = lookup_join(pairs, counts, POSITION)
    return lookup_join(leases, pairs_with_counts, POSITION).fillna({"num_bus_stops": 0})


def nearest_stops(locations: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each position's nearest stop by geodesic distance, with no distance limit.

    The nearest stop by chord length gives an upper bound on the geodesic distance. That in turn
    bounds the chord length to any closer stop, so only those few candidates are evaluated. Ties
    are broken by the lowest ``stop_seq``.
    """
    locations = materialise(locations.select(*POSITION, *_LON_LAT_COLUMNS))
    stop_struct = F.struct("stop_seq", "details", *STOP_LON_LAT_COLUMNS)
    index = NeighbourIndex.build(
        _placed(stops).select(
            F.col("stop_seq").alias("id"),
            geodesy.to_ecef(*STOP_LON_LAT_COLUMNS).alias("features"),
            stop_struct.alias("label"),
        ),
        k=1,
    )

    location_columns = [*POSITION, *_LON_LAT_COLUMNS, "features"]
    queries = locations.filter("latitude IS NOT NULL")
    queries = queries.withColumn("features", geodesy.to_ecef(*_LON_LAT_COLUMNS))
    nearest_by_chord = index.nearest(queries).selectExpr(
        *location_columns, "inline(neighbours.label)"
    )
    nearest_by_chord = geodesy.with_distance(
        nearest_by_chord, _LON_LAT_COLUMNS, STOP_LON_LAT_COLUMNS
    )
    radius = geodesy.max_chord_length(F.col("distance_m")) + 0.001
    radius_queries = nearest_by_chord.select(*location_columns, radius.alias("radius"))
    candidates = index.within(materialise(radius_queries)).select(
        *location_columns, "neighbour.label.*"
    )
    candidates = geodesy.with_distance(
        candidates, _LON_LAT_COLUMNS, STOP_LON_LAT_COLUMNS
    )
    nearest = first_per_key(
        candidates.select(*POSITION, "stop_seq", "details", "distance_m"),
        POSITION,
        ["distance_m", "stop_seq"],
    )
    return locations.select(*POSITION).join(nearest, list(POSITION), "left")
