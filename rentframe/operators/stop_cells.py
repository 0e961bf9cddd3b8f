"""Spatial index of bus stops on a longitude/latitude grid, used to limit joins to nearby stops."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.operators.joins import Lookup
from rentframe.operators.rows import union_batches
from rentframe.runtime import materialise

log = logging.getLogger(__name__)

STOP_LON_LAT_COLUMNS = ("stop_longitude", "stop_latitude")

# Subdivide if any cell exceeds the dense threshold, and continue until none exceeds the leaf size.
DENSE_CELL_POSITIONS = 256
LEAF_CELL_POSITIONS = 32

# Sub-cells per cell side. Cells at the deepest level are billionths of the top-level width.
_SUBDIVISION = 4
_MAX_LEVELS = 14

_CELL = ["_row", "_column"]


class StopCells:
    """Grid index with each stop in one cell. ``derived`` columns come from its coordinates."""

    def __init__(
        self, stops: DataFrame, side: float, derived: Mapping[str, Column] | None = None
    ):
        self._side = double_sql(side)
        self._derived = dict(derived or {})
        self._top = self._filed(stops, 0)

    def around(self, locations: DataFrame, lon_scale_sql: str = "1") -> DataFrame:
        """Join locations to candidate stops in the cells within one cell width.

        ``lon_scale_sql`` scales the east-west search distance.
        """

        def explode_cells(centre: str, radius: str) -> Column:
            first, last = (
                f"floor(({centre} {sign} {radius}) / {self._side})" for sign in "-+"
            )
            return F.expr(f"explode(sequence({first}, {last}))")

        # The join fans out heavily, so the small input size must not determine the partition count.
        num_partitions = locations.sparkSession.sparkContext.defaultParallelism
        partitioned = locations.repartition(num_partitions, "longitude", "latitude")
        probes = partitioned.withColumn("_row", explode_cells("latitude", self._side))
        probes = probes.withColumn(
            "_column", explode_cells("longitude", f"{self._side} * {lon_scale_sql}")
        )
        return self._top.join(probes, "inner").drop(*_CELL)

    def _cell(self, level: int) -> dict[str, Column]:
        """Return the grid row and column expressions for ``level``.

        Scaling by a power of two is exact, so every sub-cell has exactly one parent cell.
        """
        return {
            name: F.expr(f"floor({coordinate} / {self._side} * {_SUBDIVISION**level})")
            for name, coordinate in zip(_CELL, reversed(STOP_LON_LAT_COLUMNS))
        }

    def _filed(self, stops: DataFrame, level: int) -> Lookup:
        return Lookup(stops.withColumns(self._cell(level) | self._derived), _CELL)


class NestedCells(StopCells):
    """Hierarchical grid index for counting stops, over distinct positions weighted by ``stops``.

    In dense areas, positions are clustered by cell and recursively by sub-cell. A cluster is
    stored as one position with its total ``stops`` and a bounding radius in degrees, ``_spread``.
    It is expanded only for locations whose search circle boundary crosses it, so each location
    is compared with about sqrt(n) of the n positions in a dense area.
    """

    def __init__(
        self, stops: DataFrame, side: float, derived: Mapping[str, Column] | None = None
    ):
        positions = stops.selectExpr(*STOP_LON_LAT_COLUMNS, "stops", "0D AS _spread")
        super().__init__(positions, side, derived)
        positions = self._top.rows.select(positions.columns)
        nodes_by_level = []
        for level in range(_MAX_LEVELS):
            indexed = positions.withColumns(self._cell(level))
            max_per_cell = (
                indexed.groupBy(*_CELL).count().agg(F.max("count")).first()[0] or 0
            )
            if not nodes_by_level and max_per_cell <= DENSE_CELL_POSITIONS:
                break
            clusters = materialise(_build_clusters(indexed))
            cluster_cells = Lookup(clusters.select(*_CELL), _CELL)
            nodes_by_level.append(
                cluster_cells.join(indexed, "left_anti").unionByName(clusters)
            )
            positions = materialise(cluster_cells.join(indexed, "left_semi"))
            if max_per_cell <= LEAF_CELL_POSITIONS:
                break

        self._below = []
        if nodes_by_level:
            log.info("stops crowd, and are nested %d levels deep", len(nodes_by_level))
            self._top = self._filed(nodes_by_level[0], 0)
            child_levels = [*nodes_by_level[1:], positions]
            self._below = [
                self._filed(nodes, level) for level, nodes in enumerate(child_levels)
            ]

    def uncut_around(
        self, locations: DataFrame, margin: Column, lon_scale_sql: str = "1"
    ) -> DataFrame:
        """Like ``around``, but expand only the clusters that cross a search circle's boundary.

        ``margin`` is a lower bound on the distance in degrees from a pair's stop position to the
        nearest circle boundary.
        """
        crosses_boundary = (F.col("_spread") > 0) & (margin <= F.col("_spread") + 1e-11)
        candidates = self.around(locations, lon_scale_sql)
        resolved = []
        for level, children in enumerate(self._below):
            resolved.append(candidates.filter(~crosses_boundary))
            to_expand = candidates.filter(crosses_boundary).withColumns(
                self._cell(level)
            )
            candidates = children.join(
                to_expand.select(*locations.columns, *_CELL), "inner"
            ).drop(*_CELL)
        return union_batches([*resolved, candidates]).drop("_spread")


def _build_clusters(positions: DataFrame) -> DataFrame:
    """Aggregate each cell with more than two positions into a cluster.

    The cluster is located at the centre of their bounding box, which is always inside the cell.
    """
    midpoints = (
        F.expr(f"(min({name}) + max({name})) / 2 AS {name}")
        for name in STOP_LON_LAT_COLUMNS
    )
    diagonal = F.hypot(*(F.max(name) - F.min(name) for name in STOP_LON_LAT_COLUMNS))
    totals = F.sum("stops").alias("stops"), F.count("*").alias("positions")
    cells = positions.groupBy(*_CELL).agg(
        *midpoints, *totals, (diagonal / 2).alias("_spread")
    )
    return cells.filter("positions > 2").drop("positions")
