"""Queries on property and bus stop locations, and how stop proximity relates to rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions import geodesy
from rentframe.operators import market, proximity
from rentframe.operators.cleaning import property_positions
from rentframe.plans import enrichment
from rentframe.plans.extract import current_stops
from rentframe.queries.workspace import Workspace
from rentframe.runtime import run_concurrently, materialise_as_table
from rentframe.sources.csv_files import write_csv
from rentframe.sources.quarantine import quarantine
from rentframe.sources.tables import replace_table


def district_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease count, mean rent per square foot and mean stop count by district and quarter."""
    workspace = Workspace(spark, data_dir)
    return market.district_quarter_summary(workspace.leases(), workspace.stops())


def first_stop_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bus stops by name, keeping the first occurrence."""
    return Workspace(spark, data_dir).stops()


def stops_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every bus stop onto the metric grid that the properties use."""
    projected_df = geodesy.with_grid_coordinates(Workspace(spark, data_dir).stops())
    return projected_df.select("stop_seq", "details", "x", "y")


def bus_stop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML stop feed into one row per stop name, with geographic and grid coordinates."""
    workspace = Workspace(spark, data_dir)
    stops_df, rejected = current_stops(workspace.read("stop_feed"))
    quarantine(workspace.folder("quarantine"), **rejected)
    return geodesy.with_grid_coordinates(stops_df)


def locations_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longitude, latitude and lease count of every property location."""
    return proximity.lease_locations(Workspace(spark, data_dir).leases())


def location_stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops under 300 m from each property, with the distance over the earth's surface."""
    workspace = Workspace(spark, data_dir)
    pairs_df = proximity.RadiusSearch(workspace.stops()).pairs(
        proximity.lease_locations(workspace.leases())
    )
    return pairs_df.select("x", "y", "stop_seq", "distance_m")


def stops_within_300m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bus stops under 300 m from every lease's property."""
    counts_df = Workspace(spark, data_dir).leases_with_stops()
    return counts_df.select("lease_id", "x", "y", "num_bus_stops")


def stop_buffer_pairs(spark: SparkSession, data_dir: str, km: float = 0.3) -> DataFrame:
    """Join each lease to the stops in its degree-based buffer, with its match count on each row."""
    workspace = Workspace(spark, data_dir)
    leases_df = workspace.leases().select("lease_id", "x", "y")
    positions_df = property_positions(workspace.read("raw_leases"))
    return proximity.buffer_pairs(leases_df, workspace.stops(), km, positions_df).drop(
        "x", "y"
    )


def stop_buffer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish leases and stops, then count the stops in each lease's 1 km and 300 m buffer."""
    with Workspace(spark, data_dir) as workspace:
        table = workspace.table("leases")
        folder = workspace.folder("stops")
        stops_df = workspace.stops().selectExpr(
            "details AS bus_stop_id", "latitude", "longitude"
        )
        run_concurrently(
            spark,
            lambda: replace_table(workspace.leases(), table),
            lambda: write_csv(stops_df, folder),
        )
        counts_df = enrichment.count_stops_in_buffers(spark, table, folder)
        return materialise_as_table(
            counts_df.select(
                "lease_id", "longitude", "latitude", *enrichment.BUFFERS_KM
            )
        )


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's nearest bus stop and its distance, with no search radius limit."""
    workspace = Workspace(spark, data_dir)
    return proximity.nearest_stops(
        proximity.lease_locations(workspace.leases()), workspace.stops()
    )


def rent_by_stop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rent by nearby stop count for landed and non-landed homes."""
    workspace = Workspace(spark, data_dir)
    return market.rent_by_stop_count(workspace.leases(), workspace.stops())
