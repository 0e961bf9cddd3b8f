"""Jobs that enrich cleaned leases with bus stop counts and quartiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.fields import LANDED, NONLANDED, classify_market_segment
from rentframe.operators.cleaning import clean_leases, property_positions
from rentframe.operators.joins import lookup_join
from rentframe.operators.proximity import StopCounter, with_buffer_counts
from rentframe.operators.quartiles import PROJECT_QUARTER
from rentframe.operators.ranking import with_rank
from rentframe.operators.rows import union_with_source
from rentframe.runtime import run_concurrently
from rentframe.sources.csv_files import read_csv
from rentframe.sources.tables import PARQUET, StorageFormat, replace_table

BUFFERS_KM = {"stops_1km": 1.0, "stops_300m": 0.3}


def clean_with_stop_count(raw_leases: DataFrame, stops: DataFrame) -> DataFrame:
    """Clean extracted leases and add the number of stops within walking distance of each."""
    return StopCounter(stops).add_to(
        clean_leases(raw_leases), property_positions(raw_leases)
    )


def count_stops_in_buffers(
    spark: SparkSession,
    lease_table: str,
    stop_csv_folder: str,
    buffers_km: Mapping[str, float] = BUFFERS_KM,
) -> DataFrame:
    """Add longitude, latitude and per-buffer counts of the exported stops to a table of leases.

    The default buffers are 1 km and 300 m.
    """
    stops = read_csv(spark, stop_csv_folder, schemas.STOP_CSV)
    return with_buffer_counts(spark.table(lease_table), stops, buffers_km)


def split_segments(leases: DataFrame) -> dict[str, DataFrame]:
    """Split leases into landed and non-landed segments, which are modelled separately."""
    segment = classify_market_segment(F.col("property_type"))
    return {name: leases.filter(segment == name) for name in (LANDED, NONLANDED)}


def model_inputs(leases: DataFrame, quartiles: DataFrame) -> dict[str, DataFrame]:
    """Build each segment's model input table from cleaned leases with stop counts.

    Landed homes have no bedroom or quartile data. Non-landed leases are inner joined to their
    project's published medians, producing one row per match.
    """
    segments = split_segments(leases)
    medians = quartiles.select(*PROJECT_QUARTER, "median_psf").filter(
        "median_psf IS NOT NULL"
    )
    with_medians = lookup_join(segments[NONLANDED], medians, PROJECT_QUARTER, "inner")
    return {
        LANDED: segments[LANDED].select(schemas.column_names(schemas.LANDED_DATA)),
        NONLANDED: with_medians.select(schemas.column_names(schemas.NONLANDED_DATA)),
    }


def build_model_tables(
    leases: DataFrame,
    quartiles: DataFrame,
    landed_table: str,
    nonlanded_table: str,
    storage: StorageFormat = PARQUET,
) -> DataFrame:
    """Overwrite both model tables from cleaned leases with stop counts, and return their union.

    Leases from the monthly refresh have no ``lease_id``, so IDs are assigned in feed order.
    """
    spark = leases.sparkSession
    if "lease_id" not in leases.columns:
        ranked = with_rank(leases, [], schemas.column_names(schemas.FEED_POSITION))
        leases = ranked.withColumnRenamed("rank_no", "lease_id")
    table_names = {LANDED: landed_table, NONLANDED: nonlanded_table}
    inputs = model_inputs(leases, quartiles)
    writes = (
        partial(replace_table, inputs[s], name, storage=storage)
        for s, name in table_names.items()
    )
    run_concurrently(spark, *writes)
    return union_with_source(
        "segment", {s: spark.table(name) for s, name in table_names.items()}
    )
