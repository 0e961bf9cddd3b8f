"""Queries for data profiling and exploratory analysis before modelling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.models.presets import EDA_VARIABLES
from rentframe.operators import profiling
from rentframe.operators.rows import union_with_source
from rentframe.queries.workspace import Workspace
from rentframe.runtime import run_concurrently
from rentframe.sources.tables import read_input

CATEGORY_COLUMNS = (
    "ref_period",
    "property_type",
    "district",
    "no_of_bedroom",
    "project",
)
FLAT_TABLES = (
    "raw_leases",
    "rent_quartiles",
    "raw_stops",
    "landed_data",
    "nonlanded_data",
)


def approx_distinct_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct project and street counts per quarter as a cheap completeness check."""
    counts_df = profiling.approximate_distinct(
        read_input(spark, data_dir, "raw_leases"),
        ["ref_period"],
        {"projects": "project", "streets": "street"},
    )
    return counts_df.withColumnRenamed("n_rows", "leases")


def lease_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of the extract's categorical columns."""
    return profiling.value_counts(
        read_input(spark, data_dir, "raw_leases"), CATEGORY_COLUMNS
    )


def unlocated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model table rows with a missing easting (x = 0), by segment and northing (y)."""
    leases_df = union_with_source("segment", Workspace(spark, data_dir).model_tables())
    return (
        leases_df.filter("x = 0")
        .groupBy("segment", "y")
        .agg(F.count("*").alias("n_rows"))
    )


def lease_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and non-null counts of the flat input tables."""
    tables = {name: read_input(spark, data_dir, name) for name in FLAT_TABLES}
    profiles = {name: profiling.table_profile(df) for name, df in tables.items()}
    return union_with_source("table_name", profiles)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment correlations among rent and numeric features to detect collinearity."""
    tables = Workspace(spark, data_dir).model_tables()
    matrices = {s: profiling.correlations(tables[s], EDA_VARIABLES[s]) for s in tables}
    return union_with_source("segment", matrices)


def feature_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of rent and numeric features as a scalable scatter matrix."""
    tables = Workspace(spark, data_dir).model_tables()
    tasks = (
        partial(profiling.pair_histograms, tables[s], EDA_VARIABLES[s]) for s in tables
    )
    return union_with_source(
        "segment", dict(zip(tables, run_concurrently(spark, *tasks)))
    )
