"""Queries that clean the lease extract and run data quality checks on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions import fields, quarters
from rentframe.operators import cleaning, quality
from rentframe.plans.refresh import load_leases_strictly
from rentframe.queries.workspace import Workspace
from rentframe.sources.quarantine import quarantine
from rentframe.sources.tables import read_folder, read_input


def clean_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw leases into typed columns and quarantine rows with an unparseable field."""
    workspace = Workspace(spark, data_dir)
    valid_df, invalid_df = cleaning.screen_leases(workspace.read("raw_leases"))
    quarantine(workspace.folder("quarantine"), leases=invalid_df)
    return valid_df


def rejected_lease_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid leases and return each field that failed to parse, with its raw value."""
    workspace = Workspace(spark, data_dir)
    invalid_df = cleaning.screen_leases(workspace.read("raw_leases")).rejected
    quarantine(workspace.folder("quarantine"), leases=invalid_df)
    quarantined_df = read_folder(
        spark, workspace.folder("quarantine/leases"), invalid_df.schema
    )
    return cleaning.rejected_fields(quarantined_df)


def strict_lease_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of the extract into an empty table; report failures per field."""
    with Workspace(spark, data_dir) as workspace:
        table = workspace.table("leases")
        spark.sql(
            f"CREATE TABLE {table} (lease_id bigint, {schemas.CLEAN_LEASE}) USING parquet"
        )
        return load_leases_strictly(workspace.read("raw_leases"), table)


def first_leases(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first valid leases in extract order."""
    return Workspace(spark, data_dir).leases().orderBy("lease_id").limit(count)


def area_band_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct floor area band with its type, midpoint and lease count."""
    leases_by_band = read_input(spark, data_dir, "raw_leases").groupBy("area_sqft")
    return leases_by_band.agg(
        fields.classify_area_band("area_sqft").alias("band_kind"),
        fields.AREA_BAND.parse("area_sqft").alias("midpoint"),
        F.count("*").alias("leases"),
    )


def lease_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases whose month code does not match the quarter they were published under."""
    return quality.date_conflicts(read_input(spark, data_dir, "raw_leases"))


def split_lease_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw lease to the landed or non-landed segment."""
    segment = fields.classify_market_segment(F.col("property_type")).alias("segment")
    return read_input(spark, data_dir, "raw_leases").select(
        "lease_id", "property_type", segment
    )


def leases_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid leases with missing or unexpected bedrooms, coordinates or district."""
    return quality.missing_value_flags(Workspace(spark, data_dir).leases())


def retain_published_quarters(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 4, 26)
) -> DataFrame:
    """Filter raw leases to the twelve quarters published as of the run date."""
    raw_df = read_input(spark, data_dir, "raw_leases")
    return raw_df.filter(quarters.is_published(F.col("ref_period"), run_date))


def impute_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedroom counts of non-landed leases with their property type's median."""
    imputed_df = quality.impute_bedrooms(Workspace(spark, data_dir).leases())
    return imputed_df.select("lease_id", "property_type", "bedrooms", "was_missing")
