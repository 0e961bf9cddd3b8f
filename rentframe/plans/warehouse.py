"""Rebuild the whole warehouse, from the raw feeds through to the model tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators.proximity import with_stop_count
from rentframe.operators.rows import prepend_literal_columns, union_batches
from rentframe.plans.enrichment import build_model_tables
from rentframe.plans.refresh import (
    PARTITION_COLUMNS,
    refresh_median_rentals,
    stage_rental_contracts,
)
from rentframe.runtime import run_concurrently
from rentframe.sources.tables import (
    PARQUET,
    SESSION_CATALOG,
    StorageFormat,
    replace_table,
    get_table_format,
)

TABLES = (
    "rental_contracts",
    "median_rentals",
    "bus_stops",
    "landed_data",
    "nonlanded_data",
)


def publish_warehouse(
    spark: SparkSession,
    run_date: date,
    lease_folder: str,
    median_folder: str,
    stop_folder: str,
    database: str,
    run_folder: str,
    storage: StorageFormat = PARQUET,
    catalog: str = SESSION_CATALOG,
) -> DataFrame:
    """Overwrite a database's lease, quartile, stop and model tables, and return quarterly totals.

    Totals are read back from the published tables, so they reflect what users will see. Staged and
    quarantined rows are written under ``<run_folder>/<run_date>``; reruns reuse completed stages.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}.{database}")
    qualified_names = [f"{catalog}.{database}.{table}" for table in TABLES]
    lease_table, median_table, stop_table, *model_tables = qualified_names

    def publish_leases_and_stops() -> None:
        folders = lease_folder, stop_folder, run_folder
        leases, stops = stage_rental_contracts(spark, run_date, *folders)
        replace_table(stops, stop_table, storage=storage)
        replace_table(
            with_stop_count(leases, stops), lease_table, PARTITION_COLUMNS, storage
        )

    def publish_quartiles() -> None:
        quarantine_folder = f"{run_folder}/{run_date.isoformat()}/quarantine"
        refresh_median_rentals(
            spark, run_date, median_folder, median_table, quarantine_folder, storage
        )

    run_concurrently(spark, publish_leases_and_stops, publish_quartiles)
    build_model_tables(
        spark.table(lease_table), spark.table(median_table), *model_tables, storage
    )

    published = union_batches(
        prepend_literal_columns(
            spark.table(name),
            table_name=table,
            storage_format=get_table_format(spark, name),
        )
        for table, name in zip(TABLES, qualified_names)
    )
    return published.groupBy("table_name", "ref_period", "storage_format").agg(
        F.count("*").alias("row_count"),
        F.sum("rent").alias("total_rent"),
        F.sum("num_bus_stops").alias("total_bus_stops"),
        F.sum("median_psf").alias("total_median_psf"),
    )
