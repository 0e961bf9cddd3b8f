"""CSV export jobs for downstream teams. Each reads its output back and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentframe import schemas
from rentframe.functions.fields import DECIMAL
from rentframe.operators.cleaning import screen_lease_numbers, screen_leases
from rentframe.operators.quartiles import filter_to_quartile_periods, with_quartiles
from rentframe.operators.rows import ValidationResult
from rentframe.plans.extract import (
    ExtractResult,
    current_leases,
    current_quartiles,
    current_stops,
)
from rentframe.runtime import materialise, run_concurrently
from rentframe.sources.csv_files import (
    read_csv,
    read_external_csv,
    validate_records,
    write_csv,
)
from rentframe.sources.json_feeds import LEASE_FEED, MEDIAN_FEED, read_responses
from rentframe.sources.quarantine import quarantine
from rentframe.sources.stop_list import read_stop_files


def _export(
    extract: ExtractResult, schema: str, output_folder: str, quarantine_folder: str
) -> DataFrame:
    spark = extract.rows.sparkSession
    run_concurrently(
        spark,
        lambda: quarantine(quarantine_folder, **extract.rejected),
        lambda: write_csv(
            extract.rows.select(schemas.column_names(schema)), output_folder
        ),
    )
    return read_csv(spark, output_folder, schema)


def _leases_with_quartiles(
    spark: SparkSession,
    lease_folder: str,
    median_folder: str,
    validator: Callable[[DataFrame], ValidationResult],
) -> ExtractResult:
    """Join the lease and median feeds. Lease documents in unpublished quarters are not parsed."""
    quartiles = current_quartiles(read_responses(spark, MEDIAN_FEED, median_folder))
    responses = filter_to_quartile_periods(
        read_responses(spark, LEASE_FEED, lease_folder), quartiles.rows
    )
    leases = current_leases(responses, validator)
    merged = with_quartiles(leases.rows, quartiles.rows)
    return ExtractResult(merged, leases.rejected | quartiles.rejected)


def export_merged_leases(
    spark: SparkSession,
    lease_folder: str,
    median_folder: str,
    output_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Export the latest leases with project quartiles, keeping bands and month codes as strings."""
    merged = _leases_with_quartiles(
        spark, lease_folder, median_folder, screen_lease_numbers
    )
    return _export(merged, schemas.MERGED_CSV, output_folder, quarantine_folder)


def build_reporting_table(
    spark: SparkSession,
    lease_folder: str,
    median_folder: str,
    output_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Export fully cleaned leases with quartiles, directly from the lease and median feeds."""
    merged = _leases_with_quartiles(spark, lease_folder, median_folder, screen_leases)
    return _export(merged, schemas.REPORTING_CSV, output_folder, quarantine_folder)


def read_merged_records(spark: SparkSession, input_folder: str) -> ExtractResult:
    """Read merged lease CSV files as strings, materialising them so they are parsed only once."""
    records = materialise(
        read_external_csv(spark, input_folder, schemas.RAW_MERGED_FIELDS)
    )
    valid, malformed = validate_records(records)
    return ExtractResult(valid, {"csv_records": malformed})


def transform_merged_csv(
    spark: SparkSession, input_folder: str, output_folder: str, quarantine_folder: str
) -> DataFrame:
    """Build the reporting table from merged lease CSV files. Unparseable quartiles become null."""
    records, rejected = read_merged_records(spark, input_folder)
    valid, invalid = screen_leases(records)
    quartile_columns = schemas.column_names(schemas.QUARTILE_FIELDS)
    parsed = valid.withColumns({name: DECIMAL.parse(name) for name in quartile_columns})
    extract = ExtractResult(parsed, rejected | {"leases": invalid})
    return _export(extract, schemas.REPORTING_CSV, output_folder, quarantine_folder)


def export_bus_stops(
    spark: SparkSession, stop_folder: str, output_folder: str, quarantine_folder: str
) -> DataFrame:
    """Export one position per bus stop name from the raw XML stop list."""
    stops = current_stops(read_stop_files(spark, stop_folder))
    return _export(stops, schemas.STOP_CSV, output_folder, quarantine_folder)
