"""Scheduled refresh jobs that publish the lease and quartile tables from the raw feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.operators import cleaning
from rentframe.operators.profiling import table_profile
from rentframe.operators.proximity import WALKING_RADIUS_M, with_stop_count
from rentframe.operators.rows import union_with_source
from rentframe.plans.extract import (
    ExtractResult,
    current_leases,
    current_quartiles,
    current_stops,
)
from rentframe.runtime import (
    path_exists,
    run_concurrently,
    create_small_dataframe,
    touch,
)
from rentframe.sources.json_feeds import LEASE_FEED, MEDIAN_FEED, read_responses
from rentframe.sources.quarantine import quarantine
from rentframe.sources.stop_list import read_stop_files
from rentframe.sources.tables import PARQUET, StorageFormat, read_folder, replace_table
from rentframe.sources.versions import expire_versions

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("ref_period",)


def _load_or_compute_stage(
    spark: SparkSession,
    day_folder: str,
    name: str,
    schema: str,
    extract: Callable[[], ExtractResult],
) -> DataFrame:
    """Return a stage's output, computing it only if no previous attempt completed."""
    folder = f"{day_folder}/{name}"
    marker = f"{day_folder}/{name}/_FINISHED"
    if path_exists(spark, marker):
        log.info("reusing the finished stage in %s", folder)
    else:
        rows, rejected = extract()
        run_concurrently(
            spark,
            lambda: quarantine(f"{day_folder}/quarantine", **rejected),
            lambda: rows.write.parquet(folder, mode="overwrite"),
        )
        touch(spark, marker)
    return read_folder(spark, folder, schema)


def _publish(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    storage: StorageFormat,
    run_date: date,
    keep_versions: int | None,
) -> DataFrame:
    """Write the rows as the table version for ``run_date``, optionally expiring old versions."""
    replace_table(rows, table, partition_by, storage, f"{run_date:%Y%m%d}")
    if keep_versions is not None:
        expire_versions(rows.sparkSession, table, keep_versions)
    return rows.sparkSession.table(table).select(rows.columns)


def stage_rental_contracts(
    spark: SparkSession,
    run_date: date,
    lease_folder: str,
    stop_folder: str,
    run_folder: str,
) -> list[DataFrame]:
    """Clean and stage the leases and stops for a monthly refresh, without publishing them.

    Both outputs and any quarantined rows are written under ``<run_folder>/<run_date>``.
    """
    day_folder = f"{run_folder}/{run_date.isoformat()}"

    def extract_leases() -> ExtractResult:
        return current_leases(read_responses(spark, LEASE_FEED, lease_folder, run_date))

    def extract_stops() -> ExtractResult:
        return current_stops(read_stop_files(spark, stop_folder))

    lease_schema = f"{schemas.FEED_POSITION}, {schemas.CLEAN_LEASE}"
    return run_concurrently(
        spark,
        lambda: _load_or_compute_stage(
            spark, day_folder, "leases", lease_schema, extract_leases
        ),
        lambda: _load_or_compute_stage(
            spark, day_folder, "stops", schemas.STOP_CSV, extract_stops
        ),
    )


def refresh_rental_contracts(
    spark: SparkSession,
    run_date: date,
    lease_folder: str,
    stop_folder: str,
    table: str,
    run_folder: str,
    radius_m: float = WALKING_RADIUS_M,
    storage: StorageFormat = PARQUET,
    keep_versions: int | None = None,
) -> DataFrame:
    """Overwrite the table with cleaned leases and nearby stop counts for the published quarters.

    The full overwrite applies late arrivals, corrections and cancellations, and drops expired
    quarters. A retry with the same ``run_folder`` and date reuses completed stages; pass a new
    folder to reread the feeds. If ``keep_versions`` is set, only that many table versions are
    retained afterwards.
    """
    leases, stops = stage_rental_contracts(
        spark, run_date, lease_folder, stop_folder, run_folder
    )
    enriched_leases = with_stop_count(leases, stops, radius_m)
    return _publish(
        enriched_leases, table, PARTITION_COLUMNS, storage, run_date, keep_versions
    )


def refresh_median_rentals(
    spark: SparkSession,
    run_date: date,
    median_folder: str,
    table: str,
    quarantine_folder: str,
    storage: StorageFormat = PARQUET,
    keep_versions: int | None = None,
) -> DataFrame:
    """Overwrite the table of published rents per square foot with the feed's latest values."""
    responses = read_responses(spark, MEDIAN_FEED, median_folder, run_date)
    entries, rejected = current_quartiles(responses)
    quarantine(quarantine_folder, **rejected)
    return _publish(entries, table, (), storage, run_date, keep_versions)


def profile_feeds(
    spark: SparkSession, run_date: date, lease_folder: str, median_folder: str
) -> DataFrame:
    """Dry-run the lease and quartile extracts and report their size and completeness."""
    leases, quartiles = run_concurrently(
        spark,
        lambda: current_leases(
            read_responses(spark, LEASE_FEED, lease_folder, run_date)
        ),
        lambda: current_quartiles(
            read_responses(spark, MEDIAN_FEED, median_folder, run_date)
        ),
    )
    published_leases = leases.rows.drop(*schemas.column_names(schemas.FEED_POSITION))
    return union_with_source(
        "table_name",
        {
            "rental_contracts": table_profile(published_leases),
            "median_rentals": table_profile(quartiles.rows),
        },
    )


def load_leases_strictly(
    raw: DataFrame, table: str, storage: StorageFormat = PARQUET
) -> DataFrame:
    """Overwrite the table only if every lease passes validation, and report failures per field."""
    spark = raw.sparkSession
    invalid_fields = cleaning.rejected_fields(cleaning.screen_leases(raw).rejected)
    field_stats = (
        invalid_fields.groupBy("field_name")
        .agg(F.count("*"), F.min("lease_id"))
        .collect()
    )
    failures = {name: stats for name, *stats in field_stats}
    if not failures:
        replace_table(
            cleaning.clean_leases(raw, on_error="raise"),
            table,
            PARTITION_COLUMNS,
            storage,
        )
    row_count = spark.table(table).count() if spark.catalog.tableExists(table) else 0
    return create_small_dataframe(
        spark,
        [
            (name, *failures.get(name, (0, None)), not failures, row_count)
            for name in cleaning.ALL_FIELDS
        ],
        "field_name string, bad_rows bigint, first_bad_lease_id bigint, "
        "published boolean, table_rows bigint",
    )
