"""Queries that run the refresh, export and merge jobs on the archived feeds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators.rows import (
    prepend_literal_columns,
    union_batches,
    union_with_source,
)
from rentframe.plans import exports, incremental, refresh, warehouse
from rentframe.queries.workspace import Workspace
from rentframe.runtime import materialise
from rentframe.sources import versions
from rentframe.sources.tables import StorageFormat, read_merged
from rentframe.streaming.replay import split_into_batches

# Scheduled run dates: leases are refreshed on the 20th of a month, quartiles on the 1st.
MARCH_RUN, APRIL_RUN, MAY_RUN, AUGUST_RUN = (
    date(2024, month, 20) for month in (3, 4, 5, 8)
)
QUARTILE_RUN_DATE = date(2024, 5, 1)


class _MonthlyRefresh:
    """Monthly refresh job configured for repeated runs against the same target table."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.inputs = workspace.landed("lease_feed", "stop_feed")
        self.table = workspace.table("rental_contracts")
        self.run_folder = workspace.folder("runs")

    def stage(self, run_date: date) -> None:
        refresh.stage_rental_contracts(
            self.spark, run_date, *self.inputs, self.run_folder
        )

    def run(self, run_date: date, keep_versions: int | None = None) -> DataFrame:
        locations = *self.inputs, self.table, self.run_folder
        return refresh.refresh_rental_contracts(
            self.spark, run_date, *locations, keep_versions=keep_versions
        )

    def version_totals(self, by_name_only: bool = False) -> DataFrame:
        """Snapshot totals for every stored version, or only the current one read by table name."""
        return union_batches(
            prepend_literal_columns(
                self.totals(None if by_name_only else version.table),
                run_date=date.fromisoformat(version.label),
                is_current=version.is_current,
            )
            for version in versions.stored_versions(self.spark, self.table)
            if version.is_current or not by_name_only
        )

    def totals(self, version: str | None = None) -> DataFrame:
        """Materialise the table's quarterly totals before a later run replaces its data."""
        by_quarter = self.spark.table(version or self.table).groupBy("ref_period")
        return materialise(
            by_quarter.agg(
                F.count("*").alias("leases"),
                F.sum("rent").alias("total_rent"),
                F.sum("num_bus_stops").alias("total_bus_stops"),
            )
        )


def refresh_rental_contracts(
    spark: SparkSession, data_dir: str, run_date: date = MAY_RUN
) -> DataFrame:
    """Publish the cleaned leases of the twelve current quarters with their nearby stop counts."""
    with Workspace(spark, data_dir) as workspace:
        job = _MonthlyRefresh(workspace)
        columns = job.run(run_date).columns
        return workspace.take_published(job.table).select(columns)


def refresh_window_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same table in April and August, returning quarterly totals after each run."""
    with Workspace(spark, data_dir) as workspace:
        job, snapshots = _MonthlyRefresh(workspace), []
        for run_date in (APRIL_RUN, AUGUST_RUN):
            job.run(run_date)
            snapshots.append(prepend_literal_columns(job.totals(), run_date=run_date))
    return union_batches(snapshots)


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the April table's totals before and after resuming an interrupted May refresh."""
    with Workspace(spark, data_dir) as workspace:
        job = _MonthlyRefresh(workspace)
        job.run(APRIL_RUN)
        job.stage(MAY_RUN)
        interrupted_totals = job.totals()
        job.run(MAY_RUN)
        return union_with_source(
            "phase", {"stopped": interrupted_totals, "resumed": job.totals()}
        )


def expire_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a table three times, retaining two versions, then expire all but one.

    The final expiry is interrupted after its first step and rerun. Return quarterly totals for
    each stored version before and after it, and for the table read by name while it is interrupted.
    """
    with Workspace(spark, data_dir) as workspace:
        job = _MonthlyRefresh(workspace)
        for run_date in (MARCH_RUN, APRIL_RUN, MAY_RUN):
            job.run(run_date, keep_versions=2)
        totals_by_phase = {"keep_two": job.version_totals()}
        versions.plan_expiry(spark, job.table, keep=1)[0].take()
        totals_by_phase["stopped"] = job.version_totals(by_name_only=True)
        versions.expire_versions(spark, job.table, keep=1)
        totals_by_phase["keep_one"] = job.version_totals()
    return union_with_source("phase", totals_by_phase).select(
        "phase",
        "run_date",
        "ref_period",
        "is_current",
        "leases",
        "total_rent",
        "total_bus_stops",
    )


def refresh_median_rentals(
    spark: SparkSession, data_dir: str, run_date: date = QUARTILE_RUN_DATE
) -> DataFrame:
    """Publish rents per square foot by project and quarter as of the run date."""
    with Workspace(spark, data_dir) as workspace:
        [feed] = workspace.landed("median_feed")
        table = workspace.table("median_rentals")
        refresh.refresh_median_rentals(
            spark, run_date, feed, table, workspace.folder("quarantine")
        )
        return workspace.take_published(table)


def publish_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = AUGUST_RUN
) -> DataFrame:
    """Publish the lease, quartile, stop and model tables as ORC and return quarterly totals."""
    with Workspace(spark, data_dir) as workspace:
        feeds = workspace.landed("lease_feed", "median_feed", "stop_feed")
        output_args = workspace.database, workspace.folder("runs"), StorageFormat("orc")
        return materialise(
            warehouse.publish_warehouse(spark, run_date, *feeds, *output_args)
        )


def extract_and_profile_feeds(
    spark: SparkSession, data_dir: str, run_date: date = AUGUST_RUN
) -> DataFrame:
    """Report the size and completeness of the two tables that a refresh would publish."""
    with Workspace(spark, data_dir) as workspace:
        return refresh.profile_feeds(
            spark, run_date, *workspace.landed("lease_feed", "median_feed")
        )


def _run_export_job(
    workspace: Workspace, job: Callable[..., DataFrame], *archives: str
) -> DataFrame:
    with workspace:
        return job(
            workspace.spark,
            *workspace.landed(*archives),
            *map(workspace.folder, ("export", "quarantine")),
        )


def export_merged_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest leases with their project's quartiles as CSV."""
    workspace = Workspace(spark, data_dir)
    return _run_export_job(
        workspace, exports.export_merged_leases, "lease_feed", "median_feed"
    )


def build_bi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting CSV of cleaned leases and quartiles directly from both feeds."""
    workspace = Workspace(spark, data_dir)
    return _run_export_job(
        workspace, exports.build_reporting_table, "lease_feed", "median_feed"
    )


def transform_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the upstream merged CSV files into the reporting CSV."""
    return _run_export_job(
        Workspace(spark, data_dir), exports.transform_merged_csv, "merged_csv"
    )


def export_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bus stop locations from XML to CSV, deduplicated by stop name."""
    return _run_export_job(
        Workspace(spark, data_dir), exports.export_bus_stops, "stop_feed"
    )


def merge_refetched_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current leases table by incrementally merging each batch of the feed."""
    workspace = Workspace(spark, data_dir)
    table_folder = workspace.folder("leases")
    for batch_id, batch_df in enumerate(
        split_into_batches(workspace.read("lease_feed"), "doc_id")
    ):
        incremental.merge_lease_batch(
            batch_df, table_folder, workspace.folder("quarantine"), batch_id
        )
    return incremental.read_merged_leases(spark, table_folder)


def upsert_quartile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quartile history table by incrementally upserting each batch of the feed."""
    workspace = Workspace(spark, data_dir)
    table_folder = workspace.folder("history")
    for batch_id, batch_df in enumerate(
        split_into_batches(workspace.read("median_feed"), "doc_id")
    ):
        incremental.upsert_quartile_batch(
            batch_df, table_folder, workspace.folder("quarantine"), batch_id
        )
    return read_merged(spark, table_folder, incremental.QUARTILE_HISTORY)
