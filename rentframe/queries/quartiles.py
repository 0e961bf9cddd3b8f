"""Queries that compare leases with the quartiles of rent per square foot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.operators import market, quartiles
from rentframe.queries.workspace import Workspace


def join_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published quartiles to every valid lease on project and quarter."""
    workspace = Workspace(spark, data_dir)
    return quartiles.with_quartiles(
        workspace.leases(), workspace.read("rent_quartiles")
    )


def leases_in_quartile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw leases to the quarters that have published quartiles."""
    workspace = Workspace(spark, data_dir)
    return quartiles.filter_to_quartile_periods(
        workspace.read("raw_leases"), workspace.read("rent_quartiles")
    )


def missing_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing quartiles and bedrooms per property type to assess feature coverage."""
    workspace = Workspace(spark, data_dir)
    return quartiles.missing_after_join(
        workspace.leases(), workspace.read("rent_quartiles")
    )


def project_quarter_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles for each non-landed project and quarter with at least ten leases."""
    return quartiles.computed_quartiles(Workspace(spark, data_dir).leases())


def reconcile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published and computed medians, including unmatched keys from either side."""
    workspace = Workspace(spark, data_dir)
    computed_df = quartiles.computed_quartiles(workspace.leases())
    return quartiles.reconcile(computed_df, workspace.read("rent_quartiles"))


def lease_quartile_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leases below, within and above their project's IQR, by district and quarter."""
    workspace = Workspace(spark, data_dir)
    return quartiles.quartile_positions(
        workspace.leases(), workspace.read("rent_quartiles")
    )


def approx_district_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of rent per square foot by district and quarter, without sorting."""
    return market.approximate_district_quartiles(Workspace(spark, data_dir).leases())


def rent_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly trends in median rent per square foot by segment, district and project."""
    return market.rent_trends(Workspace(spark, data_dir).leases())
