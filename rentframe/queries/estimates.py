"""Queries that predict rents for the extract and estimate property premiums and price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans import premiums, property_study, scoring
from rentframe.plans.enrichment import model_inputs
from rentframe.plans.segments import apply_per_segment
from rentframe.queries.workspace import Workspace
from rentframe.runtime import run_concurrently


def _train_then_score(workspace: Workspace, model_type: str) -> DataFrame:
    model_folder = workspace.folder("models")
    inputs, _ = run_concurrently(
        workspace.spark,
        lambda: model_inputs(
            workspace.model_leases(), workspace.read("rent_quartiles")
        ),
        lambda: scoring.save_models(workspace.model_tables(), model_folder, model_type),
    )
    return scoring.score_leases(
        inputs, model_folder, workspace.folder("scored"), model_type
    )


def score_leases_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extracted lease's rent with its segment's saved linear model."""
    return _train_then_score(Workspace(spark, data_dir), scoring.LINEAR)


def score_leases_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extracted lease's rent with the forest loaded from its saved node table."""
    return _train_then_score(Workspace(spark, data_dir), scoring.FOREST)


def project_rent_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's rent premium and its significance, controlling for area and date."""
    with Workspace(spark, data_dir) as workspace:
        return premiums.rent_premiums(spark, *workspace.model_table_names())


def property_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each valid lease's property as its out-of-fold mean log rent per sq ft."""
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        lambda segment, data: data.rows,
        "lease_id bigint, split string, price_level double",
        prepare=property_study.with_price_level,
    )


def price_level_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the property price level feature affects random forest and KNN performance."""
    with Workspace(spark, data_dir) as workspace:
        return property_study.price_level_study(spark, *workspace.model_table_names())
