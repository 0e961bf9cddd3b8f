"""Queries that compare the rent models with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans import ablation, backtest, comparison, explanations
from rentframe.queries.workspace import Workspace


def compare_rent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear, KNN and random forest models against a constant baseline."""
    with Workspace(spark, data_dir) as workspace:
        return comparison.compare_rent_models(spark, *workspace.model_table_names())


def refit_on_ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune each model on its top ten features and compare test errors before and after."""
    with Workspace(spark, data_dir) as workspace:
        return comparison.refit_on_ranked_features(
            spark, *workspace.model_table_names()
        )


def tuned_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions and residuals for the tuned KNN and random forest models."""
    with Workspace(spark, data_dir) as workspace:
        return comparison.tuned_model_residuals(spark, *workspace.model_table_names())


def feature_ablation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stop counts, districts and published medians each affect model performance."""
    with Workspace(spark, data_dir) as workspace:
        return ablation.feature_ablation_study(spark, *workspace.model_table_names())


def backtest_rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a log rent model on each quarter, training on the preceding twelve quarters."""
    with Workspace(spark, data_dir) as workspace:
        return backtest.backtest_rent_model(spark, *workspace.model_table_names())


def explain_rent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain all log-linear and forest test predictions, with all other leases as background."""
    with Workspace(spark, data_dir) as workspace:
        return explanations.explain_rent_models(spark, *workspace.model_table_names())
