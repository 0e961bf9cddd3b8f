"""Queries on the random forest rent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.fields import LANDED
from rentframe.models import presets
from rentframe.models.dataset import Dataset
from rentframe.models.forest import NODE_SCHEMA
from rentframe.models.forest_growth import (
    ABSOLUTE_ERROR,
    CRITERIA,
    POISSON,
    SQUARED_ERROR,
    fit_forest,
)
from rentframe.models.forest_tuning import tune_forest
from rentframe.models.metrics import RANKING_SCHEMA, rank_features
from rentframe.operators.rows import prepend_literal_columns, union_with_source
from rentframe.plans import forest_study, scoring
from rentframe.plans.segments import MIN_ROWS_FOR_TUNING, apply_per_segment
from rentframe.queries.workspace import Workspace
from rentframe.sources.tables import read_folder, read_input


def _fit_and_predict(spark: SparkSession, data_dir: str, criterion: str) -> DataFrame:
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        lambda segment, data: fit_forest(data, criterion).predict(data.rows),
        "lease_id bigint, split string, rent double, predicted double",
    )


def forest_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every lease's rent with a forest that splits on squared error."""
    return _fit_and_predict(spark, data_dir, SQUARED_ERROR)


def forest_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every lease's rent with an absolute-error forest (outlier-robust median leaves)."""
    return _fit_and_predict(spark, data_dir, ABSOLUTE_ERROR)


def forest_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every lease's rent with a forest that splits on Poisson deviance."""
    return _fit_and_predict(spark, data_dir, POISSON)


def forest_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the landed forest's criterion and tree count with 5-fold cross-validation."""

    def run_grid_search(segment: str, data: Dataset) -> list[tuple]:
        tuning_result = tune_forest(data, list(CRITERIA), presets.TREE_COUNTS)
        return [(*score, score == tuning_result.best) for score in tuning_result.scores]

    return apply_per_segment(
        {LANDED: read_input(spark, data_dir, "landed_data")},
        run_grid_search,
        "criterion string, n_trees int, mean_mae double, baseline_mae double, is_best boolean",
        MIN_ROWS_FOR_TUNING,
    ).drop("segment")


def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top features of each absolute-error forest by impurity-based importance."""

    def rank_by_importance(segment: str, data: Dataset) -> list[tuple]:
        importances = fit_forest(data).importances()
        return rank_features(importances, presets.TOP_FOREST_FEATURES[segment])

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(), rank_by_importance, RANKING_SCHEMA
    )


def forest_selected_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the absolute-error forest on manually selected features and predict on the test set."""

    def refit_and_predict(segment: str, data: Dataset) -> DataFrame:
        model = forest_study.selected_forest(segment, data)
        return prepend_literal_columns(model.predict(data.test), n_trees=len(model))

    schema = "lease_id bigint, n_trees int, rent double, predicted double"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        refit_and_predict,
        schema,
        MIN_ROWS_FOR_TUNING,
    )


def forest_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the absolute-error forests as node tables and read them back."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.model_tables()
    folder = workspace.folder("models")
    scoring.save_models(tables, folder, scoring.FOREST)
    paths = {
        segment: scoring.model_path(folder, scoring.FOREST, segment)
        for segment in tables
    }
    node_tables = {
        s: read_folder(spark, path, NODE_SCHEMA) for s, path in paths.items()
    }
    return union_with_source("segment", node_tables)


def forest_rent_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full random forest study and return each model's hyperparameters and metrics."""
    with Workspace(spark, data_dir) as workspace:
        table_names = workspace.model_table_names()
        return forest_study.forest_rent_study(
            spark, *table_names, workspace.folder("study")
        )
