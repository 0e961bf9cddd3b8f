"""Queries on the linear rent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.models import diagnostics, linear, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.linear import LOG_RENT, TARGETS, LeastSquares
from rentframe.models.metrics import residual_table
from rentframe.operators.quartiles import with_quartiles
from rentframe.plans import linear_study, scoring
from rentframe.plans.segments import apply_per_segment
from rentframe.queries.workspace import Workspace
from rentframe.sources.csv_files import write_csv


def _build_scaled_least_squares(data: Dataset) -> LeastSquares:
    return LeastSquares.of(data.train, data.scaled().encoder)


def linear_rent_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full linear study and return each model's training and test metrics."""
    with Workspace(spark, data_dir) as workspace:
        table_names = workspace.model_table_names()
        return linear_study.linear_rent_study(
            spark, *table_names, workspace.folder("study")
        )


def unscaled_linear_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marginal rent effects per square foot, bus stop, year or district, and test errors."""
    with Workspace(spark, data_dir) as workspace:
        return linear_study.linear_effects(
            spark, *workspace.model_table_names(), workspace.folder("study")
        )


def bi_linear_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting CSV, run the linear study on it and return each segment's metrics."""
    with Workspace(spark, data_dir) as workspace:
        csv_path = workspace.passing_folder("report")
        write_csv(
            with_quartiles(workspace.leases(), workspace.read("rent_quartiles")),
            csv_path,
        )
        return linear_study.reporting_linear_study(
            spark, csv_path, workspace.folder("study"), has_ids=True
        )


def feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unscaled feature's variance inflation factor (VIF) over all valid leases."""

    def compute_vif(segment: str, data: Dataset) -> list[tuple]:
        ols = LeastSquares.of(data.rows, data.encoder, targets=[])
        return list(ols.variance_inflation().items()) if ols.n_rows else []

    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(
        tables, compute_vif, "feature string, vif double", min_train_rows=0
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rent and log rent; return each coefficient's standard error, significance and 95% CI."""

    def fit_coefficients(segment: str, data: Dataset) -> list[tuple]:
        ols = _build_scaled_least_squares(data)
        fits = (ols.fit(target) for target in TARGETS)
        return [
            (fit.model.target, *row) for fit in fits for row in fit.coefficient_rows()
        ]

    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(
        tables, fit_coefficients, f"target string, {linear.COEFFICIENT_SCHEMA}"
    )


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of fit statistics and residual diagnostics per linear model."""

    def summarise_fits(segment: str, data: Dataset) -> list[tuple]:
        ols = _build_scaled_least_squares(data)
        rows = diagnostics.summary_rows(
            data.train, [ols.fit(target) for target in TARGETS]
        )
        return [(target, *row) for target, row in zip(TARGETS, rows)]

    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(
        tables, summarise_fits, f"target string, {diagnostics.SUMMARY_SCHEMA}"
    )


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lease's OLS prediction and residual, with axis limits for plotting."""

    def compute_residuals(segment: str, data: Dataset) -> DataFrame:
        return residual_table(scoring.fit_linear_model(data).predict(data.rows))

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        compute_residuals,
        "lease_id bigint, split string, rent double, predicted double, residual double, "
        "axis_min double, axis_max double",
    )


def log_rent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every lease's log rent and back-transform it to the original scale."""

    def predict(segment: str, data: Dataset) -> DataFrame:
        model = scoring.fit_linear_model(data, LOG_RENT)
        scored_df = data.rows.withColumns(
            {"log_rent": F.ln("rent"), "predicted_log": model.value()}
        )
        return scored_df.withColumn("predicted_rent", F.exp("predicted_log"))

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        predict,
        "lease_id bigint, split string, rent double, log_rent double, predicted_log double, "
        "predicted_rent double",
    )


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop insignificant features from the log rent model and return the final fit."""

    def eliminate_features(segment: str, data: Dataset) -> list[tuple]:
        return _build_scaled_least_squares(data).eliminate_backward(LOG_RENT).rows()

    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(tables, eliminate_features, linear.ELIMINATION_SCHEMA)


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest coefficients of each segment's model after backward elimination."""

    def rank_coefficients(segment: str, data: Dataset) -> list[tuple]:
        return (
            _build_scaled_least_squares(data)
            .eliminate_backward(LOG_RENT)
            .final.ranking_rows()
        )

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        rank_coefficients,
        linear.RANKING_SCHEMA,
    )


def linear_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for the linear model's prediction on every test lease."""

    def explain_predictions(segment: str, data: Dataset) -> DataFrame:
        model = scoring.fit_linear_model(data)
        return shapley.linear_shapley_values(model, data.test, data.background_sample())

    schema = "lease_id bigint, feature string, phi double, base_value double"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(), explain_predictions, schema
    )
