"""Linear regression rent studies: EDA, fitting, diagnostics and evaluation per segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.fields import LANDED
from rentframe.models import diagnostics, linear, presets
from rentframe.models.dataset import Dataset
from rentframe.models.linear import (
    LOG_RENT,
    RENT,
    TARGETS,
    LeastSquares,
    LinearFit,
    LinearModel,
)
from rentframe.models.metrics import metric_columns, regression_metrics
from rentframe.operators.profiling import correlations, pair_histograms
from rentframe.operators.quartiles import missing_counts
from rentframe.plans.enrichment import split_segments
from rentframe.plans.segments import (
    read_model_tables,
    apply_per_segment,
    write_study_artifacts,
)
from rentframe.runtime import (
    run_concurrently,
    create_small_dataframe,
    materialise_as_table,
)
from rentframe.sources.csv_files import read_csv
from rentframe.sources.tables import read_folder

SELECTED = "log_rent_selected"

_SCORES_SCHEMA = "split string, n_rows bigint, n_features int, r2 double, mae double, mse double, rmse double"


def _predictions(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one prediction row per lease and model variant, in a single scan."""
    variants = (
        F.struct(
            F.lit(name).alias("variant"),
            F.lit(len(model.encoder.features)).alias("n_features"),
            F.expr(TARGETS[model.target]).alias("truth"),
            model.value().alias("fitted"),
            model.rent().alias("predicted_rent"),
        )
        for name, model in models.items()
    )
    return df.select("lease_id", "split", "rent", F.inline(F.array(*variants)))


def _score_variants(
    data: Dataset, fits: Mapping[str, LinearFit], rescale_test: bool
) -> DataFrame:
    models = {name: fit.model for name, fit in fits.items()}
    predictions = _predictions(data.rows, models)
    if rescale_test:
        rescaled = {
            name: replace(model, encoder=model.encoder.scaled_to(data.test))
            for name, model in models.items()
        }
        predictions = _predictions(data.train, models).union(
            _predictions(data.test, rescaled)
        )
    return predictions.groupBy("variant", "split", "n_features").agg(
        *metric_columns("truth", "fitted"),
        F.expr("avg(abs(rent - predicted_rent)) AS rent_mae"),
    )


def _build_fit_reports(
    data: Dataset, fits: Mapping[str, LinearFit]
) -> dict[str, DataFrame]:
    coefficients = [
        (name, *row) for name, fit in fits.items() for row in fit.coefficient_rows()
    ]
    summaries = diagnostics.summary_rows(data.train, list(fits.values()))
    train_predictions = _predictions(
        data.train, {name: fit.model for name, fit in fits.items()}
    )
    return {
        "coefficients": create_small_dataframe(
            data.spark, coefficients, f"variant string, {linear.COEFFICIENT_SCHEMA}"
        ),
        "summaries": create_small_dataframe(
            data.spark,
            [(name, *row) for name, row in zip(fits, summaries)],
            f"variant string, {diagnostics.SUMMARY_SCHEMA}",
        ),
        "residuals": train_predictions.selectExpr(
            "variant", "lease_id", "truth", "fitted", "truth - fitted AS residual"
        ),
    }


def _fit_variants(solver: LeastSquares) -> dict[str, LinearFit]:
    fits = {target: solver.fit(target) for target in TARGETS}
    return fits | {SELECTED: solver.eliminate_backward(LOG_RENT).final}


def _build_least_squares(
    data: Dataset, scaled: bool, targets: Sequence[str] = tuple(TARGETS)
) -> LeastSquares:
    """Build the least-squares solver for the training split.

    Scaling maps constant features to 0. Without scaling they are collinear with the intercept,
    so they are dropped.
    """
    if scaled:
        return LeastSquares.of(data.train, data.scaled().encoder, targets)
    return LeastSquares.of(data.train, data.encoder, targets).without_constants()


def linear_effects(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    output_folder: str,
    scaled: bool = False,
) -> DataFrame:
    """Return each feature's per-unit effect on rent, with uncertainty estimates and test metrics.

    Fits the same models as ``linear_rent_study``. If ``scaled``, one unit is the feature's range.
    Writes coefficients, fit summaries and training residuals to ``output_folder``.
    """

    def estimate_effects(segment: str, data: Dataset) -> DataFrame:
        fits = _fit_variants(_build_least_squares(data, scaled))
        reports = _build_fit_reports(data, fits)
        write_study_artifacts(output_folder, {"segment": segment}, **reports)
        predictions = _predictions(
            data.test, {name: fit.model for name, fit in fits.items()}
        )
        test_metrics = regression_metrics(predictions, ["variant"], "truth", "fitted")
        test_metrics = test_metrics.selectExpr(
            "variant", "mae AS test_mae", "rmse AS test_rmse"
        )
        return reports["coefficients"].join(test_metrics, "variant")

    return apply_per_segment(
        read_model_tables(spark, landed_table, nonlanded_table),
        estimate_effects,
        "variant string, term string, coefficient double, std_error double, p_value double, "
        "ci_low double, ci_high double, test_mae double, test_rmse double",
    )


def linear_rent_study(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    output_folder: str,
    rescale_test: bool = False,
    scaled: bool = True,
) -> DataFrame:
    """Fit rent, log-rent and backward-elimination models per segment and evaluate on both splits.

    Writes correlations, pair histograms, coefficients, fit summaries, training residuals and top
    coefficients to ``output_folder``. If features are ``scaled``, ``rescale_test`` scales the test
    rows to their own range. This distorts the metrics, but reproduces analyses that did the same.
    """
    tables = read_model_tables(spark, landed_table, nonlanded_table)

    def run_eda(segment: str) -> None:
        variables = presets.EDA_VARIABLES[segment]
        eda_df = materialise_as_table(tables[segment].select(*variables))
        write_study_artifacts(
            output_folder,
            {"segment": segment},
            correlations=correlations(eda_df, variables),
            pair_histograms=pair_histograms(eda_df, variables),
        )

    def fit_and_evaluate(segment: str, data: Dataset) -> DataFrame:
        fits = _fit_variants(_build_least_squares(data, scaled))
        top_coefficients = create_small_dataframe(
            spark, fits[SELECTED].ranking_rows(), linear.RANKING_SCHEMA
        )
        reports = _build_fit_reports(data, fits)
        write_study_artifacts(
            output_folder,
            {"segment": segment},
            top_coefficients=top_coefficients,
            **reports,
        )
        return _score_variants(data, fits, scaled and rescale_test)

    def run_study(segment: str, data: Dataset) -> DataFrame:
        metrics, _ = run_concurrently(
            spark, lambda: fit_and_evaluate(segment, data), lambda: run_eda(segment)
        )
        return metrics

    return apply_per_segment(
        tables, run_study, f"variant string, {_SCORES_SCHEMA}, rent_mae double"
    )


def reporting_linear_study(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    has_ids: bool = False,
    rescale_test: bool = False,
    scaled: bool = True,
) -> DataFrame:
    """Fit and evaluate a rent model per segment on the reporting CSV.

    Quartiles and stop counts are not used as features. With ``has_ids``, the first CSV column is
    ``lease_id``, used to deduplicate leases that fanned out on repeated quartiles; otherwise each
    record is a separate lease. Writes the leases, missing-value counts, landed correlations,
    coefficients, fit summaries and training residuals to ``output_folder``.
    """
    required_cols = {*presets.REPORTING_VARIABLES, *presets.CATEGORICAL_FEATURES}
    required_cols = sorted(required_cols.union(*presets.REPORTING_FEATURES.values()))
    if has_ids:
        report = read_csv(
            spark, csv_folder, f"lease_id bigint, {schemas.REPORTING_CSV}"
        )
        leases = report.select("lease_id", *required_cols).distinct()
    else:
        report = read_csv(spark, csv_folder, schemas.REPORTING_CSV)
        leases = report.select(
            F.monotonically_increasing_id().alias("lease_id"), *required_cols
        )
    write_study_artifacts(output_folder, {}, leases=leases)
    tables = split_segments(
        read_folder(spark, f"{output_folder}/leases", leases.schema)
    )

    def run_eda() -> None:
        landed_correlations = correlations(tables[LANDED], presets.REPORTING_VARIABLES)
        write_study_artifacts(output_folder, {}, missing_values=missing_counts(report))
        write_study_artifacts(
            output_folder, {"segment": LANDED}, correlations=landed_correlations
        )

    def prepare(segment: str, leases: DataFrame) -> Dataset:
        return Dataset.prepare(leases, presets.REPORTING_FEATURES[segment])

    def fit_and_evaluate(segment: str, data: Dataset) -> DataFrame:
        fits = {RENT: _build_least_squares(data, scaled, [RENT]).fit(RENT)}
        write_study_artifacts(
            output_folder, {"segment": segment}, **_build_fit_reports(data, fits)
        )
        return _score_variants(data, fits, scaled and rescale_test)

    metrics, _ = run_concurrently(
        spark,
        lambda: apply_per_segment(
            tables, fit_and_evaluate, _SCORES_SCHEMA, prepare=prepare
        ),
        run_eda,
    )
    return metrics
