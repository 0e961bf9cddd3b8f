"""Compare model families on the same held-out leases."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentframe.models import presets, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.forest_growth import ABSOLUTE_ERROR, CRITERIA, fit_forest
from rentframe.models.forest_tuning import tune_forest
from rentframe.models.knn import KnnModel, tune_knn
from rentframe.models.linear import LOG_RENT, RENT, LeastSquares
from rentframe.models.metrics import rank_features, regression_metrics, residual_table
from rentframe.operators.rows import (
    prepend_literal_columns,
    union_batches,
    union_with_source,
)
from rentframe.plans.forest_study import segment_forest, selected_forest
from rentframe.plans.knn_study import explain_knn, tune_selected_knn
from rentframe.plans.segments import (
    MIN_ROWS_FOR_TUNING,
    read_model_tables,
    apply_per_segment,
)
from rentframe.runtime import materialise, run_concurrently

RANKED_FEATURES = 10


def compare_rent_models(
    spark: SparkSession, landed_table: str, nonlanded_table: str
) -> DataFrame:
    """Rank the mean, linear, log-linear, nearest-neighbour and forest models by test error."""

    def evaluate_models(segment: str, data: Dataset) -> DataFrame:
        def fit_on_scaled_features() -> list:
            scaled = data.scaled()
            build_problem = partial(LeastSquares.of, scaled.train, scaled.encoder)
            return run_concurrently(spark, build_problem, partial(KnnModel.fit, scaled))

        forest, (problem, knn), mean_rent = run_concurrently(
            spark, partial(fit_forest, data), fit_on_scaled_features, data.mean_rent
        )
        predictions = {
            "mean": data.test.withColumn("predicted", F.lit(mean_rent)),
            "linear": problem.fit(RENT).model.predict(data.test),
            "log_linear": problem.fit(LOG_RENT).model.predict(data.test),
            "knn": knn.predict(data.spread().test),
            "forest": forest.predict(data.test),
        }
        metric_inputs = {
            name: df.select("rent", "predicted") for name, df in predictions.items()
        }
        metrics = regression_metrics(
            union_with_source("model", metric_inputs), ["model"]
        )
        return metrics.withColumnRenamed("n_rows", "test_rows")

    scores = apply_per_segment(
        read_model_tables(spark, landed_table, nonlanded_table),
        evaluate_models,
        "model string, test_rows bigint, r2 double, mae double, mse double, mape double",
    )
    rank_window = Window.partitionBy("segment").orderBy("mae", "model")
    return scores.withColumn("rank_no", F.row_number().over(rank_window))


def tuned_model_residuals(
    spark: SparkSession, landed_table: str, nonlanded_table: str
) -> DataFrame:
    """Return test predictions, residuals and plot axis limits for tuned KNN and forest models."""

    def compute_segment_residuals(segment: str, data: Dataset) -> DataFrame:
        scaled = data.scaled()
        trainers = {
            ("knn", "all"): lambda: tune_knn(scaled, presets.NEIGHBOUR_COUNTS)[0],
            ("knn", "selected"): lambda: tune_selected_knn(segment, scaled)[0],
            ("forest", "all"): lambda: segment_forest(segment, data, list(CRITERIA))[0],
            ("forest", "selected"): lambda: selected_forest(segment, data),
        }

        def compute_residuals(model: str, feature_set: str) -> DataFrame:
            predictions = trainers[model, feature_set]().predict(data.spread().test)
            predictions = materialise(
                predictions.select("lease_id", "split", "rent", "predicted")
            )
            return prepend_literal_columns(
                residual_table(predictions), model=model, feature_set=feature_set
            )

        return union_batches(
            run_concurrently(
                spark, *(partial(compute_residuals, *key) for key in trainers)
            )
        )

    return apply_per_segment(
        read_model_tables(spark, landed_table, nonlanded_table),
        compute_segment_residuals,
        "model string, feature_set string, lease_id bigint, rent double, predicted double, "
        "residual double, axis_min double, axis_max double",
        MIN_ROWS_FOR_TUNING,
    )


class _Trial(NamedTuple):
    """A tuned model's test predictions, settings, and a callable returning feature importances."""

    scored: DataFrame
    settings: str
    importances: Callable[[], Mapping[str, float]]


def _linear_trial(data: Dataset) -> _Trial:
    model = (
        LeastSquares.of(data.train, data.encoder)
        .eliminate_backward(LOG_RENT)
        .final.model
    )

    def compute_importances() -> Mapping[str, float]:
        if not model.encoder.features:
            return {}
        shap_values = shapley.linear_shapley_values(
            model, data.train, data.background_sample()
        )
        return shapley.mean_importances(shap_values)

    settings = f"{LOG_RENT}, {len(model.encoder.features)} significant features"
    return _Trial(model.predict(data.test), settings, compute_importances)


def _knn_trial(data: Dataset) -> _Trial:
    model, best = tune_knn(data, presets.NEIGHBOUR_COUNTS)
    return _Trial(
        model.predict(data.spread().test),
        f"{best.k} neighbours, {best.weighting} weights",
        lambda: shapley.mean_importances(explain_knn(model, data)),
    )


def _forest_trial(data: Dataset) -> _Trial:
    forest = tune_forest(data, [ABSOLUTE_ERROR], presets.TREE_COUNTS).forest
    return _Trial(forest.predict(data.test), f"{len(forest)} trees", forest.importances)


def refit_on_ranked_features(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    top: int = RANKED_FEATURES,
) -> DataFrame:
    """Retune each model on its own ``top`` features, and compare test errors before and after.

    The linear and nearest-neighbour models rank features by mean absolute Shapley value, the
    forest by error reduction. Test labels are never used for ranking or tuning. Each segment and
    model has one row for ``feature_set`` 'all' and one for 'ranked', which lists its ``features``
    in descending importance. ``mae_ratio`` is the row's MAE divided by the MAE for 'all'.
    """
    trial_runners = {
        "linear": _linear_trial,
        "knn": _knn_trial,
        "forest": _forest_trial,
    }

    def compare_feature_sets(data: Dataset, model: str) -> DataFrame:
        full_trial = trial_runners[model](data)
        top_features = [
            name for _, name, _ in rank_features(full_trial.importances(), top)
        ]
        top_features = top_features or data.encoder.names[:top]
        trials = {
            "all": (data.encoder.names, full_trial),
            "ranked": (
                top_features,
                trial_runners[model](data.with_features(top_features)),
            ),
        }
        return union_batches(
            prepend_literal_columns(
                regression_metrics(trial.scored).withColumnRenamed(
                    "n_rows", "test_rows"
                ),
                model=model,
                feature_set=feature_set,
                n_features=len(names),
                features=", ".join(names),
                settings=trial.settings,
            )
            for feature_set, (names, trial) in trials.items()
        )

    def refit_segment(segment: str, data: Dataset) -> DataFrame:
        data = data.scaled()
        return union_batches(
            run_concurrently(
                spark, *(partial(compare_feature_sets, data, m) for m in trial_runners)
            )
        )

    scores = apply_per_segment(
        read_model_tables(spark, landed_table, nonlanded_table),
        refit_segment,
        "model string, feature_set string, n_features int, features string, settings string, "
        "test_rows bigint, r2 double, mae double, rmse double, mape double",
        MIN_ROWS_FOR_TUNING,
    )
    full_mae_sql = (
        "max(if(feature_set = 'all', mae, NULL)) OVER (PARTITION BY segment, model)"
    )
    return scores.withColumn("mae_ratio", F.expr(f"try_divide(mae, {full_mae_sql})"))
