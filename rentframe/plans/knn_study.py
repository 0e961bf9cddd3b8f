"""KNN rent study: tune, evaluate and explain a model, and retune on selected features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.fields import LANDED, NONLANDED
from rentframe.models import presets, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.knn import KnnModel, KnnScore, tune_knn
from rentframe.models.metrics import RANKING_SCHEMA, rank_features
from rentframe.operators.rows import prepend_literal_columns, union_batches
from rentframe.plans import segments
from rentframe.runtime import run_concurrently, create_small_dataframe


def explain_knn(model: KnnModel, data: Dataset) -> DataFrame:
    """Compute Shapley values for the dataset's explanation sample against its background sample."""
    return shapley.shapley_values(
        model.predict_vectors,
        model.encoder,
        data.explained_sample(),
        data.background_sample(),
    )


def tune_selected_knn(segment: str, data: Dataset) -> tuple[KnnModel, KnnScore]:
    """Tune and fit a model on the segment's preset feature subset. Expects a scaled dataset."""
    selected_data = data.with_features(presets.KNN_SELECTED_FEATURES[segment])
    return tune_knn(selected_data, presets.SELECTED_NEIGHBOUR_COUNTS)


def knn_rent_study(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    output_folder: str,
    landed_features: Sequence[str] = presets.KNN_SELECTED_FEATURES[LANDED],
    nonlanded_features: Sequence[str] = presets.KNN_SELECTED_FEATURES[NONLANDED],
    neighbour_counts: Sequence[int] = presets.NEIGHBOUR_COUNTS,
    selected_neighbour_counts: Sequence[int] = presets.SELECTED_NEIGHBOUR_COUNTS,
) -> DataFrame:
    """Tune and evaluate two KNN models per segment, on all features and on selected features.

    Writes test predictions, residuals and the all-feature models' Shapley importances to
    ``output_folder``. Use the importances to choose the features for the next run.
    """
    selected_features = {LANDED: landed_features, NONLANDED: nonlanded_features}

    def run_study(segment: str, data: Dataset) -> DataFrame:
        data = data.scaled()

        def evaluate(feature_set: str, model: KnnModel, best: KnnScore) -> DataFrame:
            predictions = model.predict(data.spread().rows)
            metrics = segments.evaluate_holdout(
                predictions, output_folder, segment, feature_set
            )
            return prepend_literal_columns(
                metrics, k=best.k, weighting=best.weighting, cv_mae=best.mean_mae
            )

        def write_importances(model: KnnModel) -> None:
            ranking = rank_features(shapley.mean_importances(explain_knn(model, data)))
            importances = create_small_dataframe(spark, ranking, RANKING_SCHEMA)
            segments.write_study_artifacts(
                output_folder, {"segment": segment}, importances=importances
            )

        def run_with_all_features() -> DataFrame:
            model, best = tune_knn(data, neighbour_counts)
            metrics, _ = run_concurrently(
                spark,
                lambda: evaluate("all", model, best),
                lambda: write_importances(model),
            )
            return metrics

        def run_with_selected_features() -> DataFrame:
            selected_data = data.with_features(selected_features[segment])
            return evaluate(
                "selected", *tune_knn(selected_data, selected_neighbour_counts)
            )

        return union_batches(
            run_concurrently(spark, run_with_all_features, run_with_selected_features)
        )

    return segments.apply_per_segment(
        segments.read_model_tables(spark, landed_table, nonlanded_table),
        run_study,
        f"feature_set string, k int, weighting string, cv_mae double, {segments.HOLDOUT_SCHEMA}",
        segments.MIN_ROWS_FOR_TUNING,
    )
