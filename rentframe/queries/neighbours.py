"""Queries on comparable leases and the k-nearest neighbours (KNN) rent model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.models import knn, presets, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.knn import KnnModel
from rentframe.models.metrics import rank_features
from rentframe.operators.rows import prepend_literal_columns
from rentframe.plans import knn_study
from rentframe.plans.segments import MIN_ROWS_FOR_TUNING, apply_per_segment
from rentframe.queries.workspace import Workspace


def _ranked(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "lease_id", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "lease_id",
        "place + 1 AS rank_no",
        "neighbour.id AS neighbour_id",
        "neighbour.distance",
        "neighbour.label AS neighbour_rent",
    )


def comparable_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test lease's five nearest training leases using exact search."""

    def find_neighbours(segment: str, data: Dataset) -> DataFrame:
        model = KnnModel.fit(data.scaled())
        return _ranked(model.with_neighbours(data.spread().test, ["lease_id"]))

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        find_neighbours,
        "lease_id bigint, rank_no int, neighbour_id bigint, distance double, neighbour_rent double",
    )


def approx_comparable_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test lease's five approximate nearest training leases using overlapping ranges."""

    def find_neighbours(segment: str, data: Dataset) -> DataFrame:
        # This query makes no tie-breaking guarantee, so rank by full-precision distance.
        sort_expr = (
            "array_sort(neighbours, (a, b) -> int(signum(a.distance - b.distance)))"
        )
        neighbours_df = knn.approximate_neighbours(data.scaled())
        return _ranked(neighbours_df.withColumn("neighbours", F.expr(sort_expr)))

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        find_neighbours,
        "lease_id bigint, rank_no int, neighbour_id bigint, distance double",
    )


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every lease's rent with KNN (k=5), using both uniform and distance weighting."""

    def predict(segment: str, data: Dataset) -> DataFrame:
        model = KnnModel.fit(data.scaled())
        neighbours_df = model.with_neighbours(
            data.spread().rows, ["lease_id", "split", "rent"]
        )
        return neighbours_df.withColumns(
            {f"predicted_{w}": knn.neighbour_mean(w) for w in knn.WEIGHTINGS}
        )

    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        predict,
        "lease_id bigint, split string, rent double, "
        "predicted_uniform double, predicted_distance double",
    )


def knn_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search k from 1 to 14 and both weightings with 10-fold cross-validation."""

    def run_grid_search(segment: str, data: Dataset) -> list[tuple]:
        scores = knn.cross_validate(data.scaled(), presets.NEIGHBOUR_COUNTS)
        best_score = knn.best_score(scores)
        return [(*score, score == best_score) for score in scores]

    schema = "k int, weighting string, mean_mae double, is_best boolean"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        run_grid_search,
        schema,
        MIN_ROWS_FOR_TUNING,
    )


def knn_selected_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune the KNN model on manually selected features and predict on the test set."""

    def refit_and_predict(segment: str, data: Dataset) -> DataFrame:
        model, best = knn_study.tune_selected_knn(segment, data.scaled())
        return prepend_literal_columns(
            model.predict(data.spread().test), k=best.k, weighting=best.weighting
        )

    schema = "lease_id bigint, k int, weighting string, rent double, predicted double"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        refit_and_predict,
        schema,
        MIN_ROWS_FOR_TUNING,
    )


def knn_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for the KNN predictions on 50 test leases per segment."""
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(),
        lambda segment, data: knn_study.explain_knn(KnnModel.fit(data.scaled()), data),
        "lease_id bigint, feature string, phi double, predicted double, base_value double",
    )


def knn_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by their mean absolute Shapley value."""

    def rank_by_importance(segment: str, data: Dataset) -> list[tuple]:
        shapley_df = knn_study.explain_knn(KnnModel.fit(data.scaled()), data)
        ranking = rank_features(shapley.mean_importances(shapley_df))
        return [
            (feature, importance, rank_no) for rank_no, feature, importance in ranking
        ]

    schema = "feature string, importance double, rank_no int"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(), rank_by_importance, schema
    )


def knn_rent_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full KNN study and return each tuned model's hyperparameters and metrics."""
    with Workspace(spark, data_dir) as workspace:
        table_names = workspace.model_table_names()
        return knn_study.knn_rent_study(spark, *table_names, workspace.folder("study"))
