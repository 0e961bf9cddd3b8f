"""Measure what a column adds to the rent models, by retuning them without it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.fields import LANDED, NONLANDED
from rentframe.models import presets
from rentframe.models.dataset import Dataset
from rentframe.models.forest_growth import ABSOLUTE_ERROR
from rentframe.models.forest_tuning import tune_forest
from rentframe.models.knn import tune_knn
from rentframe.models.metrics import regression_metrics
from rentframe.operators.rows import validate_names
from rentframe.plans.segments import (
    MIN_ROWS_FOR_TUNING,
    read_model_tables,
    apply_per_segment,
)
from rentframe.runtime import run_concurrently

NO_ABLATION = "none"

_REPORT_SCHEMA = (
    "model string, left_out string, n_features int, k int, weighting string, n_trees int, "
    "test_rows bigint, cv_mae double, mae double, baseline_mae double, mae_ratio double"
)


def feature_ablation_study(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    left_out: Sequence[str] = presets.ABLATED_COLUMNS,
    landed_columns: Sequence[str] = presets.FEATURE_COLUMNS[LANDED],
    nonlanded_columns: Sequence[str] = presets.FEATURE_COLUMNS[NONLANDED],
    neighbour_counts: Sequence[int] = presets.SELECTED_NEIGHBOUR_COUNTS,
    tree_counts: Sequence[int] = presets.TREE_COUNTS,
) -> DataFrame:
    """Tune neighbours and forests on a segment's columns, and again without each of ``left_out``.

    A categorical column stands for all its indicators. Rows and folds are the same throughout, so
    ``mae_ratio``, the test error over that with nothing left out, shows what the column was worth.
    """
    columns = {LANDED: landed_columns, NONLANDED: nonlanded_columns}
    for segment, names in columns.items():
        validate_names(names, presets.FEATURE_COLUMNS[segment])
    validate_names(left_out, presets.FEATURE_COLUMNS[NONLANDED])

    def knn(data: Dataset) -> tuple:
        model, best = tune_knn(data, neighbour_counts)
        scored = model.predict(data.spread().test)
        return (
            (best.k, best.weighting, None),
            best.mean_mae,
            _mean_absolute_error(scored),
        )

    def forest(data: Dataset) -> tuple:
        model, best, _ = tune_forest(data, [ABSOLUTE_ERROR], tree_counts)
        return (
            (None, None, best.n_trees),
            best.mean_mae,
            _mean_absolute_error(model.predict(data.test)),
        )

    def study(segment: str, data: Dataset) -> list[tuple]:
        trials = {
            (family, gone): encoded.with_columns(
                [c for c in columns[segment] if c != gone]
            )
            for family, encoded in ((knn, data.scaled()), (forest, data))
            for gone in (
                NO_ABLATION,
                *(name for name in left_out if name in columns[segment]),
            )
        }
        steps = (partial(family, reduced) for (family, _), reduced in trials.items())
        baseline, *outcomes = run_concurrently(spark, data.baseline_error, *steps)

        rows, full_error = [], {}
        for ((family, gone), reduced), (settings, cv_mae, mae) in zip(
            trials.items(), outcomes
        ):
            full = full_error.setdefault(family, mae)
            errors = cv_mae, mae, baseline, mae / full if full else None
            width = len(reduced.encoder.features)
            rows.append(
                (family.__name__, gone, width, *settings, data.split.test_rows, *errors)
            )
        return rows

    tables = read_model_tables(spark, landed_table, nonlanded_table)
    return apply_per_segment(tables, study, _REPORT_SCHEMA, MIN_ROWS_FOR_TUNING)


def _mean_absolute_error(scored: DataFrame) -> float:
    return regression_metrics(scored).collect()[0].mae
