"""Measure how much target encoding high-cardinality property keys helps forest and KNN models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from rentframe.models.dataset import Dataset, filter_valid_rows
from rentframe.models.forest_growth import fit_forest
from rentframe.models.knn import KnnModel
from rentframe.models.level_means import PRIOR_ROWS, with_target_encoding
from rentframe.models.metrics import regression_metrics
from rentframe.models.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from rentframe.plans.premiums import PROPERTY_KEYS
from rentframe.plans.segments import (
    MIN_ROWS_FOR_TUNING,
    read_model_tables,
    apply_per_segment,
)
from rentframe.runtime import run_concurrently

PRICE_LEVEL = "price_level"

_LOG_RENT_PSF = "ln(try_divide(rent, area_sqft_formatted))"
_MODEL_TRAINERS = {"forest": fit_forest, "knn": KnnModel.fit}
_SCORES_SCHEMA = (
    "model string, has_price_level boolean, test_rows bigint, mae double, rmse double"
)


def with_price_level(
    segment: str,
    table: DataFrame,
    columns: Sequence[str] = PROPERTY_KEYS,
    prior_rows: float = PRIOR_ROWS,
) -> Dataset:
    """Prepare a dataset with ``price_level``: the property's mean log rent per square foot."""
    numeric = NUMERIC_FEATURES[segment]
    categorical = list(dict.fromkeys([*CATEGORICAL_FEATURES, *columns]))
    data = Dataset.prepare(filter_valid_rows(table, numeric), numeric, categorical)
    return with_target_encoding(
        data, columns, _LOG_RENT_PSF, PRICE_LEVEL, prior_rows=prior_rows
    )


def price_level_study(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    columns: Sequence[str] = PROPERTY_KEYS,
    prior_rows: float = PRIOR_ROWS,
) -> DataFrame:
    """Evaluate forest and KNN models on holdout leases, with and without ``price_level``.

    ``columns`` form the key that identifies a property, which may have any cardinality.
    """

    def compare_models(segment: str, data: Dataset) -> list[tuple]:
        full_data = data.scaled()
        baseline_data = full_data.with_features(
            name for name in full_data.encoder.names if name != PRICE_LEVEL
        )

        def fit_and_evaluate(kind: str, has_price_level: bool) -> tuple:
            model = _MODEL_TRAINERS[kind](
                full_data if has_price_level else baseline_data
            )
            metrics = regression_metrics(model.predict(data.test)).first()
            return kind, has_price_level, metrics.n_rows, metrics.mae, metrics.rmse

        trials = product(_MODEL_TRAINERS, (False, True))
        return run_concurrently(
            spark, *(partial(fit_and_evaluate, *trial) for trial in trials)
        )

    prepare = partial(with_price_level, columns=columns, prior_rows=prior_rows)
    tables = read_model_tables(spark, landed_table, nonlanded_table)
    return apply_per_segment(
        tables, compare_models, _SCORES_SCHEMA, MIN_ROWS_FOR_TUNING, prepare
    )
