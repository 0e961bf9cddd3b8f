"""Jobs that compute each feature's contribution to a lease's predicted rent, in currency units."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentframe.models.dataset import Dataset
from rentframe.models.explanation import explain
from rentframe.models.forest_growth import fit_forest
from rentframe.models.kernel_shap import DEFAULT_KERNEL, KernelSettings
from rentframe.models.knn import KnnModel
from rentframe.models.linear import LOG_RENT
from rentframe.operators.rows import validate_names, union_with_source
from rentframe.plans.scoring import (
    FOREST,
    LINEAR,
    LOG_LINEAR,
    fit_linear_model,
    load_model,
)
from rentframe.plans.segments import read_model_tables, apply_per_segment
from rentframe.runtime import run_concurrently

MODEL_TRAINERS = {
    LINEAR: fit_linear_model,
    LOG_LINEAR: partial(fit_linear_model, target=LOG_RENT),
    FOREST: fit_forest,
    "knn": lambda data: KnnModel.fit(data.scaled()),
}

_EXPLANATIONS_SCHEMA = "model string, lease_id bigint, feature string, phi double, predicted double, base_value double"


def explain_rent_models(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    models: Sequence[str] = (LOG_LINEAR, FOREST),
    settings: KernelSettings = DEFAULT_KERNEL,
) -> DataFrame:
    """Fit models per segment and explain every test lease, using the training set as background.

    Supported models are 'linear', 'log_linear', 'forest' and 'knn'. KNN is by far the most
    expensive to explain; ``settings`` limits its cost per lease.
    """
    validate_names(models, list(MODEL_TRAINERS))

    def explain_segment(segment: str, data: Dataset) -> DataFrame:
        def fit_and_explain(kind: str) -> DataFrame:
            return explain(
                MODEL_TRAINERS[kind](data),
                data.spread().test,
                data.spread().train,
                settings,
            )

        explanations = run_concurrently(
            spark, *(partial(fit_and_explain, kind) for kind in models)
        )
        return union_with_source("model", dict(zip(models, explanations)))

    tables = read_model_tables(spark, landed_table, nonlanded_table)
    return apply_per_segment(tables, explain_segment, _EXPLANATIONS_SCHEMA)


def explain_saved_model(
    explained: DataFrame,
    background: DataFrame,
    model_folder: str,
    kind: str,
    segment: str,
    settings: KernelSettings = DEFAULT_KERNEL,
) -> DataFrame:
    """Explain a saved model's predictions for ``explained`` against the ``background`` dataset."""
    model = load_model(explained.sparkSession, model_folder, kind, segment)
    if model is None:
        raise ValueError(f"no {kind} model could be trained for {segment}")
    return explain(model, explained, background, settings)
