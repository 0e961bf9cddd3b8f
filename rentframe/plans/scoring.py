"""Train and save rent models, and load them to score new leases."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.models.dataset import Dataset
from rentframe.models.forest import NODE_SCHEMA, Forest
from rentframe.models.forest_growth import fit_forest
from rentframe.models.linear import (
    LOG_RENT,
    RENT,
    TERM_SCHEMA,
    LeastSquares,
    LinearModel,
)
from rentframe.operators.rows import validate_names, union_with_source
from rentframe.plans.segments import read_model_tables, apply_per_segment
from rentframe.runtime import run_concurrently, create_small_dataframe
from rentframe.sources.tables import read_folder

LINEAR, LOG_LINEAR, FOREST = MODEL_KINDS = ("linear", "log_linear", "forest")
SCORED_LEASES = "segment string, lease_id bigint, rent double, predicted double"


def fit_linear_model(data: Dataset, target: str = RENT) -> LinearModel:
    """Fit a linear model for ``target`` on the dataset's scaled training rows."""
    return (
        LeastSquares.of(data.train, data.scaled().encoder, [target]).fit(target).model
    )


def model_path(model_folder: str, kind: str, segment: str) -> str:
    """Return the path of the saved model for the given kind and segment."""
    validate_names([kind], MODEL_KINDS)
    return f"{model_folder}/{kind}/{segment}"


def _train_model_table(data: Dataset, kind: str) -> DataFrame:
    if not data.split.train_rows:
        return create_small_dataframe(
            data.spark, [], NODE_SCHEMA if kind == FOREST else TERM_SCHEMA
        )
    if kind == FOREST:
        return fit_forest(data).node_table(data.train)
    return fit_linear_model(data, RENT if kind == LINEAR else LOG_RENT).term_table(
        data.spark
    )


def save_models(
    tables: Mapping[str, DataFrame], model_folder: str, kind: str = LINEAR
) -> DataFrame:
    """Train one model per segment, save each as a Parquet table and return the output paths.

    A segment with no training rows gets an empty table, which overwrites any previous model.
    """

    def train_and_save(segment: str, data: Dataset) -> list[tuple]:
        folder = model_path(model_folder, kind, segment)
        _train_model_table(data, kind).write.parquet(folder, mode="overwrite")
        return [(folder, data.split.train_rows, len(data.encoder.features))]

    schema = "folder string, train_rows bigint, n_features int"
    return apply_per_segment(tables, train_and_save, schema, min_train_rows=0)


def load_model(
    spark: SparkSession, model_folder: str, kind: str, segment: str
) -> Forest | LinearModel | None:
    """Load a segment's saved model, or return None if no model could be trained."""
    reader = spark.read.schema(NODE_SCHEMA if kind == FOREST else TERM_SCHEMA)
    model_rows = reader.parquet(model_path(model_folder, kind, segment)).collect()
    if not model_rows:
        return None
    return (
        Forest.from_nodes(model_rows)
        if kind == FOREST
        else LinearModel.from_terms(model_rows)
    )


def add_saved_model_predictions(
    leases: DataFrame, model_folder: str, kind: str, segment: str
) -> DataFrame:
    """Add ``predicted`` rent from a segment's saved model, or null if no model could be trained."""
    model = load_model(leases.sparkSession, model_folder, kind, segment)
    if model is None:
        return leases.withColumn("predicted", F.lit(None).cast("double"))
    return model.predict(leases)


def score_leases(
    inputs: Mapping[str, DataFrame],
    model_folder: str,
    output_folder: str,
    kind: str = LINEAR,
) -> DataFrame:
    """Score leases with the saved models and write predictions to ``<output_folder>/<kind>``."""
    spark = next(iter(inputs.values())).sparkSession

    def predict(segment: str) -> DataFrame:
        scored = add_saved_model_predictions(
            inputs[segment], model_folder, kind, segment
        )
        return scored.select("lease_id", "rent", "predicted")

    predictions = dict(
        zip(inputs, run_concurrently(spark, *(partial(predict, s) for s in inputs)))
    )
    folder = f"{output_folder}/{kind}"
    union_with_source("segment", predictions).write.parquet(folder, mode="overwrite")
    return read_folder(spark, folder, SCORED_LEASES)


def train_models(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    model_folder: str,
    kind: str = LINEAR,
) -> DataFrame:
    """Train and save a 'linear', 'log_linear' or 'forest' model on each segment's catalog table."""
    return save_models(
        read_model_tables(spark, landed_table, nonlanded_table), model_folder, kind
    )


def score_tables(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    model_folder: str,
    output_folder: str,
    kind: str = LINEAR,
) -> DataFrame:
    """Predict rents for the landed and non-landed tables using previously saved models."""
    inputs = read_model_tables(spark, landed_table, nonlanded_table)
    return score_leases(inputs, model_folder, output_folder, kind)
