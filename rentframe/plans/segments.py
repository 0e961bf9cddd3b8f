"""Run the same modelling steps concurrently for the landed and non-landed segments."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentframe import schemas
from rentframe.functions.expressions import string_literal_sql
from rentframe.functions.fields import LANDED, NONLANDED
from rentframe.models.dataset import Dataset, filter_valid_rows
from rentframe.models.metrics import regression_metrics, residual_table
from rentframe.models.presets import NUMERIC_FEATURES
from rentframe.models.split import TEST, TRAIN
from rentframe.operators.rows import union_with_source
from rentframe.runtime import materialise, run_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

# Segments with fewer training rows are not tuned, as cross-validation would be unreliable.
MIN_ROWS_FOR_TUNING = 20

HOLDOUT_SCHEMA = (
    "train_r2 double, r2 double, mae double, mse double, rmse double, mape double"
)


def read_model_tables(
    spark: SparkSession, landed_table: str, nonlanded_table: str
) -> dict[str, DataFrame]:
    """Read both model tables from the catalog."""
    return {LANDED: spark.table(landed_table), NONLANDED: spark.table(nonlanded_table)}


def standard_dataset(segment: str, table: DataFrame) -> Dataset:
    """Build a dataset from a model table's valid rows, using the segment's standard features."""
    numeric = NUMERIC_FEATURES[segment]
    return Dataset.prepare(filter_valid_rows(table, numeric), numeric)


def apply_per_segment(
    tables: Mapping[str, DataFrame],
    func: Callable[[str, Dataset], DataFrame | list[tuple]],
    schema: str,
    min_train_rows: int = 1,
    prepare: Callable[[str, DataFrame], Dataset] = standard_dataset,
) -> DataFrame:
    """Apply ``func`` to each segment's dataset and union the results, prepending ``segment``.

    ``func`` returns the columns of ``schema``, as a DataFrame or a small driver-side list of rows.
    Segments with fewer than ``min_train_rows`` training rows are skipped.
    """
    spark = next(iter(tables.values())).sparkSession

    def process_segment(segment: str) -> DataFrame:
        data = prepare(segment, tables[segment])
        if data.split.train_rows < min_train_rows:
            log.warning(
                "passing over %s, with %d training rows", segment, data.split.train_rows
            )
            return create_small_dataframe(spark, [], schema)
        result = func(segment, data)
        if isinstance(result, list):
            return create_small_dataframe(spark, result, schema)
        return result.select(schemas.column_names(schema))

    results = run_concurrently(
        spark, *(partial(process_segment, segment) for segment in tables)
    )
    return union_with_source("segment", dict(zip(tables, results)))


def write_study_artifacts(
    folder: str, partition_spec: Mapping[str, str], **artifacts: DataFrame
) -> None:
    """Write each study artifact as Parquet to the given partition of ``<folder>/<name>``."""
    partition_path = "/".join(
        f"{column}={value}" for column, value in partition_spec.items()
    )
    writes = [
        partial(df.write.parquet, f"{folder}/{name}/{partition_path}", mode="overwrite")
        for name, df in artifacts.items()
    ]
    run_concurrently(next(iter(artifacts.values())).sparkSession, *writes)


def evaluate_holdout(
    predictions: DataFrame, folder: str, segment: str, feature_set: str
) -> DataFrame:
    """Write a model's test predictions, residuals and axis range, and return one row of metrics.

    The row contains ``feature_set``, ``test_rows`` and the columns of ``HOLDOUT_SCHEMA``.
    """
    predictions = materialise(
        predictions.select("lease_id", "split", "rent", "predicted")
    )
    residuals = residual_table(predictions.filter(f"split = '{TEST}'"))
    partition_spec = {"segment": segment, "feature_set": feature_set}
    write_study_artifacts(folder, partition_spec, predictions=residuals.drop("split"))
    return regression_metrics(predictions, ["split"]).selectExpr(
        f"{string_literal_sql(feature_set)} AS feature_set",
        f"max(if(split = '{TEST}', n_rows, NULL)) AS test_rows",
        f"max(if(split = '{TRAIN}', r2, NULL)) AS train_r2",
        *(
            f"max(if(split = '{TEST}', {metric}, NULL)) AS {metric}"
            for metric in ("r2", "mae", "mse", "rmse", "mape")
        ),
    )
