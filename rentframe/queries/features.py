"""Queries that return the rent models' input at each preprocessing step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.fields import LANDED, NONLANDED
from rentframe.models.dataset import Dataset, filter_valid_rows
from rentframe.models.features import nonzero_features
from rentframe.models.metrics import regression_metrics
from rentframe.models.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from rentframe.operators.rows import union_with_source
from rentframe.plans import enrichment
from rentframe.plans.segments import apply_per_segment
from rentframe.queries.workspace import Workspace
from rentframe.sources.tables import read_input


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landed and non-landed model tables from leases, stops and quartiles."""
    columns = [
        *schemas.column_names(schemas.CLEAN_LEASE),
        "num_bus_stops",
        "median_psf",
    ]
    with Workspace(spark, data_dir) as workspace:
        table_names = {
            segment: workspace.table(f"{segment}_data")
            for segment in (LANDED, NONLANDED)
        }
        inputs = workspace.model_leases(), workspace.read("rent_quartiles")
        enrichment.build_model_tables(
            *inputs, table_names[LANDED], table_names[NONLANDED]
        )
        tables = {
            segment: workspace.take_published(name)
            for segment, name in table_names.items()
        }
    return union_with_source("segment", tables).select("segment", "lease_id", *columns)


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid lease's non-zero features, with district and type one-hot encoded."""
    tables = Workspace(spark, data_dir).model_tables()

    def encode_segment(segment: str) -> DataFrame:
        numeric_cols = NUMERIC_FEATURES[segment]
        valid_df = filter_valid_rows(tables[segment], numeric_cols)
        return nonzero_features(
            valid_df, ["lease_id"], numeric_cols, CATEGORICAL_FEATURES
        )

    return union_with_source(
        "segment", {segment: encode_segment(segment) for segment in tables}
    )


def _prepare_unencoded_dataset(segment: str, table: DataFrame) -> Dataset:
    return Dataset.prepare(filter_valid_rows(table, NUMERIC_FEATURES[segment]), [], [])


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each segment and split the rest for 10-fold and 5-fold cross-validation."""

    def assign_folds(segment: str, data: Dataset) -> DataFrame:
        return data.rows.withColumns({f"fold{k}": data.split.fold(k) for k in (10, 5)})

    schema = "lease_id bigint, split string, fold10 int, fold5 int"
    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(
        tables,
        assign_folds,
        schema,
        min_train_rows=0,
        prepare=_prepare_unencoded_dataset,
    )


def scale_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid lease's non-zero features, min-max scaled using the training set."""

    def scale_features(segment: str, data: Dataset) -> DataFrame:
        scaled_df = data.scaled().encoder.unpivot(
            data.rows, ["lease_id", "split"], "scaled_value"
        )
        return scaled_df.filter("scaled_value != 0")

    schema = "lease_id bigint, feature string, split string, scaled_value double"
    return apply_per_segment(
        Workspace(spark, data_dir).model_tables(), scale_features, schema
    )


def sample_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 background leases and 50 leases to explain from each segment's test set."""

    def draw_samples(segment: str, data: Dataset) -> DataFrame:
        samples = {
            "background": data.background_sample(),
            "explained": data.explained_sample(),
        }
        return union_with_source("sample_role", samples)

    schema = "sample_role string, lease_id bigint, rent double"
    tables = Workspace(spark, data_dir).model_tables()
    return apply_per_segment(
        tables,
        draw_samples,
        schema,
        min_train_rows=0,
        prepare=_prepare_unencoded_dataset,
    )


def baseline_rent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline (published median times area) against actual rents, per quarter."""
    nonlanded_df = read_input(spark, data_dir, "nonlanded_data")
    valid_df = filter_valid_rows(nonlanded_df, ["median_psf", "area_sqft_formatted"])
    baseline_rent = F.col("median_psf") * F.col("area_sqft_formatted")
    return regression_metrics(
        valid_df.withColumn("predicted", baseline_rent), ["ref_period"]
    )
