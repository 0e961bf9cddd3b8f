"""Modelling dataset for one segment's leases: valid rows, features and the train/test split."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.expressions import double_sql, is_finite_sql, name_sql
from rentframe.models.features import Encoder, Feature
from rentframe.models.presets import CATEGORICAL_FEATURES
from rentframe.models.split import FOLD_COUNTS, SEED, TEST_FRACTION, Split, draw_key
from rentframe.operators.rows import validate_names
from rentframe.runtime import run_concurrently, materialise_as_table

SAMPLE_ROWS = 50

# Prefetch up to this many category levels while computing the split, to save time later.
_LOW_CARDINALITY_LIMIT = 256

# A table with up to this many rows per core may be a single partition, so it is repartitioned
# before expensive operations.
_REPARTITION_ROWS_PER_CORE = 1_000_000
_MIN_ROWS_PER_TASK = 4000


def filter_valid_rows(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Return the leases with a positive, finite rent and finite numeric features."""
    validate_names(["rent", *numeric], df.columns)
    return df.filter(f"rent > 0 AND {is_finite_sql('rent', *map(name_sql, numeric))}")


@dataclass(frozen=True)
class Dataset:
    """Leases with a unique ``lease_id``, plus ``rent``, ``draw_key``, ``split`` and features.

    Categorical columns may have any cardinality. They are one-hot encoded only for models that use
    ``encoder``; ``level_effects`` fits on the unencoded columns.
    """

    rows: DataFrame
    split: Split
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    known_encoder: Encoder | None = None

    @classmethod
    def prepare(
        cls,
        leases: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        test_fraction: float = TEST_FRACTION,
        fold_counts: Sequence[int] = FOLD_COUNTS,
        seed: int = SEED,
    ) -> Dataset:
        """Build a dataset and its train/test split from valid leases; see ``filter_valid_rows``.

        The leases are scanned once: the required columns are materialised with their ``draw_key``.
        """
        required_cols = list(
            dict.fromkeys(["lease_id", "rent", *numeric, *categorical])
        )
        validate_names(required_cols, leases.columns)
        keyed_df = materialise_as_table(
            leases.select(
                *map(name_sql, required_cols), draw_key(seed).alias("draw_key")
            )
        )
        encoder, split = run_concurrently(
            leases.sparkSession,
            lambda: Encoder.learn_if_narrow(
                keyed_df, numeric, categorical, _LOW_CARDINALITY_LIMIT
            ),
            lambda: Split.learn(keyed_df, test_fraction, fold_counts),
        )
        rows = keyed_df.withColumn("split", split.part())
        return cls(rows, split, tuple(numeric), tuple(categorical), encoder)

    @cached_property
    def encoder(self) -> Encoder:
        """The feature encoder: by default, numeric columns plus one-hot levels from all rows."""
        return self.known_encoder or Encoder.learn(
            self.rows, self.numeric, self.categorical
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(f"draw_key >= '{self.split.train_start}'")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(f"draw_key < '{self.split.train_start}'")

    def mean_rent(self) -> float:
        """Return the mean training rent, used as the constant baseline prediction."""
        return self.train.selectExpr("avg(rent)").collect()[0][0]

    def baseline_error(self) -> float:
        """Return the mean absolute error of predicting ``mean_rent`` on the test set."""
        mae_sql = f"avg(abs(rent - {double_sql(self.mean_rent())}))"
        return self.test.selectExpr(mae_sql).collect()[0][0]

    def scaled(self) -> Dataset:
        """Scale each feature by its range in the training set only, to avoid data leakage."""
        return replace(self, known_encoder=self.encoder.scaled_to(self.train))

    def with_features(self, names: Iterable[str]) -> Dataset:
        """Select features by name, skipping indicators that are missing from the encoder."""
        known_names = self.encoder.names
        features = (Feature.named(name, self.categorical) for name in names)
        selected_names = (
            f.name for f in features if f.level is None or f.name in known_names
        )
        return replace(self, known_encoder=self.encoder.keep(selected_names))

    def with_columns(self, columns: Sequence[str]) -> Dataset:
        """Select features by source column; a categorical column selects all its indicators."""
        features = self.encoder.features
        numeric = [f.column for f in features if f.level is None]
        validate_names(columns, [*numeric, *self.categorical])
        return self.with_features(f.name for f in features if f.column in columns)

    def spread(self) -> Dataset:
        """Repartition a small dataset across the cores; large ones already have enough partitions."""
        return replace(self, rows=self.dealt(self.rows, "lease_id"))

    def dealt(self, derived_df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a derived DataFrame by ``keys`` across the cores if this dataset is small."""
        cores = self.spark.sparkContext.defaultParallelism
        size = self.split.train_rows + self.split.test_rows
        if not _MIN_ROWS_PER_TASK < size <= cores * _REPARTITION_ROWS_PER_CORE:
            return derived_df
        return derived_df.repartition(
            min(cores, math.ceil(size / _MIN_ROWS_PER_TASK)), *keys
        )

    def background_sample(self, size: int = SAMPLE_ROWS) -> DataFrame:
        """Return the first ``size`` test rows by ``draw_key``, as the SHAP background set."""
        return self.test.orderBy("draw_key").limit(size)

    def explained_sample(self, size: int = SAMPLE_ROWS) -> DataFrame:
        """Return the last ``size`` test rows by ``draw_key``, as the rows to explain."""
        return self.test.orderBy("draw_key", ascending=False).limit(size)
