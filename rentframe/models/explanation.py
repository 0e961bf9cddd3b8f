"""Shapley values in currency units for any rent model, against a background set of any size.

A coalition's value is the mean prediction over the background set, with the coalition's features
fixed to the explained row's values. For linear models and forests, this mean can be computed from
one aggregation of the background. Every background row then contributes to every coalition value,
and the cost scales with the sum of the table sizes rather than their product. Other models are
scored on synthetic rows that combine explained and background values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.kernels import leaf_games
from rentframe.kernels.arrays import matrix, matrix_to_list_array, vector
from rentframe.models.features import Encoder
from rentframe.models.forest import Forest
from rentframe.models.kernel_shap import (
    DEFAULT_KERNEL,
    KernelSettings,
    kernel_shapley_values,
)
from rentframe.models.linear import LOG_RENT, LinearModel
from rentframe.models.shapley import feature_means
from rentframe.runtime import materialise_as_table

# Target number of a forest's background counts per broadcast, at 24 bytes each.
COUNTS_PER_BROADCAST = 1 << 20

_BATCH_ROWS = 512


class RentModel(Protocol):
    """The interface that ``explain`` requires for model-agnostic explanations."""

    encoder: Encoder

    def predict_vectors(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` rent column computed from the ``features`` column."""


def explain(
    model: LinearModel | Forest | RentModel,
    explained: DataFrame,
    background: DataFrame,
    settings: KernelSettings = DEFAULT_KERNEL,
) -> DataFrame:
    """Return ``lease_id``, ``feature``, ``phi`` (Shapley value), ``predicted`` and ``base_value``.

    A lease's Shapley values sum to its prediction minus the mean background prediction. They are
    exact for forests and linear models of rent, and otherwise estimated with Kernel SHAP. Rows with
    a missing numeric feature are dropped from both inputs. Raises if no background rows remain.
    """
    encoder = model.encoder
    explained, background = (
        rows.filter(encoder.is_complete()) for rows in (explained, background)
    )
    if (
        isinstance(model, Forest)
        and min(model.depth, len(encoder.names)) <= leaf_games.MAX_LEAF_CONDITIONS
    ):
        explainer = partial(_explain_forest, model)
    elif isinstance(model, LinearModel) and model.target == LOG_RENT:
        explainer = partial(_explain_multiplicative, model, settings)
    elif isinstance(model, LinearModel):
        explainer = partial(_explain_additive, model)
    else:
        predict = model.predict_vectors
        return kernel_shapley_values(predict, encoder, explained, background, settings)

    size, base_value = (
        model.predict(background).selectExpr("count(*)", "avg(predicted)").first()
    )
    if not size:
        raise ValueError("the background must have a row")
    rows = model.predict(explained).select("lease_id", "predicted", encoder.vector())
    # Use posexplode_outer: with posexplode, Spark would recompute phi just to check the array size.
    return (
        explainer(rows, background, size)
        .selectExpr("lease_id", "posexplode_outer(phi) AS (feature, phi)", "predicted")
        .withColumns(
            {
                "feature": F.get(F.lit(encoder.names), "feature"),
                "base_value": F.lit(base_value),
            }
        )
    )


def _explain_additive(
    model: LinearModel, rows: DataFrame, background: DataFrame, size: int
) -> DataFrame:
    means = feature_means(background, model.encoder).tolist()
    terms = enumerate(zip(model.coefficients[1:], means))
    values = (
        slope * (F.col("features")[index] - mean) for index, (slope, mean) in terms
    )
    return rows.withColumn("phi", F.array(*values))


def _explain_multiplicative(
    model: LinearModel,
    settings: KernelSettings,
    rows: DataFrame,
    background: DataFrame,
    size: int,
) -> DataFrame:
    """Add Shapley values for a log-linear model.

    A coalition's value is the product of the row's factors for features in the coalition, times
    the background mean of the product of the remaining factors.
    """
    intercept, *slopes = model.coefficients
    means = feature_means(background, model.encoder)
    coalitions, weights = settings.weight_table(len(slopes))
    # Append the empty coalition as the baseline for all other coalition values.
    coalitions = np.vstack([coalitions, np.zeros(len(slopes))])
    weights = np.vstack([weights, -weights.sum(axis=0)])

    def multiply_factors(features: pa.Array, masks: np.ndarray) -> Iterator[np.ndarray]:
        terms = (matrix(features) - means) * slopes
        for chunk in np.array_split(terms, len(terms) // _BATCH_ROWS + 1):
            yield np.exp(chunk @ masks.T)

    def sum_complement_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in multiply_factors(batch["features"], 1 - coalitions)
        )
        total = sum((chunk.sum(axis=0) for chunk in chunks), np.zeros(len(coalitions)))
        yield pa.record_batch({"coalition": np.arange(len(coalitions)), "total": total})

    vectors = background.select(model.encoder.vector())
    sums = vectors.mapInArrow(sum_complement_products, "coalition bigint, total double")
    sums = sums.groupBy("coalition").agg(F.sum("total").alias("total")).toArrow()
    complement_means = vector(sums.sort_by("coalition")["total"]) / size
    weights *= math.exp(intercept + means @ slopes) * complement_means[:, None]

    def compute_phi(features: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.vstack(
                [chunk @ weights for chunk in multiply_factors(features, coalitions)]
            )
        )

    return rows.withColumn("phi", F.arrow_udf(compute_phi, "array<double>")("features"))


def _explain_forest(
    model: Forest, rows: DataFrame, background: DataFrame, size: int
) -> DataFrame:
    """Add exact Shapley values for a forest.

    Background rows are counted by leaf and by the set of leaf conditions they fail. The counts are
    then broadcast in blocks.
    """
    leaves = leaf_games.extract_leaves(model.trees)
    count_partition = partial(leaf_games.count_misses, leaves=leaves)
    counts = materialise_as_table(
        background.select(model.encoder.vector())
        .mapInArrow(count_partition, "leaf bigint, misses bigint, n_rows bigint")
        .groupBy("leaf", "misses")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    def add_block_contributions(rows: DataFrame, block: pa.Table) -> DataFrame:
        broadcast_block = rows.sparkSession.sparkContext.broadcast(
            block.sort_by("leaf")
        )

        def accumulate_phi(features: pa.Array, phi: pa.Array) -> pa.Array:
            sums = leaf_games.sum_shapley_values(
                matrix(features), leaves, broadcast_block.value
            )
            return matrix_to_list_array(matrix(phi) + sums / size)

        return rows.withColumn(
            "phi", F.arrow_udf(accumulate_phi, "array<double>")("features", "phi")
        )

    n_blocks = math.ceil(counts.count() / COUNTS_PER_BROADCAST)
    rows = rows.withColumn(
        "phi", F.array_repeat(F.lit(0.0), len(model.encoder.features))
    )
    for block_index in range(n_blocks):
        block = (
            counts.filter(F.col("leaf") % n_blocks == block_index)
            .toArrow()
            .sort_by("misses")
        )
        rows = add_block_contributions(
            materialise_as_table(rows) if block_index else rows, block
        )
    return rows
