"""Attribute predictions to features with Shapley values (Lundberg and Lee 2017).

The value of a coalition is the mean prediction over the background rows, with the coalition's
features replaced by the values from the row being explained.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.kernels import coalitions
from rentframe.models.features import Encoder, unpivot_features
from rentframe.models.linear import LinearModel
from rentframe.models.split import SEED
from rentframe.operators.joins import lookup_join
from rentframe.runtime import materialise

# Each explained row is joined to the background in blocks of about this many rows.
BLOCK_ROWS = 128

# Round attributions to this many decimals so results don't depend on Spark's summation order.
_DECIMALS = 9

_MASKED_ROWS_SCHEMA = "lease_id bigint, features array<double>, weights array<struct<slot: bigint, weight: double>>"


def feature_means(background_df: DataFrame, encoder: Encoder) -> np.ndarray:
    """Return the mean of each feature over the background dataset."""
    means = (f"avg({feature.sql})" for feature in encoder.features)
    n_background, *means = background_df.selectExpr("count(*)", *means).first()
    if not n_background:
        raise ValueError("the background must have a row")
    return np.array(means)


def shapley_values(
    predict: Callable[[DataFrame], DataFrame],
    encoder: Encoder,
    explained_df: DataFrame,
    background_df: DataFrame,
    n_coalitions: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``phi`` per explained lease and feature, with ``predicted`` and ``base_value``.

    ``predict`` can be any function that adds ``predicted`` to a DataFrame with ``features``. It
    scores the masked rows of all explained leases as a single DataFrame.

    Values are exact by default, and the cost doubles with each feature that differs between a lease
    and a background row. If ``n_coalitions`` is set, they are estimated by sampling about that many
    coalitions per row pair. In both cases, a lease's values sum to its prediction minus the base
    value. Every lease is paired with every background row, so ``explanation.explain`` is cheaper
    for large background datasets.
    """
    if not (n_background := background_df.count()):
        raise ValueError("the background must have a row")
    n_blocks = math.ceil(n_background / BLOCK_ROWS)
    block_vectors = F.sort_array(
        F.collect_list(F.struct("lease_id", encoder.vector()))
    )["features"]
    blocks = background_df.groupBy(
        F.pmod(F.xxhash64("lease_id"), n_blocks).alias("block")
    )
    pairs_df = (
        explained_df.select("lease_id", encoder.vector())
        .withColumn("block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))"))
        .repartition(explained_df.sparkSession.sparkContext.defaultParallelism)
    )
    blocks = blocks.agg(F.flatten(block_vectors).alias("others"))
    pairs_df = lookup_join(pairs_df, blocks, ["block"], "inner")
    mask_rows = partial(
        coalitions.blend_rows, size=n_background, budget=n_coalitions, seed=seed
    )
    # Materialise first: masking and scoring in one task would need two Python workers per core.
    masked_df = materialise(pairs_df.mapInArrow(mask_rows, _MASKED_ROWS_SCHEMA))
    totals_df = (
        predict(masked_df)
        .selectExpr("lease_id", "predicted", "inline(weights)")
        .groupBy("lease_id", "slot")
        .agg(F.expr(f"round(sum(weight * predicted), {_DECIMALS}) AS total"))
        .groupBy("lease_id")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, total))) AS totals"))
    )
    n_features = len(encoder.features)
    return unpivot_features(
        totals_df,
        [
            "lease_id",
            f"totals[{n_features}] AS predicted",
            f"totals[{n_features + 1}] AS base_value",
        ],
        {
            name: f"coalesce(totals[{slot}], 0D)"
            for slot, name in enumerate(encoder.names)
        },
        "phi",
    )


def linear_shapley_values(
    model: LinearModel, explained_df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Compute ``phi`` and ``base_value`` in closed form: ``phi = coefficient * (x - mean)``."""
    intercept, *slopes = model.coefficients
    means = feature_means(background_df, model.encoder)
    phi_exprs = {
        feature.name: f"{double_sql(slope)} * ({feature.sql} - {double_sql(mean)})"
        for feature, slope, mean in zip(model.encoder.features, slopes, means)
    }
    return unpivot_features(explained_df, ["lease_id"], phi_exprs, "phi").selectExpr(
        "lease_id",
        "feature",
        f"if(abs(phi) <= 1e-{_DECIMALS}, 0D, phi) AS phi",
        f"{double_sql(intercept + means @ slopes)} AS base_value",
    )


def mean_importances(attributions_df: DataFrame) -> dict[str, float]:
    """Return the mean absolute attribution of each feature."""
    importance = F.round(F.avg(F.abs("phi")), _DECIMALS)
    return dict(attributions_df.groupBy("feature").agg(importance).collect())
