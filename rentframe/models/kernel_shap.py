"""Kernel SHAP (Lundberg and Lee 2017) for any number of features, using a background dataset.

Shapley values solve a weighted regression on the values of feature subsets, or coalitions. All rows
share one seeded sample of coalitions, so the regression is solved once to produce a weight for each
(coalition, feature) pair. Explaining rows then reduces to a join and a weighted sum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.models.features import Encoder
from rentframe.models.split import SEED
from rentframe.operators.joins import lookup_join
from rentframe.operators.ranking import with_rank
from rentframe.runtime import create_small_dataframe, materialise_as_table

FULL_COALITION = 0


class WeightTable(NamedTuple):
    """Membership masks (``inside``) and ``weights``, indexed by coalition and feature.

    Weights apply to the coalition's value minus the base value. The full coalition comes first,
    followed by complementary pairs.
    """

    inside: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class KernelSettings:
    """Sampling budget. Explaining a row takes about ``coalitions * rows_per_coalition`` predictions.

    ``coalitions`` is in addition to those with one feature or all but one. If the budget covers
    every coalition, the regression is exact. A larger background is split into balanced groups of
    about ``rows_per_coalition`` rows, assigned round-robin to coalition pairs. If that is None,
    every coalition is evaluated against the full background.
    """

    coalitions: int = 2048
    rows_per_coalition: int | None = 50
    seed: int = SEED

    def __post_init__(self) -> None:
        n_rows = 1 if self.rows_per_coalition is None else self.rows_per_coalition
        if self.coalitions < 0 or n_rows < 1:
            raise ValueError(
                "coalitions must not be negative, and rows_per_coalition positive"
            )

    def weight_table(self, n_features: int) -> WeightTable:
        """Solve the regression for the weights that map coalition values to SHAP values.

        The SHAP values are constrained to sum to the full coalition's value minus the base value.
        """
        masks = [np.ones((1, n_features), bool)]
        kernel_weights = [np.zeros(1)]
        for pair_masks, mass in self._strata(n_features):
            masks.append(
                np.stack([pair_masks, ~pair_masks], axis=1).reshape(-1, n_features)
            )
            kernel_weights.append(np.full(2 * len(pair_masks), mass / len(pair_masks)))
        masks = np.vstack(masks)
        weighted = masks * np.concatenate(kernel_weights)[:, None]
        ones = np.ones((n_features, 1))
        solution = np.linalg.inv(np.block([[weighted.T @ masks, ones], [ones.T, 0]]))[
            :, :n_features
        ]
        weights = weighted @ solution[:n_features]
        weights[FULL_COALITION] = solution[n_features]
        return WeightTable(masks, weights)

    def _strata(self, n_features: int) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the masks (one per complementary pair) and kernel mass for each coalition size.

        The budget is allocated in proportion to mass. A size is fully enumerated if its allocation
        allows, and sampled otherwise.
        """
        sizes = np.arange(1, n_features // 2 + 1)
        masses = np.where(2 * sizes == n_features, 0.5, 1) / (
            sizes * (n_features - sizes)
        )
        rng = np.random.default_rng(self.seed)
        budget = self.coalitions // 2
        for size, mass in zip(sizes.tolist(), masses):
            is_half = 2 * size == n_features
            quota = (
                n_features
                if size == 1
                else math.ceil(budget * mass / masses[size - 1 :].sum())
            )
            if quota >= math.comb(n_features - is_half, size):
                members = np.array(list(combinations(range(is_half, n_features), size)))
            else:
                members = rng.random((max(quota, 1), n_features)).argsort(axis=1)[
                    :, :size
                ]
            budget -= len(members) * (size > 1)
            pair_masks = np.zeros((len(members), n_features), bool)
            np.put_along_axis(pair_masks, members, True, axis=1)
            yield pair_masks, mass


DEFAULT_KERNEL = KernelSettings()


def kernel_shapley_values(
    predict: Callable[[DataFrame], DataFrame],
    encoder: Encoder,
    instances_df: DataFrame,
    background_df: DataFrame,
    settings: KernelSettings = DEFAULT_KERNEL,
) -> DataFrame:
    """Estimate ``phi`` per ``lease_id`` and ``feature``, with ``predicted`` and ``base_value``.

    ``predict`` is any function that adds ``predicted`` to a DataFrame with ``features``. The base
    value is the mean prediction over the full background, and a lease's SHAP values sum to its
    prediction minus the base value.
    """
    spark = instances_df.sparkSession
    n_features = len(encoder.features)
    scored_df = materialise_as_table(predict(background_df.select(encoder.vector())))
    background_size, base_value = scored_df.selectExpr(
        "count(*)", "avg(predicted)"
    ).first()
    if not background_size:
        raise ValueError("the background must have a row")

    table = settings.weight_table(n_features)
    n_groups = max(
        background_size // (settings.rows_per_coalition or background_size), 1
    )
    indices = range(len(table.inside))
    coalitions_df = create_small_dataframe(
        spark,
        zip(
            indices,
            ((i + 1) // 2 % n_groups for i in indices),
            table.inside,
            table.weights,
        ),
        "coalition int, share bigint, inside array<boolean>, weights array<double>",
    )
    queries_df = instances_df.select(
        "lease_id", encoder.vector().alias("own")
    ).withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(indices[-1]))))
    # Each row fans out into many predictions, so input size must not determine the partition count.
    queries_df = queries_df.repartition(
        spark.sparkContext.defaultParallelism, "lease_id", "coalition"
    )
    queries_df = lookup_join(
        queries_df, coalitions_df.drop("weights"), ["coalition"], "inner"
    )
    groups_df = _assign_balanced_groups(scored_df, n_groups).filter(
        F.col("share") <= len(indices) // 2
    )
    masked_sql = ", ".join(
        f"if(inside[{i}], own[{i}], features[{i}])" for i in range(n_features)
    )
    masked_df = lookup_join(queries_df, groups_df, ["share"], "inner").selectExpr(
        "lease_id", "coalition", "copies", f"array({masked_sql}) AS features"
    )
    values_df = (
        predict(masked_df)
        .groupBy("lease_id", "coalition")
        .agg(F.expr("sum(copies * predicted) / sum(copies) AS worth"))
    )
    return (
        lookup_join(
            values_df,
            coalitions_df.select("coalition", "weights"),
            ["coalition"],
            "inner",
        )
        .selectExpr(
            "lease_id", "coalition", "worth", "posexplode(weights) AS (place, weight)"
        )
        .groupBy("lease_id", F.get(F.lit(encoder.names), "place").alias("feature"))
        .agg(
            F.expr(f"sum(weight * (worth - {double_sql(base_value)})) AS phi"),
            F.expr(f"max(if(coalition = {FULL_COALITION}, worth, NULL)) AS predicted"),
        )
        .withColumn("base_value", F.lit(base_value))
    )


def _assign_balanced_groups(scored_df: DataFrame, n_groups: int) -> DataFrame:
    """Assign rows to groups in serpentine order of prediction, so group distributions are similar."""
    group_id = F.expr("0L")
    if n_groups > 1:
        scored_df = with_rank(
            scored_df.withColumn("all", group_id), ["all"], ["predicted", "features"]
        )
        cycle_position = (F.col("rank_no") - 1) % (2 * n_groups)
        group_id = F.least(cycle_position, 2 * n_groups - 1 - cycle_position)
    return scored_df.groupBy(group_id.alias("share"), "features").agg(
        F.count("*").alias("copies")
    )
