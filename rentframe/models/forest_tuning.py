"""Tune a forest's split criterion and number of trees by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rentframe.kernels.arrays import matrix, matrix_to_list_array, vector
from rentframe.kernels.trees import NO_FOLD, cumulative_mean_predictions
from rentframe.models.dataset import Dataset
from rentframe.models.forest import Forest
from rentframe.models.forest_growth import (
    CRITERIA,
    DEFAULT_SETTINGS,
    ForestSettings,
    grow_trees,
)
from rentframe.models.metrics import cross_validated_errors
from rentframe.operators.rows import validate_names
from rentframe.runtime import run_concurrently

FOLDS = 5


class ForestScore(NamedTuple):
    """A grid search candidate with its cross-validated MAE and that of the mean baseline."""

    criterion: str
    n_trees: int
    mean_mae: float
    baseline_mae: float


class TunedForest(NamedTuple):
    """Grid search result: the best forest, fitted on all training rows, and all scores."""

    forest: Forest
    best: ForestScore
    scores: list[ForestScore]


def tune_forest(
    data: Dataset,
    criteria: Sequence[str],
    tree_counts: Sequence[int],
    n_folds: int = FOLDS,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> TunedForest:
    """Select the candidate with the lowest MAE, breaking ties by criterion order, then fewer trees.

    Forests for all folds and criteria, and for the full training set, are grown in the same passes.
    Smaller forests are prefixes of the largest, so extra tree counts add no training cost.
    """
    validate_names(criteria, list(CRITERIA))
    if not 2 <= n_folds <= data.split.train_rows:
        raise ValueError(
            "cross-validation needs two folds or more, and a training row in each"
        )
    counts = sorted(tree_counts)
    max_trees = max(tree_counts)
    losses = list(dict.fromkeys(CRITERIA[criterion] for criterion in criteria))
    forest_keys = list(product(losses, [*range(n_folds), NO_FOLD]))
    configs = [
        settings.plan(loss, i, fold)
        for loss, fold in forest_keys
        for i in range(max_trees)
    ]
    combined_forest, baseline_mae = run_concurrently(
        data.spark,
        lambda: grow_trees(data, configs, data.split.fold(n_folds), settings),
        lambda: _baseline_error(data, n_folds),
    )
    forests = {
        key: combined_forest[i * max_trees : (i + 1) * max_trees]
        for i, key in enumerate(forest_keys)
    }
    forests_by_fold = [
        [forests[loss, fold] for loss in losses] for fold in range(n_folds)
    ]
    errors = dict(
        zip(product(losses, counts), _held_out_errors(data, forests_by_fold, counts))
    )
    scores = [
        ForestScore(criterion, count, errors[CRITERIA[criterion], count], baseline_mae)
        for criterion, count in product(criteria, counts)
    ]
    best = min(scores, key=lambda score: score.mean_mae)
    return TunedForest(
        forests[CRITERIA[best.criterion], NO_FOLD][: best.n_trees], best, scores
    )


def _held_out_errors(
    data: Dataset, forests_by_fold: Sequence[Sequence[Forest]], counts: Sequence[int]
) -> list[float]:
    """Compute the out-of-fold error for each criterion, truncating forests to each tree count."""
    fold_trees = [[forest.trees for forest in forests] for forests in forests_by_fold]
    prefix_ends = np.array(counts) - 1

    def predict_out_of_fold(features: pa.Array, fold: pa.Array) -> pa.Array:
        values = matrix(features)
        predicted = np.empty((len(fold), len(fold_trees[0]) * len(prefix_ends)))
        for fold_id, forests in enumerate(fold_trees):
            held_out = vector(fold) == fold_id
            means = [
                cumulative_mean_predictions(values[held_out], forest)[prefix_ends]
                for forest in forests
            ]
            predicted[held_out] = np.vstack(means).T
        return matrix_to_list_array(predicted)

    predictions = F.arrow_udf(predict_out_of_fold, "array<double>")(
        data.encoder.vector(), "fold"
    )
    train_df = data.train.withColumn("fold", data.split.fold(len(forests_by_fold)))
    return cross_validated_errors(
        train_df.select("fold", "rent", predictions.alias("predictions"))
    )


def _baseline_error(data: Dataset, n_folds: int) -> float:
    """Cross-validate a baseline that predicts the mean rent of the other folds."""
    by_fold = data.train.withColumn("fold", data.split.fold(n_folds)).groupBy("fold")
    _, sizes, totals = np.array(
        sorted(by_fold.agg(F.count("*"), F.sum("rent")).collect())
    ).T
    means = F.lit(((totals.sum() - totals) / (sizes.sum() - sizes)).tolist())
    errors = by_fold.agg(F.avg(F.abs(F.col("rent") - F.get(means, "fold")))).collect()
    return fmean(error for _, error in errors)
