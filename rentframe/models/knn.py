"""Predict rent with k-nearest neighbours regression over the training leases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import name_sql
from rentframe.kernels.neighbour_means import running_means
from rentframe.models.dataset import Dataset
from rentframe.models.features import Encoder
from rentframe.models.metrics import cross_validated_errors
from rentframe.models.split import TEST
from rentframe.operators.joins import lookup_join
from rentframe.operators.neighbours import NeighbourIndex, approximate_knn_by_sort_order
from rentframe.operators.rows import validate_names

UNIFORM, DISTANCE = WEIGHTINGS = ("uniform", "distance")
DEFAULT_K = 5
FOLDS = 10

# Relative tolerance within which a cross-validation score counts as tied with the best.
SCORE_TIE = 1e-9

_CURVE_BITS = 10


def index_training_rows(
    data: Dataset, k: int, n_folds: int | None = None
) -> NeighbourIndex:
    """Build a nearest neighbour index of the training leases, with rent as the label."""
    fold_cols = [data.split.fold(n_folds).alias("fold")] if n_folds else []
    train_df = data.train.select(
        F.col("lease_id").alias("id"),
        data.encoder.vector(),
        F.col("rent").alias("label"),
        *fold_cols,
    )
    return NeighbourIndex.build(train_df, k)


def approximate_neighbours(
    data: Dataset, k: int = DEFAULT_K, curves: int = 1, ranges: int | None = None
) -> DataFrame:
    """Return each test ``lease_id`` with its approximate nearest training ``neighbours``.

    The dataset must be scaled. Each additional curve improves recall at the cost of another search.
    """
    points_df = data.rows.drop("draw_key").withColumns(
        {
            "id": F.col("lease_id"),
            "label": F.col("rent"),
            "is_query": F.col("split") == TEST,
        }
    )
    sort_keys = [_curve_sort_key(data, curve_index) for curve_index in range(curves)]
    neighbours_df = approximate_knn_by_sort_order(
        points_df.drop("split"),
        sort_keys,
        data.encoder.vector(),
        k,
        data.split.train_rows,
        ranges,
    )
    return neighbours_df.withColumnRenamed("id", "lease_id")


def _curve_sort_key(data: Dataset, curve_index: int) -> Column:
    """Build a sort key from the categorical columns, then the Z-order of the numeric features.

    Categoricals come first because they dominate the distance. Each curve rotates the categorical
    columns and shifts the numeric values, so different curves miss different neighbours.
    """
    scale = 2 ** (_CURVE_BITS - 1) - 1
    shift = curve_index / 3 % 1
    numeric = [
        feature.sql for feature in data.encoder.features if feature.level is None
    ]
    coords = [
        f"bigint((greatest(least({value}, 1), 0) + {shift}D) * {scale})"
        for value in numeric
    ]
    bits = [
        f"getbit({coord}, {bit})"
        for bit in reversed(range(_CURVE_BITS))
        for coord in coords
    ]
    # Set a leading 1 bit so that every word has a fixed-width hex encoding.
    words = (
        " + ".join(
            [str(1 << 60), *(f"{bit} * {1 << 59 - i}L" for i, bit in enumerate(chunk))]
        )
        for chunk in (bits[start : start + 60] for start in range(0, len(bits), 60))
    )
    rotation = curve_index % max(len(data.categorical), 1)
    categories = (*data.categorical[rotation:], *data.categorical[:rotation])
    category_exprs = (f"coalesce(string({name_sql(name)}), '')" for name in categories)
    return F.concat_ws(
        "\0", *map(F.expr, category_exprs), *(F.hex(F.expr(word)) for word in words)
    )


def neighbour_mean(weighting: str, neighbours: str = "neighbours") -> Column:
    """Average the neighbours' rents using uniform or inverse-distance weights.

    With inverse-distance weighting, only exact matches (distance 0) are used if any exist.
    """
    validate_names([weighting], WEIGHTINGS)

    def mean_sql(weight: str) -> str:
        total = f"aggregate({neighbours}, 0D, (total, n) -> total + n.label * {weight})"
        return f"try_divide({total}, aggregate({neighbours}, 0D, (total, n) -> total + {weight}))"

    if weighting == UNIFORM:
        return F.expr(mean_sql("1"))
    has_exact_match = f"array_contains({neighbours}.distance, 0D)"
    return F.expr(
        f"if({has_exact_match}, {mean_sql('double(n.distance = 0)')}, {mean_sql('(1 / n.distance)')})"
    )


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN regressor: the indexed training leases and the weighting scheme."""

    encoder: Encoder
    index: NeighbourIndex
    weighting: str

    @classmethod
    def fit(
        cls, data: Dataset, k: int = DEFAULT_K, weighting: str = UNIFORM
    ) -> KnnModel:
        """Index the training rows of a dataset, which should be scaled."""
        return cls(data.encoder, index_training_rows(data, k), weighting)

    def with_neighbours(self, leases: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns of valid leases with their ``neighbours``."""
        return self.index.nearest(leases.select(*keep, self.encoder.vector())).drop(
            "features"
        )

    def predict(
        self, leases: DataFrame, keep: Sequence[str] = ("lease_id", "split", "rent")
    ) -> DataFrame:
        """Return the ``keep`` columns of valid leases with their ``predicted`` rent."""
        return self.predict_vectors(leases.select(*keep, self.encoder.vector())).drop(
            "features"
        )

    def predict_vectors(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` rent to rows that already have ``features``."""
        neighbours_df = self.index.nearest(rows)
        return neighbours_df.withColumn(
            "predicted", neighbour_mean(self.weighting)
        ).drop("neighbours")


class KnnScore(NamedTuple):
    """A grid search candidate with the unweighted mean of its per-fold MAEs."""

    k: int
    weighting: str
    mean_mae: float


def cross_validate(
    data: Dataset, counts: Sequence[int], n_folds: int = FOLDS
) -> list[KnnScore]:
    """Score each k in ``counts`` with both weightings, returning the scores in tie-break order.

    A single search covers the whole grid and all folds. Queries are deduplicated by fold and
    features across partitions, then matched to their nearest rows in other folds. Each smaller k
    uses a prefix of those neighbours.
    """
    return _grid_scores(
        index_training_rows(data, max(counts), n_folds), data, counts, n_folds
    )


def _grid_scores(
    index: NeighbourIndex, data: Dataset, counts: Sequence[int], n_folds: int
) -> list[KnnScore]:
    join_keys = data.encoder.inputs() | {"fold": data.split.fold(n_folds)}
    train_df = data.train.withColumns(join_keys)
    key_cols = [name_sql(name) for name in join_keys]
    distinct_df = data.dealt(train_df.select(key_cols), *key_cols).distinct()
    queries_df = distinct_df.select(*key_cols, data.encoder.vector())
    counts = sorted(counts)
    means_df = index.nearest(
        queries_df, other_folds=True, summary=partial(running_means, counts=counts)
    )
    predictions_df = means_df.select(
        *key_cols, F.col("neighbours").alias("predictions")
    )
    errors = cross_validated_errors(
        lookup_join(train_df, predictions_df, list(join_keys), "inner")
    )
    candidates = product(counts, WEIGHTINGS)
    return [KnnScore(*candidate, error) for candidate, error in zip(candidates, errors)]


def best_score(scores: Sequence[KnnScore]) -> KnnScore:
    """Return the first candidate whose MAE is within the ``SCORE_TIE`` tolerance of the lowest."""
    min_mae = min(score.mean_mae for score in scores)
    return next(
        score for score in scores if score.mean_mae <= min_mae * (1 + SCORE_TIE)
    )


def tune_knn(
    data: Dataset, counts: Sequence[int], n_folds: int = FOLDS
) -> tuple[KnnModel, KnnScore]:
    """Tune k and the weighting by cross-validation.

    Return the best model, fitted on all training rows, and its score.
    """
    index = index_training_rows(data, max(counts), n_folds)
    best = best_score(_grid_scores(index, data, counts, n_folds))
    return KnnModel(data.encoder, index.with_fewer(best.k), best.weighting), best
