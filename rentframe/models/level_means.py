"""Target encoding of high-cardinality categories for forest and nearest-neighbour models.

Each level is encoded as the mean of a measure over its training rows, smoothed towards the global
mean (Micci-Barreca, 2001). Training rows use out-of-fold means so that a row's own rent does not
leak into the feature. The means are joined from a lookup table, which avoids collecting levels to
the driver or building an expression per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql, is_finite_sql
from rentframe.models.dataset import Dataset
from rentframe.models.features import Encoder, Feature
from rentframe.models.sparse_design import SparseDesign
from rentframe.operators.joins import Lookup
from rentframe.operators.rows import validate_names
from rentframe.runtime import materialise_as_table

FOLDS = 5
PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class TargetEncoder:
    """Each level's out-of-fold means, then its all-fold mean; ``priors`` uses the same order."""

    level: Column
    means: Lookup
    priors: Sequence[float]

    @classmethod
    def learn(
        cls,
        dataset: Dataset,
        columns: Sequence[str],
        measure_sql: str,
        n_folds: int = FOLDS,
        prior_rows: float = PRIOR_ROWS,
    ) -> TargetEncoder:
        """Compute a measure's smoothed mean per combination of column values, including nulls.

        The global mean is weighted as ``prior_rows`` extra rows in every level. Rows with a null or
        non-finite measure are ignored. The global mean defaults to 0 if there are no rows.
        """
        validate_names(columns, dataset.rows.columns)
        if prior_rows <= 0:
            raise ValueError("prior_rows must be positive")
        level = SparseDesign((tuple(columns),)).level(0)
        measures_df = dataset.train.select(
            level.alias("_level"),
            dataset.split.fold(n_folds).alias("fold"),
            F.expr(f"double({measure_sql}) AS measure"),
        ).filter(is_finite_sql("measure"))

        oof_exprs = [
            f"if(fold != {fold}, measure, NULL)" for fold in range(n_folds + 1)
        ]
        priors = measures_df.selectExpr(
            *(f"coalesce(avg({sql}), 0)" for sql in oof_exprs)
        ).first()
        smoothed_sql = ", ".join(
            f"(coalesce(sum({sql}), 0) + {double_sql(prior_rows * prior)})"
            f" / (count({sql}) + {double_sql(prior_rows)})"
            for sql, prior in zip(oof_exprs, priors)
        )
        means_df = measures_df.groupBy("_level").agg(
            F.expr(f"array({smoothed_sql}) AS _means")
        )
        return cls(level, Lookup(means_df, ["_level"]), tuple(priors))

    def add_to(
        self, df: DataFrame, output_col: str, fold: Column | None = None
    ) -> DataFrame:
        """Add the target-encoded column, using the out-of-fold mean for rows with a ``fold``.

        Levels not seen in training fall back to the global mean.
        """
        index = F.coalesce(F.lit(fold), F.lit(len(self.priors) - 1))
        mean = F.get(F.coalesce("_means", F.lit(list(self.priors))), index)
        joined_df = self.means.join(df.withColumn("_level", self.level))
        return joined_df.withColumn(output_col, mean).drop("_level", "_means")


def with_target_encoding(
    dataset: Dataset,
    columns: Sequence[str],
    measure_sql: str,
    output_col: str,
    n_folds: int = FOLDS,
    prior_rows: float = PRIOR_ROWS,
) -> Dataset:
    """Replace the one-hot features of ``columns`` with a single ``TargetEncoder`` feature.

    Test set rents are not used. Cross-validation on the result is slightly optimistic, because
    each fold's rents contribute to the encoding of the other folds.
    """
    target_encoder = TargetEncoder.learn(
        dataset, columns, measure_sql, n_folds, prior_rows
    )
    df = materialise_as_table(
        target_encoder.add_to(dataset.rows, output_col, dataset.split.fold(n_folds))
    )
    encoder = dataset.known_encoder and Encoder(
        (
            *(f for f in dataset.known_encoder.features if f.column not in columns),
            Feature(output_col),
        )
    )
    categorical = tuple(
        column for column in dataset.categorical if column not in columns
    )
    numeric = (*dataset.numeric, output_col)
    return replace(
        dataset,
        rows=df,
        numeric=numeric,
        categorical=categorical,
        known_encoder=encoder,
    )
