"""Sparse one-hot design matrix for high-cardinality categorical variables.

Each row has one active indicator per category, so rows reference their levels and the indicator
columns are never materialised. Per-level values are joined from a lookup table, and cross-products
with the indicators are grouped sums. This avoids collecting levels to the driver or building an
expression per level.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql, name_sql
from rentframe.operators.joins import Lookup
from rentframe.runtime import materialise

log = logging.getLogger(__name__)

# Convergence tolerance for each column's relative residual in the normal equations.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class SparseDesign:
    """Categorical variables with one level per combination of column values, including nulls.

    A ``level`` is a struct of the ``category`` index and the column ``values`` cast to strings.
    """

    categories: tuple[tuple[str, ...], ...]

    def level(self, category: int) -> Column:
        """Build the level struct for the category at the given index."""
        values = (
            F.expr(f"string({name_sql(name)})") for name in self.categories[category]
        )
        return F.struct(
            F.lit(category).alias("category"), F.array(*values).alias("values")
        )

    def level_sums(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Compute the row count (``n_rows``) and column totals (``sums``) for each level."""
        level = F.explode(F.array(*map(self.level, range(len(self.categories)))))
        sums = _vector(f"sum(dense[{i}])" for i in range(len(columns)))
        return (
            df.select(level.alias("level"), _vector(columns).alias("dense"))
            .groupBy("level")
            .agg(F.count("*").alias("n_rows"), sums.alias("sums"))
        )

    def overlaps(self, df: DataFrame) -> DataFrame:
        """Return the non-zero co-occurrence counts of distinct levels as ``shared_rows``."""
        pairs = (
            F.struct(self.level(i).alias("level"), self.level(j).alias("other"))
            for i, j in permutations(range(len(self.categories)), 2)
        )
        pairs_df = df.select(F.inline(F.array(*pairs)))
        return pairs_df.groupBy("level", "other").agg(F.count("*").alias("shared_rows"))

    def regress(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Regress each SQL column on the indicators; return ``level``, ``n_rows`` and ``effects``.

        With one category, the effects are the level means. With more, the solution is not unique,
        so the one with the minimum row-weighted sum of squared effects is returned.
        """
        sums_df = self.level_sums(df, columns)
        if len(self.categories) > 1:
            return _solve_normal_equations(
                sums_df, materialise(self.overlaps(df)), len(columns)
            )
        means = _vector(f"sums[{i}] / n_rows" for i in range(len(columns)))
        return sums_df.select("level", "n_rows", means.alias("effects"))

    def with_effects(self, df: DataFrame, lookup: Lookup, width: int) -> DataFrame:
        """Add ``_effects``, the sum of ``effects`` over each row's levels. Unseen levels add 0."""
        df = df.withColumn("_effects", _vector(["0D"] * width))
        running_sum = _vector(
            f"_effects[{i}] + coalesce(_found[{i}], 0)" for i in range(width)
        )
        for category in range(len(self.categories)):
            joined_df = lookup.join(df.withColumn("_level", self.level(category)))
            df = joined_df.withColumn("_effects", running_sum).drop("_level", "_found")
        return df


def effect_lookup(effects_df: DataFrame) -> Lookup:
    """Build a lookup from ``level`` to ``effects`` for ``SparseDesign.with_effects``."""
    return Lookup(
        effects_df.selectExpr("level AS _level", "effects AS _found"), ["_level"]
    )


def _vector(elements) -> Column:
    return F.expr(f"array({', '.join(elements)})")


def _solve_normal_equations(
    sums_df: DataFrame, overlaps_df: DataFrame, width: int
) -> DataFrame:
    """Solve the normal equations for all columns at once using preconditioned conjugate gradients.

    The solver state is a DataFrame with one row per level: ``gap`` is the residual r, ``way`` the
    search direction p, and ``push`` the matrix-vector product Ap. The input data is not rescanned,
    and only a few inner products per iteration are collected to the driver.
    """

    def array_expr(template: str, **factors: np.ndarray) -> Column:
        per_column = (
            {k: double_sql(v[i]) for k, v in factors.items()} for i in range(width)
        )
        return _vector(
            template.format(n=i, **literals) for i, literals in enumerate(per_column)
        )

    initial_cols = {
        "effects": array_expr("0D"),
        "gap": F.col("sums"),
        "way": array_expr("sums[{n}] / n_rows"),
    }
    state_df = materialise(sums_df.withColumns(initial_cols))
    terms = ["sums[{n}] * sums[{n}]", "gap[{n}] * gap[{n}]", "gap[{n}] * push[{n}]"]
    terms += ["push[{n}] * push[{n}]", "way[{n}] * push[{n}] * n_rows"]
    while True:
        off_diagonal_df = (
            overlaps_df.join(state_df.selectExpr("level AS other", "way"), "other")
            .groupBy("level")
            .agg(array_expr("sum(shared_rows * way[{n}])").alias("push"))
        )
        joined_df = state_df.join(off_diagonal_df, "level")
        state_df = materialise(
            joined_df.withColumn("push", array_expr("push[{n}] + n_rows * way[{n}]"))
        )
        products_df = state_df.agg(
            *(array_expr(f"coalesce(sum({term} / n_rows), 0)") for term in terms)
        )
        rhs_sq, residual_sq, r_dot_ap, ap_sq, curvature = np.array(products_df.first())
        log.info("the levels leave squared gaps of %s", residual_sq)
        if not (unconverged := residual_sq > TOLERANCE**2 * rhs_sq).any():
            return state_df.select("level", "n_rows", "effects")

        alpha = np.divide(
            residual_sq, curvature, out=np.zeros(width), where=unconverged
        )
        next_residual_sq = np.maximum(
            residual_sq - 2 * alpha * r_dot_ap + alpha**2 * ap_sq, 0
        )
        beta = np.divide(
            next_residual_sq, residual_sq, out=np.zeros(width), where=unconverged
        )
        state_df = (
            state_df.withColumn(
                "effects", array_expr("effects[{n}] + {step} * way[{n}]", step=alpha)
            )
            .withColumn("gap", array_expr("gap[{n}] - {step} * push[{n}]", step=alpha))
            .withColumn(
                "way", array_expr("gap[{n}] / n_rows + {turn} * way[{n}]", turn=beta)
            )
            .drop("push")
        )
