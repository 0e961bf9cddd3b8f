"""Fixed-effects least squares for high-cardinality categorical variables.

The features and target are first regressed on the levels alone. The slopes are estimated from the
residuals (Frisch and Waugh 1933) and then used to recover the level effects. This is equivalent to
fitting one indicator per level, but the cost is linear in the number of levels, not quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.models.features import Encoder, Feature
from rentframe.models.linear import LOG_RENT, RENT, TARGETS, LeastSquares, LinearModel
from rentframe.models.sparse_design import SparseDesign, effect_lookup
from rentframe.operators.rows import validate_names
from rentframe.runtime import materialise

# Within-level variation below this tolerance, relative to the feature's norm, is treated as zero.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LevelModel:
    """A baseline linear model (``typical``) and a table of ``n_rows`` and ``effect`` per ``level``.

    Within a category, the effects average to 0 over the training rows.
    """

    typical: LinearModel
    design: SparseDesign
    effects: DataFrame

    def predict(self, leases: DataFrame) -> DataFrame:
        """Add the ``predicted`` rent. Levels not seen in training have an effect of 0."""
        lookup = effect_lookup(self.effects.withColumn("effects", F.array("effect")))
        value = self.typical.value() + F.col("_effects")[0]
        rent = F.exp(value) if self.typical.target == LOG_RENT else value
        predicted = F.when(self.typical.encoder.is_complete(), rent)
        joined_df = self.design.with_effects(leases, lookup, width=1)
        return joined_df.withColumn("predicted", predicted).drop("_effects")


@dataclass(frozen=True)
class LevelFit:
    """A fitted model and the standard errors of its slopes (NaN where undefined).

    Each category after the first is assumed to add its level count minus one to the rank. A nested
    category adds less, in which case the standard errors are slightly overestimated.
    """

    model: LevelModel
    n_rows: int
    n_levels: int
    std_errors: tuple[float, ...]


def fit_level_effects(
    df: DataFrame,
    encoder: Encoder,
    categories: Sequence[Sequence[str]],
    target: str = LOG_RENT,
) -> LevelFit:
    """Regress a target on a small set of features, with fixed effects for each category.

    Each category is a list of columns. Unidentified slopes get the minimum-norm solution.
    """
    validate_names((name for category in categories for name in category), df.columns)
    if not categories or not all(categories):
        raise ValueError("name at least one category, and a column for each")
    design = SparseDesign(tuple(map(tuple, categories)))
    columns = [*(feature.sql for feature in encoder.features), TARGETS[target]]
    effects_df = materialise(design.regress(df, columns))
    n_levels, means, norms = _category_stats(effects_df, len(columns))

    names = [*(f"x{i}" for i in range(len(encoder.features))), "rent"]
    residuals_df = design.with_effects(
        df, effect_lookup(effects_df), len(columns)
    ).selectExpr(
        *(f"{sql} - _effects[{i}] AS {names[i]}" for i, sql in enumerate(columns))
    )
    problem = LeastSquares.of(
        residuals_df, Encoder(tuple(map(Feature, names[:-1]))), [RENT]
    )
    absorbed_dof = n_levels - len(categories) + 1
    slopes, std_errors = _solve_slopes(problem, norms[:-1], absorbed_dof)

    weights = np.append(-slopes, 1)
    effect_sql = " + ".join(
        f"{double_sql(w)} * effects[{i}]" for i, w in enumerate(weights)
    )
    effect = F.expr(effect_sql) - F.get(
        F.lit((means @ weights).tolist()), "level.category"
    )
    baseline = LinearModel(
        target, encoder, (float((means @ weights).sum()), *slopes.tolist())
    )
    model = LevelModel(
        baseline, design, effects_df.select("level", "n_rows", effect.alias("effect"))
    )
    return LevelFit(model, problem.n_rows, n_levels, tuple(std_errors.tolist()))


def _category_stats(
    effects_df: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the level count, mean effects per category, and norm of the effects per column."""
    indices = range(width)
    means = F.array(
        *(F.expr(f"sum(n_rows * effects[{i}]) / sum(n_rows)") for i in indices)
    )
    squares = F.array(
        *(F.expr(f"sum(n_rows * effects[{i}] * effects[{i}])") for i in indices)
    )
    stats = sorted(
        effects_df.groupBy("level.category").agg(F.count("*"), means, squares).collect()
    )
    if not stats:
        raise ValueError("a fit needs at least one row")
    _, counts, means, squares = map(np.array, zip(*stats))
    return int(counts.sum()), means, np.sqrt(squares.sum(axis=0))


def _solve_slopes(
    problem: LeastSquares, norms: np.ndarray, absorbed_dof: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the slopes, determining rank relative to the feature norms before demeaning."""
    design = problem.triangle[1:, 1:-1]
    y = problem.triangle[1:, -1]
    scaled_singular_values = np.linalg.svd(
        design / np.where(norms > 0, norms, 1), compute_uv=False
    )
    rank = int((scaled_singular_values > _RANK_TOLERANCE).sum())
    has_variance = np.linalg.norm(design, axis=0) > _RANK_TOLERANCE * norms
    u, singular_values, vt = np.linalg.svd(design * has_variance, full_matrices=False)
    pseudoinverse = (
        has_variance[:, None] * (vt[:rank].T / singular_values[:rank]) @ u[:, :rank].T
    )
    slopes = pseudoinverse @ y + 0.0

    df_resid = problem.n_rows - absorbed_dof - rank
    variance = (
        np.square(y - design @ slopes).sum() / df_resid if df_resid > 0 else math.nan
    )
    std_errors = np.sqrt(variance * np.square(pseudoinverse).sum(axis=1))
    return slopes, np.where(std_errors > 0, std_errors, np.nan)
