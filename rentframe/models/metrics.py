"""Regression metrics and feature importance ranking."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import groupby
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql

RANKING_SCHEMA = "rank_no int, feature string, importance double"


def regression_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    label: str = "rent",
    prediction: str = "predicted",
) -> DataFrame:
    """Compute ``n_rows``, ``r2``, ``mae``, ``mse``, ``rmse`` and ``mape`` per key in one pass."""
    return df.groupBy(*keys).agg(*metric_columns(label, prediction))


def metric_columns(label: str = "rent", prediction: str = "predicted") -> list[Column]:
    """Build the metric aggregates. ``mape`` is a fraction; ``r2`` is null for a constant label."""
    error = f"({label} - {prediction})"
    mse = f"avg({error} * {error})"
    metrics = {
        "n_rows": "count(*)",
        "r2": f"if(min({label}) < max({label}), 1 - try_divide({mse}, var_pop({label})), NULL)",
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mape": f"avg(abs({error}) / greatest(abs({label}), {double_sql(sys.float_info.epsilon)}))",
    }
    return [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]


def cross_validated_errors(df: DataFrame) -> list[float]:
    """Compute the MAE of each grid search candidate from ``fold``, ``rent`` and ``predictions``.

    ``predictions`` has one element per candidate. Folds are weighted equally regardless of size.
    """
    # With a plain posexplode, Spark would recompute the predictions just to check the array size.
    fold_mae_df = (
        df.selectExpr(
            "fold", "rent", "posexplode_outer(predictions) AS (candidate, predicted)"
        )
        .groupBy("candidate", "fold")
        .agg(F.expr("avg(abs(rent - predicted)) AS mae"))
    )
    by_candidate = groupby(sorted(fold_mae_df.collect()), key=lambda row: row.candidate)
    return [fmean(row.mae for row in fold_rows) for _, fold_rows in by_candidate]


def residual_table(scored_df: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Add diagnostic plot columns to a DataFrame with ``split``, ``rent`` and ``predicted``.

    Adds ``residual`` (0 if within ``tolerance``) and per-split axis limits covering both actual and
    predicted rents. The broadcast table has only one row per split.
    """
    limits_df = scored_df.groupBy("split").agg(
        F.expr("min(least(rent, predicted)) AS axis_min"),
        F.expr("max(greatest(rent, predicted)) AS axis_max"),
    )
    residual = (
        f"if(abs(rent - predicted) <= {double_sql(tolerance)}, 0D, rent - predicted)"
    )
    return scored_df.withColumn("residual", F.expr(residual)).join(
        F.broadcast(limits_df), "split"
    )


def rank_features(
    importances: Mapping[str, float], top_n: int | None = None
) -> list[tuple[int, str, float]]:
    """Return (rank, feature, importance) by descending importance, then name, excluding zeros."""
    ranked = sorted((-value, name) for name, value in importances.items() if value != 0)
    return [
        (rank, name, -value) for rank, (value, name) in enumerate(ranked[:top_n], 1)
    ]
