"""Summarise linear fits: goodness of fit, information criteria and residual diagnostics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentframe.models import distributions, split
from rentframe.models.linear import TARGETS, LinearFit, zero_negligible_p_value

SUMMARY_SCHEMA = (
    "n_rows bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, f_value double, "
    "f_p_value double, log_likelihood double, aic double, bic double, skew double, "
    "kurtosis double, jarque_bera double, omnibus double, durbin_watson double, "
    "condition_number double"
)


def summary_rows(train: DataFrame, fits: Sequence[LinearFit]) -> list[tuple]:
    """Return one ``SUMMARY_SCHEMA`` row per fit, in a single pass over their shared training set."""
    return [_summary(fit, sums) for fit, sums in zip(fits, _residual_sums(train, fits))]


def _residual_sums(train: DataFrame, fits: Sequence[LinearFit]) -> list[Row]:
    """Sum the residuals' third powers, fourth powers and squared successive differences per fit.

    Differencing in ``draw_key`` order would normally need a global window. Instead, rows that share
    a ``draw_key`` prefix are aggregated into a run that keeps its first and last residual, and runs
    are merged by progressively shorter prefixes until one remains per fit.
    """
    residuals = (F.expr(TARGETS[fit.model.target]) - fit.model.value() for fit in fits)
    runs = train.select(
        "draw_key", F.posexplode(F.array(*residuals)).alias("fit", "e")
    ).selectExpr(
        "fit",
        "draw_key",
        "e AS opening",
        "e AS closing",
        "0D AS steps",
        "e * e * e AS cubes",
        "e * e * e * e AS fourths",
    )
    max_prefix_length = split.PREFIX_STEP
    while fits[0].n_rows > split.ROWS_PER_SORT * 16**max_prefix_length:
        max_prefix_length += split.PREFIX_STEP
    for prefix_length in range(max_prefix_length, -1, -split.PREFIX_STEP):
        diff_sql = (
            "opening - lag(closing) OVER (PARTITION BY fit, run ORDER BY draw_key)"
        )
        runs = (
            runs.withColumn("run", F.expr(f"left(draw_key, {prefix_length})"))
            .withColumn("step", F.expr(f"coalesce({diff_sql}, 0)"))
            .groupBy("fit", "run")
            .agg(
                F.expr("min_by(opening, draw_key) AS opening"),
                F.expr("max_by(closing, draw_key) AS closing"),
                F.expr("sum(steps + step * step) AS steps"),
                F.expr("sum(cubes) AS cubes"),
                F.expr("sum(fourths) AS fourths"),
            )
            .withColumnRenamed("run", "draw_key")
        )
    return sorted(runs.collect())


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else math.nan


def _summary(fit: LinearFit, sums: Row) -> tuple:
    n = fit.n_rows
    df_model = fit.rank - 1
    ss_resid = fit.residual_squares
    ss_model = max(fit.total_squares - ss_resid, 0.0) if df_model else 0.0
    r2 = _safe_divide(ss_model, fit.total_squares)
    f_value = _safe_divide(
        _safe_divide(ss_model, df_model), _safe_divide(ss_resid, fit.df_resid)
    )
    variance = ss_resid / n or math.nan
    log_likelihood = -n / 2 * (math.log(2 * math.pi * variance) + 1)
    skew = sums.cubes / n / variance**1.5
    kurtosis = sums.fourths / n / variance**2
    return (
        n,
        df_model,
        fit.df_resid,
        r2,
        1 - (1 - r2) * _safe_divide(n - 1, fit.df_resid),
        f_value,
        zero_negligible_p_value(distributions.f_tail(f_value, df_model, fit.df_resid)),
        log_likelihood,
        2 * fit.rank - 2 * log_likelihood,
        math.log(n) * fit.rank - 2 * log_likelihood,
        skew,
        kurtosis,
        distributions.jarque_bera(n, skew, kurtosis),
        distributions.omnibus(n, skew, kurtosis),
        _safe_divide(sums.steps, ss_resid),
        fit.condition_number,
    )
