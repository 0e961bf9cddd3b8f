"""Walk-forward backtest of the log rent model, retrained each quarter on a rolling window.

Windows overlap, but leases are not duplicated across them. One pass reduces each quarter to a
triangular matrix factor, and each window's categories, scaling and fit are derived from
per-quarter summaries. A second pass scores all quarters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.quarters import is_quarter_label, quarter_index
from rentframe.models.dataset import filter_valid_rows
from rentframe.models.features import Encoder, Feature
from rentframe.models.linear import LOG_RENT, LeastSquares, LinearModel
from rentframe.models.metrics import metric_columns
from rentframe.models.presets import (
    CATEGORICAL_FEATURES,
    FORECAST_FEATURES,
    NUMERIC_FEATURES,
)
from rentframe.operators.joins import lookup_join
from rentframe.operators.rows import union_with_source
from rentframe.plans.segments import read_model_tables
from rentframe.runtime import (
    run_concurrently,
    create_small_dataframe,
    materialise_as_table,
)

WINDOW_QUARTERS = 12
MIN_WINDOW_ROWS = 20

_MODELS_SCHEMA = (
    "quarter int, train_rows bigint, constant double, rates map<string, double>"
)


def backtest_rent_model(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    window_quarters: int = WINDOW_QUARTERS,
) -> DataFrame:
    """Score each quarter's leases with a log rent model trained only on preceding quarters.

    Quarters with fewer than ``MIN_WINDOW_ROWS`` leases in their training window are skipped.
    """
    tables = read_model_tables(spark, landed_table, nonlanded_table)
    valid_tables = (
        filter_valid_rows(table, NUMERIC_FEATURES[segment])
        for segment, table in tables.items()
    )
    reports = run_concurrently(
        spark, *(partial(_backtest, df, window_quarters) for df in valid_tables)
    )
    return union_with_source("segment", dict(zip(tables, reports)))


def _backtest(leases: DataFrame, window_quarters: int) -> DataFrame:
    period = F.col("ref_period")
    columns = [period, "rent", *FORECAST_FEATURES, *CATEGORICAL_FEATURES]
    valid_leases = leases.filter(is_quarter_label(period)).select(columns)
    valid_leases = materialise_as_table(
        valid_leases.withColumn("quarter", quarter_index(period))
    )
    models = create_small_dataframe(
        leases.sparkSession, _fit_windows(valid_leases, window_quarters), _MODELS_SCHEMA
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in ("rent", "predicted"))
    return (
        lookup_join(valid_leases, models, ["quarter"], "inner")
        .withColumn("predicted", F.exp(_predict_log_rent()))
        .groupBy("ref_period", "train_rows")
        .agg(F.count("*").alias("test_rows"), *means, *metric_columns())
        .drop("n_rows", "r2", "mse")
    )


def _fit_windows(leases: DataFrame, window_quarters: int) -> Iterator[tuple]:
    """Yield a ``_MODELS_SCHEMA`` row for each quarter with enough leases in its training window."""
    encoder = Encoder.learn(leases, FORECAST_FEATURES, CATEGORICAL_FEATURES)
    problems = LeastSquares.per_key(leases, "quarter", encoder, [LOG_RENT])
    stats_df = leases.groupBy("quarter").agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in FORECAST_FEATURES),
        *(F.collect_set(name).alias(name) for name in CATEGORICAL_FEATURES),
    )
    quarter_stats = {row.quarter: row for row in stats_df.collect()}
    for quarter in quarter_stats:
        window = [
            q for q in range(quarter - window_quarters, quarter) if q in quarter_stats
        ]
        if sum(problems[q].n_rows for q in window) >= MIN_WINDOW_ROWS:
            pooled = LeastSquares.pooled([problems[q] for q in window])
            fit = pooled.recoded(_fit_encoder([quarter_stats[q] for q in window])).fit(
                LOG_RENT
            )
            yield quarter, fit.n_rows, *_unscale_coefficients(fit.model)


def _fit_encoder(quarter_stats: Sequence[Row]) -> Encoder:
    """Fit dummy encoding and min-max scaling from per-quarter categories and value ranges."""
    features = []
    for column in (*FORECAST_FEATURES, *CATEGORICAL_FEATURES):
        values = sorted({value for stats in quarter_stats for value in stats[column]})
        if column in CATEGORICAL_FEATURES:
            features += [Feature(column, level) for level in values[1:]]
        else:
            features.append(
                Feature(column, low=values[0], span=values[-1] - values[0] or 1.0)
            )
    return Encoder(tuple(features))


def _unscale_coefficients(model: LinearModel) -> tuple[float, Mapping[str, float]]:
    """Return the model's intercept and coefficients in the original feature units."""
    intercept, *scaled_coefs = model.coefficients
    coefs = {f: coef / f.span for f, coef in zip(model.encoder.features, scaled_coefs)}
    intercept -= sum(coef * feature.low for feature, coef in coefs.items())
    return intercept, {feature.name: coef for feature, coef in coefs.items()}


def _predict_log_rent() -> Column:
    terms = [f"rates['{name}'] * {name}" for name in FORECAST_FEATURES]
    terms += [
        f"coalesce(rates['{name}_' || {name}], 0D)" for name in CATEGORICAL_FEATURES
    ]
    return F.expr(" + ".join(["constant", *terms]))
