"""Data profiling: completeness, value counts, correlations and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from rentframe.functions.expressions import (
    double_sql,
    is_finite_sql,
    name_sql,
    string_literal_sql,
)
from rentframe.operators.ranking import with_rank

HISTOGRAM_BINS = 10

# A theta sketch of 2**15 entries is exact up to that many values and within about 0.6% beyond.
SKETCH_LOG2_ENTRIES = 15


def table_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type, row count and non-null count in one pass. NaN counts as null."""

    def column_profile_sql(field: StructField) -> str:
        value = name_sql(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = f"nanvl({value}, NULL)"
        name = string_literal_sql(field.name)
        data_type = string_literal_sql(field.dataType.simpleString())
        return f"""named_struct('column_name', {name}, 'data_type', {data_type},
                                'row_count', count(*), 'non_null_count', count({value}))"""

    profiles_sql = ", ".join(column_profile_sql(field) for field in rows.schema)
    return rows.selectExpr(f"array({profiles_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], keep_nulls: bool = True
) -> DataFrame:
    """Count the values of several columns in one pass and rank them, most frequent first."""
    string_df = rows.select(*(F.col(name_sql(name)).cast("string") for name in columns))
    values = string_df.unpivot(
        [], [name_sql(name) for name in columns], "column_name", "column_value"
    )
    if not keep_nulls:
        values = values.dropna()
    counts = values.groupBy("column_name", "column_value").agg(
        F.count("*").alias("n_rows")
    )
    return with_rank(
        counts, ["column_name"], [F.desc("n_rows"), F.asc_nulls_last("column_value")]
    )


def approximate_distinct(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return ``n_rows`` and approximate distinct counts per key.

    ``columns`` maps output names to input columns. Each estimate depends only on the set of
    values, not on their order or frequency.
    """

    def distinct_count_sql(column: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hash_sql = f"nvl2({name_sql(column)}, xxhash64({name_sql(column)}), NULL)"
        return f"theta_sketch_estimate(theta_sketch_agg({hash_sql}, {SKETCH_LOG2_ENTRIES}))"

    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(
            F.expr(distinct_count_sql(column)).alias(name)
            for name, column in columns.items()
        ),
    )


def _finite_or_null_sql(column: str) -> str:
    return f"if({is_finite_sql(name_sql(column))}, double({name_sql(column)}), NULL)"


def _explode_column_pairs(rows: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Explode each row into its non-null value pairs ``a`` and ``b``, for column indices i <= j.

    Using ``posexplode_outer`` stops Spark from re-evaluating the array to check its size.
    """
    return (
        rows.selectExpr(f"array({', '.join(value_exprs)}) AS cells")
        .selectExpr("cells", "posexplode_outer(cells) AS (i, a)")
        .selectExpr("i", "a", "posexplode_outer(cells) AS (j, b)")
        .filter("i <= j AND a IS NOT NULL AND b IS NOT NULL")
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of every ordered column pair, using pairwise-complete rows.

    The result is null if either column is constant, where Spark's ``corr`` would fail the job.
    """
    pearson_sql = """if(min(a) < max(a) AND min(b) < max(b),
                    try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"""
    pair_stats = (
        _explode_column_pairs(rows, [_finite_or_null_sql(column) for column in columns])
        .groupBy("i", "j")
        .agg(F.count("*").alias("n_rows"), F.expr(pearson_sql).alias("r"))
    )
    names = F.lit(list(columns))
    return (
        rows.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(names).alias("down", "column_a"))
        .select("*", F.posexplode(names).alias("across", "column_b"))
        .join(
            pair_stats,
            F.expr("i = least(down, across) AND j = greatest(down, across)"),
            "left",
        )
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(n_rows, 0) AS n_rows",
            "if(abs(r) > 1, signum(r), r) AS correlation",
        )
    )


def pair_histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width 2D histogram for every column pair, for use in a scatter matrix."""
    value_exprs = [_finite_or_null_sql(column) for column in sorted(columns)]
    names = F.lit(sorted(columns))
    ranges = rows.selectExpr(
        *(f"array(min({value}), max({value}))" for value in value_exprs)
    ).first()

    def bin_sql(value: str, low: float | None, high: float | None) -> str:
        if low == high:
            return f"nvl2({value}, 0, NULL)"
        bin_index = (
            f"floor(({value} - {double_sql(low)}) * {bins} / {double_sql(high - low)})"
        )
        return f"nvl2({value}, int(least({bin_index}, {bins - 1})), NULL)"

    return (
        _explode_column_pairs(
            rows,
            [bin_sql(value, *bounds) for value, bounds in zip(value_exprs, ranges)],
        )
        .groupBy("i", "j", F.col("a").alias("bin_a"), F.col("b").alias("bin_b"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            F.get(names, "i").alias("column_a"),
            F.get(names, "j").alias("column_b"),
            "*",
        )
        .drop("i", "j")
    )
