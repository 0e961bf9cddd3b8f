"""Skew-resistant ranks, running totals and exact quantiles that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.operators.joins import null_safe_join
from rentframe.runtime import materialise

VALUES_IN_MEMORY = 100_000


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``weight`` per key, ordered by ``order``.

    A window partitioned by key would sort a hot key in one task. Instead, rows are range
    partitioned and summed per partition, and groups that span partitions are offset by their
    totals from earlier ones. Only a partition's first and last group can cross its boundaries,
    so the broadcast has at most two rows per partition. ``order`` must be unique within a group.
    """
    partitioned = materialise(
        rows.repartitionByRange(*keys, *order).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(F.sum("_weight").alias("_share"))
        .select(
            "_range",
            *keys,
            (
                F.sum("_share").over(group_window.orderBy("_range")) - F.col("_share")
            ).alias("_before"),
            F.sum("_share").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_ranges"),
        )
        .filter("_ranges > 1")
    )
    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    local_cumsum = F.sum("_weight").over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = F.sum("_weight").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return null_safe_join(partitioned, F.broadcast(offsets), ["_range", *keys]).select(
        *rows.columns,
        (F.coalesce("_before", F.lit(0)) + local_cumsum).alias("running_total"),
        F.coalesce("_total", local_total).alias("group_total"),
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each key, for groups of any size."""
    ranked = with_running_total(rows, keys, order, F.lit(1))
    return ranked.withColumnRenamed("running_total", "rank_no").drop("group_total")


def quantile_arrays(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    levels: Sequence[float],
    weight: Column | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Return ``n_values`` and an array of exact ``quantiles`` for each key with a non-null value.

    Quantile q is linearly interpolated at position q(n - 1) of the sorted values. ``weight`` is
    a frequency weight. Rows are first aggregated to counts per distinct value. Spark's
    ``percentile`` holds a group's values in memory, so it is used only if no group has more than
    ``VALUES_IN_MEMORY``. Passing a ``largest_group`` bound within that limit skips the size check.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    value_counts = (
        rows.withColumn("value", value.cast("double"))
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(frequency.alias("copies"))
    )
    if largest_group is None or largest_group > VALUES_IN_MEMORY:
        value_counts = materialise(value_counts)
        group_sizes = value_counts.groupBy(F.xxhash64(F.lit(0), *keys)).count()
        largest_group = group_sizes.agg(F.max("count")).collect()[0][0] or 0

    if largest_group <= VALUES_IN_MEMORY:
        quantiles_sql = (
            f"percentile(value, array({', '.join(map(double_sql, levels))}), copies)"
        )
    else:
        value_counts = with_running_total(
            value_counts, keys, ["value"], F.col("copies")
        )
        quantiles_sql = f"array({', '.join(map(_quantile_from_totals, levels))})"
    return value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("n_values"), F.expr(quantiles_sql).alias("quantiles")
    )


def _quantile_from_totals(level: float) -> str:
    """Build SQL that interpolates a quantile from the one or two values nearest its position."""
    position = f"({double_sql(level)} * (group_total - 1))"
    weight = f"least(1, {position} - (running_total - copies - 1), running_total - {position})"
    return f"sum(if({weight} > 0, {weight} * value, NULL))"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    levels: Mapping[str, float],
    weight: Column | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Like ``quantile_arrays``, with one column for each named level."""
    arrays = quantile_arrays(
        rows, keys, value, list(levels.values()), weight, largest_group
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(levels)
    )
    return arrays.selectExpr(*keys, "n_values", *quantile_exprs)
