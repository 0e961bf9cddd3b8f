"""General row and column operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[str | Column]


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows to be quarantined."""

    accepted: DataFrame
    rejected: DataFrame


def validate_names(names: Iterable[str], allowed: Sequence[str]) -> None:
    """Raise ``ValueError`` for unknown names, which Spark's ``drop`` would silently ignore."""
    unknown = [name for name in names if name not in allowed]
    if unknown:
        raise ValueError(f"unknown: {unknown}; choose from {list(allowed)}")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def union_with_source(column: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches, recording each row's source batch in a leading ``column``."""
    return union_batches(
        prepend_literal_columns(batch, **{column: label})
        for label, batch in batches.items()
    )


def first_per_key(rows: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by ``order``. Null keys form one group."""
    return _deduplicate_by_key(rows, keys, F.min_by(F.struct("*"), F.struct(*order)))


def last_per_key(rows: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by ``order``. Null keys form one group."""
    return _deduplicate_by_key(rows, keys, F.max_by(F.struct("*"), F.struct(*order)))


def _deduplicate_by_key(rows: DataFrame, keys: Keys, agg_expr: Column) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so each task shuffles one row per hot key."""
    return rows.groupBy(*keys).agg(agg_expr.alias("_winner")).select("_winner.*")
