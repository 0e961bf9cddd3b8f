"""Shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters don't re-evaluate an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression, but it does not
    push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(value))


def is_finite_sql(*columns: str) -> str:
    """Return a SQL predicate that is true when none of the columns is null, NaN or infinite."""
    return " AND ".join(f"abs(double({column})) < double('inf')" for column in columns)


def double_sql(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def string_literal_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so quotes and backslashes need no escaping."""
    return f"string(X'{value.encode().hex()}')"


def name_sql(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"
