"""Encode lease columns as numeric model features using one-hot encoding and min-max scaling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import (
    double_sql,
    is_finite_sql,
    name_sql,
    string_literal_sql,
)
from rentframe.operators.rows import validate_names


@dataclass(frozen=True)
class Feature:
    """A numeric column or a categorical ``level`` indicator, scaled as ``(x - low) / span``."""

    column: str
    level: str | None = None
    low: float = 0.0
    span: float = 1.0

    @classmethod
    def named(cls, name: str, categorical: Sequence[str]) -> Feature:
        """Parse a feature name into an unscaled feature, given the categorical column names."""
        for column in categorical:
            if name.startswith(f"{column}_"):
                return cls(column, name.removeprefix(f"{column}_"))
        return cls(name)

    @property
    def name(self) -> str:
        """The column name, suffixed with the level for indicators, e.g. 'district_04'."""
        return self.column if self.level is None else f"{self.column}_{self.level}"

    @property
    def sql(self) -> str:
        """The SQL expression for this feature. Null and unseen levels set no indicator."""
        value = f"double({name_sql(self.column)})"
        if self.level is not None:
            value = (
                f"double({name_sql(self.column)} <=> {string_literal_sql(self.level)})"
            )
        if (self.low, self.span) == (0.0, 1.0):
            return value
        return f"(({value} - {double_sql(self.low)}) / {double_sql(self.span)})"


@dataclass(frozen=True)
class Encoder:
    """An ordered list of features, fitted once and reusable across DataFrames."""

    features: tuple[Feature, ...]

    @classmethod
    def learn(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Encoder:
        """Fit an encoder: numeric columns, then one-hot categoricals with the first level dropped.

        Every remaining level becomes a feature. For high-cardinality columns, see
        ``level_effects`` and ``level_means``.
        """
        return cls.learn_if_narrow(df, numeric, categorical, most_levels=None)

    @classmethod
    def learn_if_narrow(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        most_levels: int | None,
    ) -> Encoder | None:
        """Like ``learn``, but stop collecting and return None beyond ``most_levels`` levels."""
        validate_names([*numeric, *categorical], df.columns)
        levels = _levels(df, categorical, most_levels)
        if levels is None:
            return None
        indicators = (
            Feature(name, level) for name in categorical for level in levels[name][1:]
        )
        return cls((*map(Feature, numeric), *indicators))

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    def scaled_to(self, df: DataFrame) -> Encoder:
        """Fit min-max scaling to [0, 1] on ``df``; constant features map to 0.

        Values outside the fitted range are not clipped.
        """
        unscaled = [replace(feature, low=0.0, span=1.0) for feature in self.features]
        min_max_exprs = (
            f"array({', '.join(f'{agg}({feature.sql})' for feature in unscaled)})"
            for agg in ("min", "max")
        )
        lows, highs = df.selectExpr(*min_max_exprs).collect()[0]
        return Encoder(
            tuple(
                replace(feature, low=low, span=high - low or 1.0)
                for feature, low, high in zip(unscaled, lows, highs)
            )
        )

    def keep(self, names: Iterable[str]) -> Encoder:
        """Keep the named features, preserving encoder order. Raise on unknown names."""
        names = list(names)
        validate_names(names, self.names)
        return Encoder(
            tuple(feature for feature in self.features if feature.name in names)
        )

    def without(self, names: Iterable[str]) -> Encoder:
        """Drop the named features. Raise on unknown names."""
        names = list(names)
        validate_names(names, self.names)
        return self.keep(name for name in self.names if name not in names)

    def vector(self) -> Column:
        """Return the feature vector as an ``array<double>`` column."""
        values = ", ".join(feature.sql for feature in self.features)
        return F.expr(f"cast(array({values}) AS array<double>)").alias("features")

    def inputs(self) -> dict[str, Column]:
        """Return the input columns, normalising levels that have no indicator to null."""
        columns = {
            feature.column: F.expr(name_sql(feature.column))
            for feature in self.features
        }
        for name, column in columns.items():
            levels = [
                feature.level for feature in self.features if feature.column == name
            ]
            if None not in levels:
                columns[name] = F.when(column.cast("string").isin(levels), column)
        return columns

    def is_complete(self) -> Column:
        """Return a predicate that is true when all numeric features are non-null and finite."""
        numeric = [
            name_sql(feature.column)
            for feature in self.features
            if feature.level is None
        ]
        return F.expr(f"({is_finite_sql(*numeric) or 'true'}) IS TRUE")

    def unpivot(self, df: DataFrame, keys: Sequence[str], value_name: str) -> DataFrame:
        """Unpivot the features to long format: ``keys``, ``feature`` and a value column."""
        return unpivot_features(
            df, keys, {f.name: f.sql for f in self.features}, value_name
        )


def unpivot_features(
    df: DataFrame, keys: Sequence[str], exprs: dict[str, str], value_name: str
) -> DataFrame:
    """Unpivot named SQL expressions to long format: ``keys``, ``feature`` and a value column."""
    stack_args = ", ".join(
        f"{string_literal_sql(name)}, {sql}" for name, sql in exprs.items()
    )
    return df.selectExpr(
        *keys, f"stack({len(exprs)}, {stack_args}) AS (feature, {value_name})"
    )


def nonzero_features(
    df: DataFrame,
    keys: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return ``keys``, ``feature`` and ``feature_value`` for each non-zero encoded feature.

    The encoding matches ``Encoder.learn``. Only the first level of each column is collected, so
    cardinality is unlimited.
    """
    validate_names([*numeric, *categorical], df.columns)
    pairs = [
        f"{string_literal_sql(name)}, double({name_sql(name)})" for name in numeric
    ]
    levels = [f"string({name_sql(name)})" for name in categorical]
    first_levels = (
        df.selectExpr(*(f"min({level})" for level in levels)).first() if levels else ()
    )
    for name, level, first_level in zip(categorical, levels, first_levels):
        indicator = f"double({level} > {string_literal_sql(first_level or '')})"
        pairs.append(f"{string_literal_sql(name + '_')} || {level}, {indicator}")
    stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, feature_value)"
    return df.selectExpr(*keys, stack_expr).filter("feature_value != 0")


def _levels(
    df: DataFrame, columns: Sequence[str], limit: int | None
) -> dict[str, list] | None:
    if not columns:
        return {}
    values = ", ".join(f"string({name_sql(column)})" for column in columns)
    levels_df = df.selectExpr(f"posexplode(array({values}))").dropna().distinct()
    level_rows = sorted(
        levels_df.collect() if limit is None else levels_df.take(limit + 1)
    )
    if limit is not None and len(level_rows) > limit:
        return None
    return {
        column: [
            level for column_index, level in level_rows if column_index == position
        ]
        for position, column in enumerate(columns)
    }
