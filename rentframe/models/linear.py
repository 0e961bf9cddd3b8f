"""Ordinary least squares with classical inference, computed in a single pass over the data.

Spark reduces the design matrix to the small R factor of its QR decomposition (Demmel et al. 2012,
"Communication-optimal parallel and sequential QR and LU factorizations"). Any regression among its
columns can be solved from R, so additional targets, backward elimination and variance inflation
factors need no extra pass. Linearly dependent columns, for which MLlib reports no p-values, get
the minimum-norm solution.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql, name_sql, string_literal_sql
from rentframe.kernels import triangular
from rentframe.kernels.arrays import matrix, vector
from rentframe.models.distributions import t_critical, t_two_sided
from rentframe.models.features import Encoder, Feature
from rentframe.runtime import create_small_dataframe

INTERCEPT = "const"
RENT, LOG_RENT = "rent", "log_rent"
TARGETS = {RENT: "rent", LOG_RENT: "ln(rent)"}

SIGNIFICANCE = 0.05
CONFIDENCE = 0.95
P_VALUE_FLOOR = 1e-12
P_VALUE_TIE = 1e-9

COEFFICIENT_SCHEMA = (
    "term string, coefficient double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double"
)
ELIMINATION_SCHEMA = "term string, dropped_step int, p_value double, coefficient double"
RANKING_SCHEMA = "rank_no int, term string, coefficient double, magnitude double"
TERM_SCHEMA = (
    "target string, position int, coefficient double, "
    "column string, level string, low double, span double"
)

# Per-partition R factors are merged into this many groups to limit what the driver collects.
_MERGE_GROUPS = 64

# Relative tolerances below which a singular value or residual is treated as floating-point noise.
_RANK_TOLERANCE = 1e-11
_RESIDUAL_TOLERANCE = 1e-12
_MAX_INFLATION = 1e9


def zero_negligible_p_value(p_value: float) -> float:
    """Return the p-value for reporting, or 0 if it is below ``P_VALUE_FLOOR``."""
    return 0.0 if p_value < P_VALUE_FLOOR else p_value


@dataclass(frozen=True)
class LinearModel:
    """The encoder and coefficients (intercept first) needed for scoring."""

    target: str
    encoder: Encoder
    coefficients: tuple[float, ...]

    def value(self) -> Column:
        """Build a native Spark expression that predicts the target from the raw lease columns.

        All indicators of a column are combined into one map lookup. A term per indicator would make
        Spark generate a method too large for the JVM to compile.
        """
        intercept, *slopes = self.coefficients
        terms, map_args = [], defaultdict(list)
        for slope, feature in zip(slopes, self.encoder.features):
            column = name_sql(feature.column)
            raw_slope = slope / feature.span
            if feature.level is None:
                terms.append(
                    f"{double_sql(raw_slope)} * ({column} - {double_sql(feature.low)})"
                )
            else:
                intercept -= raw_slope * feature.low
                map_args[column] += string_literal_sql(feature.level), double_sql(
                    raw_slope
                )
        for column, args in map_args.items():
            terms.append(f"coalesce(map({', '.join(args)})[string({column})], 0D)")
        return F.expr(" + ".join([double_sql(intercept), *terms]))

    def rent(self) -> Column:
        """Predict the rent. A log target is exponentiated without bias correction."""
        return F.exp(self.value()) if self.target == LOG_RENT else self.value()

    def predict(self, leases: DataFrame) -> DataFrame:
        """Add the ``predicted`` rent, which is null where a numeric feature is missing."""
        return leases.withColumn(
            "predicted", F.when(self.encoder.is_complete(), self.rent())
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term, including levels and scaling."""
        features = [(None, None, None, None), *map(astuple, self.encoder.features)]
        rows = [
            (self.target, position, coefficient, *feature)
            for position, (coefficient, feature) in enumerate(
                zip(self.coefficients, features)
            )
        ]
        return create_small_dataframe(spark, rows, TERM_SCHEMA)

    @classmethod
    def from_terms(cls, rows: Sequence[Row]) -> LinearModel:
        """Rebuild a model from the rows of its ``term_table``."""
        terms = sorted(rows, key=lambda term: term.position)
        features = tuple(Feature(t.column, t.level, t.low, t.span) for t in terms[1:])
        return cls(
            terms[0].target, Encoder(features), tuple(t.coefficient for t in terms)
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted model and its inference statistics. Undefined statistics are NaN."""

    model: LinearModel
    n_rows: int
    rank: int
    residual_squares: float
    total_squares: float
    condition_number: float
    std_errors: tuple[float, ...]

    @property
    def terms(self) -> list[str]:
        """The term names: the intercept followed by the features."""
        return [INTERCEPT, *self.model.encoder.names]

    @property
    def df_resid(self) -> int:
        """The residual degrees of freedom."""
        return self.n_rows - self.rank

    @cached_property
    def p_values(self) -> dict[str, float]:
        """The two-sided t-test p-value of each term."""
        return {
            term: t_two_sided(coefficient / se, self.df_resid)
            for term, coefficient, se in zip(
                self.terms, self.model.coefficients, self.std_errors
            )
        }

    def coefficient_rows(self, confidence: float = CONFIDENCE) -> list[tuple]:
        """Return one row per term, matching ``COEFFICIENT_SCHEMA``."""
        t_crit = t_critical(confidence, self.df_resid) if self.df_resid else math.nan
        return [
            (term, coef, se, coef / se, zero_negligible_p_value(self.p_values[term]))
            + (coef - t_crit * se, coef + t_crit * se)
            for term, coef, se in zip(
                self.terms, self.model.coefficients, self.std_errors
            )
        ]

    def ranking_rows(
        self, top_n: int = 10, smallest_first: bool = False
    ) -> list[tuple]:
        """Return ``RANKING_SCHEMA`` rows sorted by magnitude (to 9 decimals), then by name."""
        direction = 1 if smallest_first else -1
        ranked = sorted(
            zip(self.terms, self.model.coefficients),
            key=lambda pair: (direction * round(abs(pair[1]), 9), pair[0]),
        )
        return [
            (n, term, coef, abs(coef))
            for n, (term, coef) in enumerate(ranked[:top_n], 1)
        ]


@dataclass(frozen=True)
class Elimination:
    """The final fit from backward elimination, and each dropped term's p-value at removal."""

    final: LinearFit
    dropped: Mapping[str, float]

    def rows(self) -> list[tuple]:
        """Return one row per original term, matching ``ELIMINATION_SCHEMA``."""
        retained = zip(self.final.p_values.items(), self.final.model.coefficients)
        return [
            *(
                (term, None, zero_negligible_p_value(p), coef)
                for (term, p), coef in retained
            ),
            *(
                (term, step, p, None)
                for step, (term, p) in enumerate(self.dropped.items(), 1)
            ),
        ]


@dataclass(frozen=True)
class LeastSquares:
    """A least-squares problem stored as the R factor of ``[intercept, features, targets]``."""

    encoder: Encoder
    targets: tuple[str, ...]
    n_rows: int
    triangle: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, encoder: Encoder, targets: Sequence[str] = tuple(TARGETS)
    ) -> LeastSquares:
        """Reduce all rows to a single R factor."""
        width = 1 + len(encoder.features) + len(targets)
        empty = cls(encoder, tuple(targets), 0, np.zeros((width, width)))
        return cls.per_key(df, "0", encoder, targets).get(0, empty)

    @classmethod
    def per_key(
        cls, df: DataFrame, key_sql: str, encoder: Encoder, targets: Sequence[str]
    ) -> dict[int, LeastSquares]:
        """Compute R per low-cardinality key: reduce by partition, by group, then on the driver."""
        exprs = [
            "1D",
            *(f.sql for f in encoder.features),
            *(TARGETS[name] for name in targets),
        ]
        schema = "key bigint, row array<double>, n_rows bigint"
        merged = (
            df.selectExpr(
                f"bigint({key_sql}) AS key", f"array({', '.join(exprs)}) AS row"
            )
            .withColumn("n_rows", F.expr("1L"))
            .mapInArrow(triangular.compress, schema)
            .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
            .repartition("merge_group")
            .mapInArrow(triangular.compress, schema)
            .toArrow()
        )
        problems, keys = {}, vector(merged["key"])
        for key in np.unique(keys).tolist():
            key_rows = merged.filter(keys == key)
            stacked = np.vstack([np.zeros((len(exprs),) * 2), matrix(key_rows["row"])])
            if not np.isfinite(stacked).all():
                raise ValueError(
                    "features and targets must be finite; a log rent needs a rent > 0"
                )
            n_rows = int(vector(key_rows["n_rows"]).sum())
            problems[key] = cls(
                encoder, tuple(targets), n_rows, np.linalg.qr(stacked, mode="r")
            )
        return problems

    @classmethod
    def pooled(cls, problems: Sequence[LeastSquares]) -> LeastSquares:
        """Merge problems with the same columns into one problem over all their rows."""
        r_factor = np.linalg.qr(
            np.vstack([problem.triangle for problem in problems]), mode="r"
        )
        return replace(
            problems[0], n_rows=sum(p.n_rows for p in problems), triangle=r_factor
        )

    def recoded(self, encoder: Encoder) -> LeastSquares:
        """Select and rescale features to match ``encoder``, without rescanning the data."""
        intercept, *features = self.triangle.T[: 1 + len(self.encoder.features)]
        unscaled = {
            feature.name: column * feature.span + intercept * feature.low
            for feature, column in zip(self.encoder.features, features)
        }
        columns = [intercept]
        for feature in encoder.features:
            shifted = unscaled[feature.name] - intercept * feature.low
            is_noise = _sum_of_squares(
                shifted
            ) <= _RANK_TOLERANCE**2 * _sum_of_squares(unscaled[feature.name])
            columns.append(0 * intercept if is_noise else shifted / feature.span)
        targets = self.triangle.T[1 + len(features) :]
        return replace(
            self, encoder=encoder, triangle=np.column_stack([*columns, *targets])
        )

    def without_constants(self) -> LeastSquares:
        """Drop zero-variance features."""
        non_constant = (
            name
            for name, column in zip(self.encoder.names, self.triangle.T[1:])
            if _sum_of_squares(column[1:])
            > _RANK_TOLERANCE**2 * _sum_of_squares(column)
        )
        return self.recoded(self.encoder.keep(non_constant))

    def fit(self, target: str, features: Sequence[str] | None = None) -> LinearFit:
        """Regress a target on the intercept and the given features (all features by default)."""
        encoder = self.encoder if features is None else self.encoder.keep(features)
        index_by_name = {name: i for i, name in enumerate(self.encoder.names, 1)}
        design = self.triangle[:, [0, *(index_by_name[name] for name in encoder.names)]]
        y = self.triangle[:, 1 + len(index_by_name) + self.targets.index(target)]

        singular = np.linalg.svd(design, compute_uv=False)
        rank = int((singular > singular[0] * _RANK_TOLERANCE).sum())
        pseudoinverse = np.linalg.pinv(design, _RANK_TOLERANCE)
        pseudoinverse[~design.any(axis=0)] = 0
        coefficients = pseudoinverse @ y + 0.0

        noise_floor = _RESIDUAL_TOLERANCE**2 * (y @ y)
        rss, tss = (
            squares if squares > noise_floor else 0.0
            for squares in (
                _sum_of_squares(y - design @ coefficients),
                _sum_of_squares(y[1:]),
            )
        )
        variance = rss / (self.n_rows - rank) if self.n_rows > rank else 0.0
        std_errors = np.sqrt(variance * np.square(pseudoinverse).sum(axis=1))
        return LinearFit(
            LinearModel(target, encoder, tuple(coefficients.tolist())),
            self.n_rows,
            rank,
            residual_squares=rss,
            total_squares=tss,
            condition_number=(
                singular[0] / singular[-1] if rank == len(singular) else math.nan
            ),
            std_errors=tuple(np.where(std_errors > 0, std_errors, np.nan).tolist()),
        )

    def eliminate_backward(
        self, target: str, significance: float = SIGNIFICANCE
    ) -> Elimination:
        """Drop the least significant feature and refit, until all that remain are significant."""
        fit, dropped = self.fit(target), {}
        while candidates := {
            name: fit.p_values[name]
            for name in fit.model.encoder.names
            if fit.p_values[name] > significance
        }:
            to_drop = next(
                name
                for name in candidates
                if candidates[name] >= max(candidates.values()) - P_VALUE_TIE
            )
            dropped[to_drop] = candidates[to_drop]
            fit = self.fit(target, self.encoder.without(dropped).names)
        return Elimination(fit, dropped)

    def variance_inflation(self, centred: bool = False) -> dict[str, float]:
        """Return each feature's variance inflation factor; NaN if perfectly collinear or all zero.

        By default no intercept is added, so a feature far from 0, such as the year, has a high VIF.
        """
        columns = self.triangle[:, 1 : 1 + len(self.encoder.features)]
        noise_floor = _RANK_TOLERANCE * np.linalg.norm(columns, axis=0)
        columns = columns[1:] if centred else columns
        norms = np.linalg.norm(columns, axis=0)
        normalised = columns / np.where(norms > noise_floor, norms, np.inf)
        vifs = {}
        for i, name in enumerate(self.encoder.names):
            y = normalised[:, i]
            design = np.delete(normalised, i, axis=1)
            rss = _sum_of_squares(
                y - design @ np.linalg.lstsq(design, y, _RANK_TOLERANCE)[0]
            )
            is_collinear = rss * _MAX_INFLATION < 1
            vifs[name] = math.nan if is_collinear else max(1 / rss, 1.0)
        return vifs


def _sum_of_squares(values: np.ndarray) -> float:
    return float(values @ values)
