"""Brute-force reference implementations of the Spark rent models, using dense NumPy matrices."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace

import numpy as np

from tests.support import read_sample_table

NUMERIC_FEATURES = ["area_sqft_formatted", "lease_year", "lease_month", "num_bus_stops"]


@dataclass
class Segment:
    """A segment's leases in shuffled order; the first ``n_test`` form the test set."""

    leases: list[dict]
    terms: list[tuple]

    def __post_init__(self):
        self.ids = np.array([lease["lease_id"] for lease in self.leases])
        self.rent = np.array([lease["rent"] for lease in self.leases])
        self.n_test = math.ceil(len(self.leases) / 5)
        self.test, self.train = slice(self.n_test), slice(self.n_test, None)
        self.splits = ["test"] * self.n_test + ["train"] * (
            len(self.leases) - self.n_test
        )
        self.names = ["_".join(term) for term in self.terms]
        self.raw = self.encode(self.leases)
        self.scaled = self.scale(self.raw)
        self.design = np.column_stack([np.ones(len(self.leases)), self.scaled])

    def encode(self, leases):
        matrix = [
            [row[t[0]] == t[1] if t[1:] else row[t[0]] for t in self.terms]
            for row in leases
        ]
        return np.array(matrix, float)

    def scale(self, features):
        data_min = self.raw[self.train].min(axis=0)
        data_range = np.ptp(self.raw[self.train], axis=0)
        return (features - data_min) / np.where(data_range == 0, 1, data_range)

    def only(self, names):
        return replace(
            self, terms=[term for term in self.terms if "_".join(term) in names]
        )

    def target(self, name):
        return self.rent if name == "rent" else np.log(self.rent)

    def folds(self, n_folds):
        ids_by_fold = np.array_split(self.ids[self.train], n_folds)
        return np.concatenate(
            [np.full(len(ids), fold) for fold, ids in enumerate(ids_by_fold)]
        )


def build_segment(leases, numeric_cols):
    shuffled = sorted(
        leases, key=lambda row: hashlib.md5(b"42:%d" % row["lease_id"]).hexdigest()
    )
    indicators = [
        (column, level)
        for column in ("district", "property_type")
        for level in sorted({row[column] for row in leases} - {None})[1:]
    ]
    return Segment(shuffled, [(column,) for column in numeric_cols] + indicators)


def load_segments(data_dir):
    segments = {}
    for name, numeric_cols in (
        ("landed", NUMERIC_FEATURES),
        ("nonlanded", [*NUMERIC_FEATURES, "median_psf"]),
    ):
        valid_rows = [
            row
            for row in read_sample_table(data_dir, f"{name}_data")
            if all(
                row[c] is not None and math.isfinite(row[c])
                for c in ["rent", *numeric_cols]
            )
            and row["rent"] > 0
        ]
        segments[name] = build_segment(valid_rows, numeric_cols)
    return segments


def metrics(actual, predicted):
    error = actual - predicted
    mse = float(np.mean(error**2))
    return {
        "r2": 1 - mse / float(actual.var()),
        "mae": float(np.abs(error).mean()),
        "mse": mse,
        "rmse": math.sqrt(mse),
        "mape": float(np.mean(np.abs(error) / np.maximum(np.abs(actual), 1e-300))),
    }


def least_squares(design, y):
    """Return minimum-norm coefficients, their standard errors and residual degrees of freedom."""
    pseudoinverse = np.linalg.pinv(design, 1e-12) * design.any(axis=0)[:, None]
    coefficients = pseudoinverse @ y
    df_resid = len(y) - int(np.linalg.matrix_rank(design))
    variance = np.sum((y - design @ coefficients) ** 2) / df_resid
    std_errors = np.sqrt(variance * np.sum(pseudoinverse**2, axis=1))
    return coefficients, np.where(design.any(axis=0), std_errors, np.nan), df_resid


def nearest(points, ids, queries, k, exclude_fn=None):
    """Return the indices and distances of each query's k nearest neighbours by brute force."""
    indices, distances = [], []
    for query_idx, query in enumerate(queries):
        sq_distances = np.sum((points - query) ** 2, axis=1)
        order = np.lexsort((ids, sq_distances.round(10)))
        order = (
            order[:k]
            if exclude_fn is None
            else order[~exclude_fn(query_idx)[order]][:k]
        )
        indices.append(order)
        distances.append(np.sqrt(sq_distances[order]))
    return np.array(indices), np.array(distances)


def neighbour_mean(rents, distances, weighting):
    if weighting == "uniform":
        return rents.mean(axis=1)
    exact_match = distances == 0
    weights = np.where(
        exact_match.any(axis=1, keepdims=True),
        exact_match,
        1 / np.where(exact_match, 1, distances),
    )
    return np.average(rents, axis=1, weights=weights)


def knn_predict(segment, queries, k, weighting):
    indices, distances = nearest(
        segment.scaled[segment.train], segment.ids[segment.train], queries, k
    )
    return neighbour_mean(segment.rent[segment.train][indices], distances, weighting)


def knn_grid_search(segment, counts):
    """Return the 10-fold cross-validation MAE for each (k, weighting) pair, and the best pair."""
    points = segment.scaled[segment.train]
    rents = segment.rent[segment.train]
    folds = segment.folds(10)
    indices, distances = nearest(
        points,
        segment.ids[segment.train],
        points,
        max(counts),
        lambda idx: folds == folds[idx],
    )
    scores = {}
    for k in counts:
        for weighting in ("uniform", "distance"):
            error = np.abs(
                rents
                - neighbour_mean(rents[indices[:, :k]], distances[:, :k], weighting)
            )
            scores[k, weighting] = float(
                np.mean([error[folds == f].mean() for f in range(10)])
            )
    return scores, next(
        key for key in scores if scores[key] <= min(scores.values()) * (1 + 1e-9)
    )


def fitted(segment, target, distributions, columns=None):
    """Fit OLS and return coefficients with inference statistics, and predictions for all leases."""
    columns = list(range(segment.design.shape[1])) if columns is None else columns
    design = segment.design[:, columns]
    coefs, std_errors, df_resid = least_squares(
        design[segment.train], segment.target(target)[segment.train]
    )
    t_dist = distributions.TDistribution(float(df_resid), 1e-12)
    t_critical = t_dist.inverseCumulativeProbability(0.975)
    rows = []
    for column, coef, se in zip(columns, coefs.tolist(), std_errors.tolist()):
        stats = dict.fromkeys(["std_error", "t_value", "p_value", "ci_low", "ci_high"])
        if se > 0:
            p = 2 * t_dist.cumulativeProbability(-abs(coef / se))
            stat_values = [
                se,
                coef / se,
                p * (p >= 1e-12),
                coef - t_critical * se,
                coef + t_critical * se,
            ]
            stats = dict(zip(stats, stat_values))
        rows.append(
            {"term": ["const", *segment.names][column], "coefficient": coef} | stats
        )
    return rows, design @ coefs


def build_lease_rows(name, segment, row_slice=slice(None), **columns):
    """Build one result row per lease, including its value for each of the given columns."""
    return [
        {"segment": name, "lease_id": lease["lease_id"], "rent": lease["rent"]}
        | {column: np.asarray(values)[idx].item() for column, values in columns.items()}
        for idx, lease in enumerate(segment.leases[row_slice])
    ]


def product_shapley(instance, background):
    """Compute exact Shapley values of exp(sum of terms) relative to the background rows' terms.

    A feature's Shapley value is its expected marginal contribution when each other feature is
    included with probability p, averaged over p in [0, 1]. The contribution is a polynomial in p,
    so Gauss-Legendre quadrature integrates it exactly.
    """
    instance = np.exp(instance)
    background = np.exp(background)
    nodes, weights = np.polynomial.legendre.leggauss(len(instance) // 2 + 1)
    phi = 0
    for p, weight in zip((nodes + 1) / 2, weights / 2):
        factors = p * instance + (1 - p) * background
        phi += weight * (
            (instance - background) * factors.prod(axis=1, keepdims=True) / factors
        ).mean(axis=0)
    return phi
