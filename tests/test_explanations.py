"""Test Shapley values over full background tables against brute-force coalition enumeration."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentframe.kernels.trees import cumulative_mean_predictions
from rentframe.models import explanation, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.explanation import explain
from rentframe.models.features import Encoder, Feature
from rentframe.models.forest_growth import ForestSettings, fit_forest
from rentframe.models.kernel_shap import KernelSettings
from rentframe.models.knn import KnnModel
from rentframe.models.linear import LOG_RENT, RENT, LinearModel
from tests.plain_models import product_shapley
from tests.support import assert_same_rows


def make_leases_df(spark, values: np.ndarray, **extra_columns):
    columns = {f"x{n}": column for n, column in enumerate(values.T.copy())}
    arrow_table = pa.table(
        {"lease_id": np.arange(len(values)), **columns, **extra_columns}
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_encoder(num_features: int) -> Encoder:
    return Encoder(tuple(Feature(f"x{n}") for n in range(num_features)))


def make_black_box_model(num_features: int, sql: str):
    def predict_vectors(df):
        return df.withColumn("predicted", F.expr(sql.replace("x[", "features[")))

    return SimpleNamespace(
        encoder=make_encoder(num_features), predict_vectors=predict_vectors
    )


def as_matrix(shapley_df) -> np.ndarray:
    """Check additivity and return the Shapley values as a lease-by-feature matrix."""
    rows = sorted(
        shapley_df.collect(), key=lambda row: (row.lease_id, int(row.feature[1:]))
    )
    num_leases = len({row.lease_id for row in rows})
    values = np.array([(row.phi, row.predicted - row.base_value) for row in rows])
    phi, prediction_delta = values.T.reshape(2, num_leases, -1)
    assert phi.sum(axis=1) == pytest.approx(prediction_delta[:, 0], abs=1e-6)
    return phi


def shapley_from_coalitions(payoffs: np.ndarray) -> list[float]:
    """Compute exact Shapley values from all coalition payoffs, indexed by membership bitmask."""
    num_features = len(payoffs).bit_length() - 1
    return [
        sum(
            (payoffs[mask | 1 << n] - payoffs[mask])
            / math.comb(num_features - 1, mask.bit_count())
            for mask in range(len(payoffs))
            if not mask >> n & 1
        )
        / num_features
        for n in range(num_features)
    ]


def brute_force_shapley(
    predict, instances: np.ndarray, background: np.ndarray
) -> np.ndarray:
    num_features = instances.shape[1]
    coalitions = np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    payoffs = [
        [predict(np.where(c, x, background)).mean() for c in coalitions]
        for x in instances
    ]
    return np.array(
        [shapley_from_coalitions(instance_payoffs) for instance_payoffs in payoffs]
    )


def max_relative_error(actual: np.ndarray, exact: np.ndarray) -> float:
    return (np.abs(actual - exact).max(axis=1) / np.abs(exact).max(axis=1)).max()


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 10, 11])
def test_weight_table_is_exact_when_all_coalitions_are_enumerated(width):
    payoffs = np.random.default_rng(width).normal(size=2**width)
    masks, weights = KernelSettings().weight_table(width)
    selected_payoffs = payoffs[masks @ 2 ** np.arange(width)]
    assert (selected_payoffs - payoffs[0]) @ weights == pytest.approx(
        shapley_from_coalitions(payoffs)
    )


def test_sampled_weight_table_is_exact_for_pairwise_interactions():
    interactions = np.random.default_rng(1).normal(size=(60, 60))
    masks, weights = KernelSettings(coalitions=300).weight_table(60)
    assert len(masks) <= 1 + 2 * 60 + 300 + 10
    payoffs = np.einsum("ci,ij,cj->c", masks * 1.0, interactions, masks * 1.0)
    assert payoffs @ weights == pytest.approx(
        (interactions + interactions.T).sum(axis=0) / 2
    )


def test_black_box_shapley_values_match_brute_force_on_large_background(spark):
    def predict(x):
        return 9 * x[:, 0] * x[:, 1] + np.maximum(x[:, 2], 2 * x[:, 3]) * x[:, 0]

    rng = np.random.default_rng(2)
    background = rng.integers(0, 9, (5000, 4)) / 8
    instances = rng.random((3, 4))
    model = make_black_box_model(4, "9 * x[0] * x[1] + greatest(x[2], 2 * x[3]) * x[0]")
    input_dfs = make_leases_df(spark, instances), make_leases_df(spark, background)
    exact = brute_force_shapley(predict, instances, background)
    full_background_settings = KernelSettings(rows_per_coalition=None)
    assert as_matrix(
        explain(model, *input_dfs, full_background_settings)
    ) == pytest.approx(exact)
    shapley_df = shapley.shapley_values(
        model.predict_vectors, model.encoder, *input_dfs
    )
    assert as_matrix(shapley_df) == pytest.approx(exact)
    with pytest.raises(ValueError, match="background"):
        explain(model, input_dfs[0], input_dfs[1].limit(0))


def test_shapley_values_are_accurate_with_forty_distinct_features(spark):
    rng = np.random.default_rng(3)
    background = rng.random((5000, 40))
    instances = rng.random((3, 40))
    slopes = rng.normal(size=40) / np.arange(2, 42) * 2
    exact = np.array(
        [product_shapley(row * slopes, background * slopes) for row in instances]
    )
    input_dfs = make_leases_df(spark, instances), make_leases_df(spark, background)

    log_linear_model = LinearModel(LOG_RENT, make_encoder(40), (0.0, *slopes))
    assert (
        max_relative_error(as_matrix(explain(log_linear_model, *input_dfs)), exact)
        < 0.005
    )
    black_box_model = make_black_box_model(
        40, f"exp({' + '.join(f'x[{n}] * {s}D' for n, s in enumerate(slopes))})"
    )
    assert (
        max_relative_error(as_matrix(explain(black_box_model, *input_dfs)), exact)
        < 0.05
    )
    additive_model = LinearModel(RENT, make_encoder(40), (5.0, *slopes))
    expected = (instances - background.mean(axis=0)) * slopes
    assert as_matrix(explain(additive_model, *input_dfs)) == pytest.approx(expected)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(0, [9, 9, 5, 3, 2, 2], (1500, 6)).astype(float)
    rent = (
        50
        + values[:, 0] * values[:, 1] * values[:, 4]
        + 9 * values[:, 2]
        + rng.random(1500)
    )
    return values, Dataset.prepare(
        make_leases_df(spark, values, rent=rent), make_encoder(6).names, []
    )


@pytest.mark.parametrize("depth, counts_per_broadcast", [(0, 9), (7, 3000)])
def test_forest_shapley_values_are_exact(
    spark, fitted, monkeypatch, depth, counts_per_broadcast
):
    monkeypatch.setattr(explanation, "COUNTS_PER_BROADCAST", counts_per_broadcast)
    values, dataset = fitted
    model = fit_forest(dataset, n_trees=3, settings=ForestSettings(max_depth=depth))
    values_with_nan = np.vstack([values[:8], np.full(6, np.nan)])
    shapley_df = explain(
        model, make_leases_df(spark, values_with_nan), make_leases_df(spark, values)
    )
    exact = brute_force_shapley(
        lambda x: cumulative_mean_predictions(x, model.trees)[-1], values[:8], values
    )
    assert as_matrix(shapley_df) == pytest.approx(exact, abs=1e-9)


def test_knn_explanation_matches_model_agnostic_shapley_values(fitted):
    dataset = fitted[1]
    model = KnnModel.fit(dataset.scaled())
    input_dfs = dataset.explained_sample(4), dataset.background_sample(20)
    exact_df = shapley.shapley_values(model.predict_vectors, model.encoder, *input_dfs)
    assert_same_rows(explain(model, *input_dfs), exact_df, abs_tol=1e-8)
