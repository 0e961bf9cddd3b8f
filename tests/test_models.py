"""Tests for features, splits, least squares and forests on small datasets with known results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rentframe.kernels.trees import LEAF
from rentframe.models import diagnostics, distributions, forest_growth, split
from rentframe.models.dataset import Dataset, filter_valid_rows
from rentframe.models.features import Encoder
from rentframe.models.forest import Forest
from rentframe.models.forest_growth import ForestSettings, fit_forest
from rentframe.models.forest_tuning import tune_forest
from rentframe.models.linear import LOG_RENT, RENT, LeastSquares, LinearModel
from rentframe.models.metrics import regression_metrics
from rentframe.operators import ranking
from tests import plain_models
from tests.support import group_rows, to_records, table

LEASE_SCHEMA = "lease_id bigint, rent double, area double, floor double, district string, property_type string"


@pytest.fixture(scope="module")
def leases():
    rng = np.random.default_rng(9)
    rows = []
    for i in range(403):
        area = float(rng.integers(4, 20) * 100)
        district = str(rng.choice(["04", "4", "it's ${odd}\\"]))
        rent = 2 * area + 500 * (district == "4") + float(rng.integers(0, 4) * 100)
        rows.append(
            {
                "lease_id": i * 7 - 50,
                "rent": rent,
                "area": area,
                "floor": float(rng.integers(0, 6)),
            }
            | {"district": district if i else None, "property_type": "Flat"}
        )
    return rows


@pytest.fixture(scope="module")
def dense(leases):
    return plain_models.build_segment(leases, ["area", "floor"])


@pytest.fixture(scope="module")
def data(spark, leases):
    return Dataset.prepare(table(spark, LEASE_SCHEMA, leases), ["area", "floor"])


def test_valid_rows_require_finite_values_and_positive_rent(spark):
    rows = [
        (1, 5.0, 0.0),
        (2, 0.0, 1.0),
        (3, math.nan, 1.0),
        (4, 5.0, -math.inf),
        (5, 5.0, None),
    ]
    assert list(
        group_rows(
            filter_valid_rows(table(spark, LEASE_SCHEMA, rows), ["area"]), "lease_id"
        )
    ) == [1]


def test_encoding_and_scaling(data, dense):
    assert data.encoder.names == [
        "area",
        "floor",
        "district_4",
        "district_it's ${odd}\\",
    ]
    features_df = data.rows.orderBy("draw_key").select(data.scaled().encoder.vector())
    assert [row["features"] for row in to_records(features_df)] == dense.scaled.tolist()


def test_scaling_does_not_clip_and_maps_constant_column_to_zero(spark):
    df = table(
        spark,
        LEASE_SCHEMA,
        [(1, 1.0, 10.0, 3.0), (2, 1.0, 20.0, 3.0), (3, 1.0, 25.0, 3.0)],
    )
    encoder = Encoder.learn(df, ["area", "floor"], []).scaled_to(
        df.filter("lease_id < 3")
    )
    assert df.select(encoder.vector()).collect()[2].features == [1.5, 0]


def test_unknown_features_are_rejected(data):
    with pytest.raises(ValueError, match="aera"):
        Encoder.learn(data.rows, ["aera"], [])
    with pytest.raises(ValueError, match="aera"):
        data.with_features(["aera"])
    with pytest.raises(ValueError, match="aera"):
        data.encoder.without(["aera"])
    assert data.with_features(["district_99", "area"]).encoder.names == ["area"]
    with pytest.raises(ValueError, match="distrikt"):
        data.with_columns(["distrikt"])


def test_split_is_independent_of_data_layout_and_sort_limits(
    spark, leases, dense, monkeypatch
):
    monkeypatch.setattr(split, "PREFIX_STEP", 1)
    monkeypatch.setattr(split, "ROWS_PER_SORT", 2)
    data = Dataset.prepare(
        table(spark, LEASE_SCHEMA, leases[::-1]).repartition(5), ["area"]
    )
    actual = (
        data.rows.orderBy("draw_key").select("split", data.split.fold(10)).collect()
    )
    assert actual == list(
        zip(dense.splits, [None] * dense.n_test + dense.folds(10).tolist())
    )


@pytest.mark.parametrize("size", [0, 1, 2, 6])
def test_split_handles_tiny_tables(spark, leases, size):
    data = Dataset.prepare(table(spark, LEASE_SCHEMA, leases[:size]), ["area"])
    folds = [
        row[0]
        for row in data.rows.orderBy("draw_key").select(data.split.fold(10)).collect()
    ]
    assert folds == [None] * math.ceil(size / 5) + list(
        range(size - math.ceil(size / 5))
    )


def test_regression_metrics(spark):
    df = table(
        spark,
        "key int, rent double, predicted double",
        [(1, 100.0, 110.0), (1, 200.0, 180.0), (2, 5.0, 5.0)],
    )
    varying_group, constant_group = sorted(regression_metrics(df, ["key"]).collect())
    assert varying_group[1:] == pytest.approx((2, 0.9, 15, 250, math.sqrt(250), 0.1))
    assert constant_group.r2 is None


def test_least_squares_matches_mllib(data):
    fit = LeastSquares.of(data.train, data.encoder).fit(RENT)
    train_df = data.train.select(
        array_to_vector(data.encoder.vector()).alias("features"), "rent"
    )
    mllib = LinearRegression(labelCol="rent", solver="normal").fit(train_df)
    assert fit.model.coefficients == pytest.approx(
        [mllib.intercept, *mllib.coefficients]
    )
    assert np.roll(fit.std_errors, -1) == pytest.approx(
        mllib.summary.coefficientStandardErrors
    )
    assert np.roll([*fit.p_values.values()], -1) == pytest.approx(
        mllib.summary.pValues, abs=1e-9
    )


def test_collinear_and_constant_columns_use_minimum_norm_solution(data, dense):
    df = data.train.selectExpr("*", "area AS copy", "7D AS flat")
    encoder = Encoder.learn(df, ["area", "copy", "flat"], []).scaled_to(df)
    ols = LeastSquares.of(df, encoder)
    design = np.c_[dense.design[:, [0, 1, 1]], np.zeros(len(dense.ids))]
    coefs, std_errs, dof = plain_models.least_squares(
        design[dense.train], dense.rent[dense.train]
    )
    fit = ols.fit(RENT)
    assert (fit.model.coefficients, fit.df_resid) == (pytest.approx(coefs), dof)
    assert fit.std_errors == pytest.approx(std_errs, nan_ok=True)
    assert math.isnan(fit.condition_number)
    assert np.isnan([*ols.variance_inflation().values()]).all()
    assert not ols.eliminate_backward(RENT).dropped


def test_inference_statistics_are_nan_for_perfect_fit(data):
    df = data.train.withColumn("rent", F.expr("3 * area + 1"))
    fit = LeastSquares.of(df, data.encoder).fit(RENT)
    assert np.isnan([row[2:] for row in fit.coefficient_rows()]).all()
    [summary] = diagnostics.summary_rows(df, [fit])
    assert summary[3:5] == (1, 1) and np.isnan(summary[5:15]).all()


def test_backward_elimination_can_return_intercept_only_model(data, dense):
    result = LeastSquares.of(
        data.train, data.encoder.keep(["floor"])
    ).eliminate_backward(RENT)
    assert list(result.dropped) == ["floor"]
    predicted = result.final.model.predict(data.test).first().predicted
    assert predicted == pytest.approx(dense.rent[dense.train].mean())


def test_centred_vif_and_ascending_coefficient_ranking(data, dense):
    ols = LeastSquares.of(data.rows, data.encoder)
    expected = np.diag(np.linalg.inv(np.corrcoef(dense.raw.T)))
    assert list(ols.variance_inflation(centred=True).values()) == pytest.approx(
        expected
    )
    descending, ascending = (
        ols.fit(RENT).ranking_rows(smallest_first=flag) for flag in (False, True)
    )
    assert [row[1:] for row in ascending] == [row[1:] for row in descending][::-1]


def test_durbin_watson_with_multiple_merge_levels(data, dense, monkeypatch):
    monkeypatch.setattr(split, "PREFIX_STEP", 1)
    monkeypatch.setattr(split, "ROWS_PER_SORT", 1)
    fit = LeastSquares.of(data.train, data.scaled().encoder).fit(RENT)
    residuals = (dense.rent - dense.design @ fit.model.coefficients)[dense.train]
    assert diagnostics.summary_rows(data.train, [fit])[0][-2] == pytest.approx(
        np.sum(np.diff(residuals) ** 2) / (residuals @ residuals)
    )


def test_linear_model_round_trips_through_parquet(spark, data, tmp_path):
    model = LeastSquares.of(data.train, data.scaled().encoder).fit(LOG_RENT).model
    model.term_table(spark).write.parquet(str(tmp_path / "model"))
    assert (
        LinearModel.from_terms(spark.read.parquet(str(tmp_path / "model")).collect())
        == model
    )
    test_rows = [
        (1, 0.0, 900.0, 1.0, "04"),
        (2, 0.0, 900.0, 1.0, "unseen"),
        (3, 0.0, 900.0, 1.0),
        (4, 0.0, math.nan, 1.0),
    ]
    first, *others = (
        row.predicted
        for row in model.predict(table(spark, LEASE_SCHEMA, test_rows)).collect()
    )
    assert others == [first, first, None]


@pytest.mark.parametrize("df", [1, 2, 7, 300, 10**6])
def test_tail_probabilities_match_commons_math(spark, df):
    commons_math = spark._jvm.org.apache.commons.math3.distribution
    t_dist = commons_math.TDistribution(float(df))
    f_dist = commons_math.FDistribution(float(df), 9.0)
    for value in (0.01, 0.7, 1.7, 2.0, 6.0):
        assert distributions.t_two_sided(value, df) == pytest.approx(
            2 * t_dist.cumulativeProbability(-value)
        )
        assert distributions.f_tail(value, 9, df) == pytest.approx(
            f_dist.cumulativeProbability(1 / value)
        )
    assert distributions.t_critical(0.95, df) == pytest.approx(
        t_dist.inverseCumulativeProbability(0.975)
    )


def test_t_distribution_converges_to_normal():
    assert distributions.t_two_sided(1.5, 10**12) == pytest.approx(
        math.erfc(1.5 / math.sqrt(2))
    )


def test_omnibus_matches_published_cholesterol_example():
    """D'Agostino, Belanger and D'Agostino (1990) report 14.75 for their sample of 62."""
    assert distributions.omnibus(62, 1.0235, 4.5774) == pytest.approx(14.75, abs=0.01)


@pytest.mark.parametrize("n", [30, 500])
def test_omnibus_of_normal_samples_is_chi_squared_with_two_dof(n):
    samples = np.random.default_rng(10).normal(size=(10_000, n))
    z = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    statistics = np.array(
        [
            distributions.omnibus(n, *moments)
            for moments in zip((z**3).mean(1), (z**4).mean(1))
        ]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.07)
    assert np.mean(statistics > 5.991) == pytest.approx(0.05, abs=0.012)


LOSSES = {
    "squared_error": lambda rents: np.sum((rents - rents.mean()) ** 2),
    "poisson": lambda rents: 2 * np.sum(rents * np.log(rents / rents.mean())),
    "absolute_error": lambda rents: np.abs(rents - np.median(rents)).sum(),
}


@pytest.mark.parametrize(
    "criterion, depth, bins",
    [*((name, 4, 64) for name in LOSSES), ("absolute_error", 20, 255)],
)
def test_tree_splits_are_optimal_and_leaf_values_are_exact(
    data, dense, criterion, depth, bins
):
    """Rents are discretised to one distinct value per bin so that every criterion is exact."""
    binned_data = replace(
        data,
        rows=data.rows.withColumn("rent", F.expr("least(ceil(rent / 400), 10) * 1D")),
    )
    settings = ForestSettings(depth, bins, features_per_node=4)
    model = fit_forest(binned_data, criterion, 2, settings)
    loss = LOSSES[criterion]
    ids = dense.ids[dense.train]
    for tree_no, tree in enumerate(model.trees):
        weights = settings.plan(criterion, tree_no).draws(ids)
        rents = np.minimum(np.ceil(dense.rent[dense.train] / 400), 10)
        queue = [
            (1, dense.raw[dense.train].repeat(weights, axis=0), rents.repeat(weights))
        ]
        for node, (node_no, features, rents) in enumerate(queue):
            if tree.feature[node] == LEAF:
                leaf_value = (
                    np.median(rents) if criterion == "absolute_error" else rents.mean()
                )
                assert tree.value[node] == pytest.approx(leaf_value)
                continue
            split_masks = [
                column <= cut for column in features.T for cut in np.unique(column)[:-1]
            ]
            best_loss = min(
                loss(rents[left]) + loss(rents[~left]) for left in split_masks
            )
            left = features[:, tree.feature[node]] <= tree.cut[node]
            assert loss(rents[left]) + loss(rents[~left]) == pytest.approx(
                best_loss, abs=1e-6
            )
            assert tree.gain[node] == pytest.approx(loss(rents) - best_loss, abs=1e-6)
            queue.append((2 * node_no, features[left], rents[left]))
            queue.append((2 * node_no + 1, features[~left], rents[~left]))
        assert len(queue) > 15
        assert tree.numbers().tolist() == [node_no for node_no, _, _ in queue]


def test_forest_is_independent_of_partitioning_and_test_labels(data, monkeypatch):
    settings = ForestSettings(max_depth=3)
    baseline = fit_forest(data, n_trees=3, settings=settings)
    monkeypatch.setattr(forest_growth, "MAX_ROWS_PER_TASK", 60)
    monkeypatch.setattr(forest_growth, "FAN_IN", 2)
    monkeypatch.setattr(forest_growth, "NODES_PER_PASS", 5)
    monkeypatch.setattr(forest_growth, "CELLS_PER_BATCH", 1)
    monkeypatch.setattr(ranking, "VALUES_IN_MEMORY", 3)
    relabelled_data = replace(
        data, rows=data.rows.withColumn("rent", F.expr("if(split = 'test', 1, rent)"))
    )
    partitioned = fit_forest(relabelled_data, n_trees=3, settings=settings)
    for actual_tree, expected_tree in zip(
        partitioned.trees, baseline.trees, strict=True
    ):
        assert np.array_equal(actual_tree[:3], expected_tree[:3], equal_nan=True)
    assert sum(baseline.importances().values()) == pytest.approx(1)

    loaded = Forest.from_nodes(baseline.node_table(data.train).collect())
    assert loaded.predict(data.rows).collect() == baseline.predict(data.rows).collect()


def test_tree_supports_unlimited_depth_and_large_bin_counts(spark):
    """Rent grows exponentially for the largest homes, so each split isolates the highest rent."""
    rent_expr = "if(id < 600, 1 + id div 300, pow(4, id div 4 - 140)) AS rent"
    df = spark.range(0, 780, 1, 1).selectExpr(
        "id AS lease_id", rent_expr, "double(id) AS area"
    )
    data = Dataset.prepare(df, ["area"], [])
    settings = ForestSettings(max_depth=None, max_bins=2000)
    model = fit_forest(data, n_trees=1, settings=settings)
    assert model.depth > 30 and len(model.trees[0].feature) < 1000

    nodes = model.node_table(data.train).collect()
    assert len({node.node_no for node in nodes}) == len(nodes)
    assert nodes[0].train_rows == data.split.train_rows
    scored = Forest.from_nodes(nodes).predict(data.train).toArrow()
    in_bag = scored.filter(
        settings.plan("poisson", 0).draws(scored["lease_id"].to_numpy()) > 0
    )
    assert in_bag["predicted"].to_pylist() == pytest.approx(in_bag["rent"].to_pylist())


def test_single_training_row_is_used_by_every_tree(spark, leases):
    data = Dataset.prepare(table(spark, LEASE_SCHEMA, leases[:2]), ["area"])
    model = fit_forest(data)
    assert [tree.value.tolist() for tree in model.trees] == [[data.mean_rent()]] * 14
    assert not any(model.importances().values())


def test_cross_validation_does_not_beat_baseline_on_random_labels(data):
    noise_data = replace(
        data,
        rows=data.rows.withColumn("rent", F.expr("1D + pmod(hash(lease_id), 1000)")),
    )
    tuned = tune_forest(noise_data, ["squared_error", "friedman_mse"], [2, 4])
    assert all(score.mean_mae > score.baseline_mae for score in tuned.scores)
    assert (tuned.best.criterion, len(tuned.forest)) == (
        "squared_error",
        tuned.best.n_trees,
    )
