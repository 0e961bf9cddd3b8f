"""Tests for target encoding of high-cardinality property columns without target leakage."""

import pytest

from rentframe.models.dataset import Dataset
from rentframe.models.forest_growth import fit_forest
from rentframe.models.level_means import TargetEncoder, with_target_encoding
from rentframe.models.metrics import regression_metrics
from rentframe.queries import estimates


def make_synthetic_dataset(spark, n_leases, n_projects):
    df = spark.range(n_leases).selectExpr(
        "id AS lease_id",
        f"nullif(string(id % {n_projects}), '0') AS project",
        f"1000D + pmod(hash(id % {n_projects}), 4000) AS rent",
    )
    return Dataset.prepare(df, [], ["project"])


def test_forest_learns_high_cardinality_column_from_target_encoding(spark):
    data = make_synthetic_dataset(spark, 250_000, 50_000)
    data = with_target_encoding(data, ["project"], "rent", "usual", prior_rows=0.01)
    assert data.encoder.names == ["usual"]
    metrics = regression_metrics(
        fit_forest(data, "squared_error", 2).predict(data.test)
    ).first()
    assert metrics.mae < 0.1 * data.baseline_error()


def test_single_lease_level_does_not_leak_target(spark):
    data = make_synthetic_dataset(spark, 100, 100)
    encoder = TargetEncoder.learn(data, ["project"], "rent")
    actual = encoder.add_to(data.rows, "usual", data.split.fold(5)).collect()
    assert {round(row.usual, 6) for row in actual} == {
        round(prior, 6) for prior in encoder.priors
    }
    assert encoder.priors[-1] == pytest.approx(data.mean_rent())
    for row in encoder.add_to(data.train, "usual").collect():
        assert row.usual == pytest.approx((row.rent + 5 * encoder.priors[-1]) / 6)
    with pytest.raises(ValueError, match="positive"):
        TargetEncoder.learn(data, ["project"], "rent", prior_rows=0)


def test_price_level_study_evaluates_all_models_on_same_test_set(run):
    rows = run(estimates.price_level_study)
    assert (
        len({(row["segment"], row["model"], row["has_price_level"]) for row in rows})
        == 8
    )
    assert len({(row["segment"], row["test_rows"]) for row in rows}) == 2
    assert len({row["mae"] for row in rows}) == 8
    assert all(0 < row["mae"] <= row["rmse"] for row in rows)
