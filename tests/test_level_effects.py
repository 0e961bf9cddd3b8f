"""Tests that fixed-effects fits of high-cardinality categories match one-hot encoded fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.models.dataset import Dataset
from rentframe.models.features import Encoder, Feature
from rentframe.models.level_effects import fit_level_effects
from rentframe.models.linear import LOG_RENT, RENT, LeastSquares
from rentframe.plans.premiums import rent_premiums
from tests.support import get_physical_plan, table

LEASE_SCHEMA = "lease_id bigint, rent double, area double, year double, project string, agent string"
SLOPE_ENCODER = Encoder((Feature("area"), Feature("year")))


@pytest.fixture(scope="module")
def leases(spark):
    rng = np.random.default_rng(3)
    project = rng.integers(0, 25, 400)
    year = rng.integers(2020, 2025, 400).astype(float)
    agent = (project + rng.integers(0, 3, 400)) % 4
    area = rng.uniform(4, 20, 400) * 100 + project
    rent = np.exp(
        7 + area / 2000 + (year - 2020) / 20 + np.sin(project) / 4 + agent / 9
    )
    rent *= rng.uniform(0.9, 1.1, 400)
    rows = zip(range(400), rent, area, year, map(str, project), map(str, agent))
    return table(spark, LEASE_SCHEMA, rows).coalesce(2)


@pytest.mark.parametrize("columns", [["project"], ["project", "agent"]])
def test_fit_matches_one_hot_least_squares(leases, columns):
    encoder = Encoder.learn(leases, SLOPE_ENCODER.names, columns)
    dense = LeastSquares.of(leases, encoder).fit(LOG_RENT)
    sparse = fit_level_effects(leases, SLOPE_ENCODER, [[name] for name in columns])
    assert sparse.model.typical.coefficients[1:] == pytest.approx(
        dense.model.coefficients[1:3]
    )
    assert sparse.std_errors == pytest.approx(dense.std_errors[1:3])
    actual, expected = (
        dict(fit.model.predict(leases).select("lease_id", "predicted").collect())
        for fit in (sparse, dense)
    )
    assert actual == pytest.approx(expected)
    sums_df = sparse.model.effects.groupBy("level.category").agg(
        F.expr("sum(n_rows * effect)")
    )
    assert dict(sums_df.collect()) == pytest.approx(
        dict.fromkeys(range(len(columns)), 0), abs=1e-8
    )


@pytest.mark.parametrize(
    "area, expected",
    [("length(project) * 333.3", [0, 10]), ("2 * year + 0.1 * int(project)", [4, 2])],
    ids=["constant within levels", "collinear within levels"],
)
def test_unidentified_slopes_use_minimum_norm_solution(leases, area, expected):
    df = leases.withColumns(
        {"area": F.expr(area), "rent": F.expr("10 * year + int(project)")}
    )
    fit = fit_level_effects(df, SLOPE_ENCODER, [["project"]], RENT)
    assert fit.model.typical.coefficients[1:] == pytest.approx(expected)


def test_null_is_distinct_level_and_unseen_level_has_zero_effect(spark):
    levels = [(None, "a"), ("a", None), (None, None), ("", None), ("null", None)]
    rows = [
        (n, 100.0 * (n + 1), 500.0 + n, 2020.0, *level)
        for n, level in enumerate(levels)
    ]
    fit = fit_level_effects(
        table(spark, LEASE_SCHEMA, rows), SLOPE_ENCODER, [["project", "agent"]], RENT
    )
    assert (fit.n_levels, fit.model.typical.coefficients) == (5, (300, 0, 0))
    assert np.isnan(fit.std_errors).all()
    test_rows = [
        *rows,
        (5, 0.0, 900.0, 2024.0, "unseen", "a"),
        (6, 0.0, None, 2024.0, "a", None),
    ]
    scored_df = fit.model.predict(table(spark, LEASE_SCHEMA, test_rows))
    predicted = [row.predicted for row in sorted(scored_df.collect())]
    assert predicted == [100, 200, 300, 400, 500, 300, None]
    with pytest.raises(ValueError, match="projekt"):
        fit_level_effects(
            table(spark, LEASE_SCHEMA, rows), SLOPE_ENCODER, [["projekt"]]
        )


def test_high_cardinality_levels_are_not_collected_or_inlined_in_plan(
    spark, monkeypatch
):
    collected_counts = []
    for action in ("collect", "toArrow"):

        def spy_action(input_df, original_action=getattr(type(spark.range(1)), action)):
            collected_counts.append(len(result := original_action(input_df)))
            return result

        monkeypatch.setattr(type(spark.range(1)), action, spy_action)

    df = spark.range(450_000).selectExpr(
        "id AS lease_id",
        "string(if(id % 3 = 0, 0, id div 9)) AS project",
        "400D + pmod(hash(id), 1000) AS area",
        "exp(7 + area / 2000 + sin(int(project))) AS rent",
    )
    data = Dataset.prepare(df, ["area"], ["project"])
    fit = fit_level_effects(data.train, Encoder((Feature("area"),)), [["project"]])
    scored_df = fit.model.predict(data.test)
    assert fit.n_levels > 49_990 and fit.model.typical.coefficients[1] == pytest.approx(
        1 / 2000
    )
    assert scored_df.filter("abs(predicted / rent - 1) > 1e-9").count() <= 6 * (
        50_000 - fit.n_levels
    )
    assert max(collected_counts) <= 16**3 and len(get_physical_plan(scored_df)) < 5000


def test_premiums_for_arbitrary_columns_adjust_for_controls(spark):
    """District is a confounder: district 2 has 50% higher rents and most street B leases."""
    spark.range(0, 300, 1, 1).selectExpr(
        *("id AS lease_id", "0L AS num_bus_stops", "1D AS median_psf"),
        *(
            "900D + id % 7 AS area_sqft_formatted",
            "2023 AS lease_year",
            "1 AS lease_month",
        ),
        "if(id % 2 = 0, 'A', 'B') AS street",
        "if(id % 2 = 0 OR id % 5 = 0, 1, 2) AS district",
        "2000D * if(street = 'B', 1.1, 1) * if(district = 2, 1.5, 1) AS rent",
    ).createTempView("streets")
    premiums_df = rent_premiums(
        spark, "streets", "streets", ["street"], controls=["district"]
    )
    spark.catalog.dropTempView("streets")
    a, b = sorted(premiums_df.filter("segment = 'landed'").collect())
    assert b.premium / a.premium == pytest.approx(1.1)
    assert (a.train_rows + a.test_rows, a.test_mae, a.year_slope) == (150, 0, 0)
