"""Test Shapley values for all held-out leases, using all training leases as background data."""

import numpy as np
import pytest

from rentframe.queries import comparisons, forests
from tests import plain_models as plain
from tests.support import group_rows


@pytest.fixture(scope="module")
def explained(run, segments):
    """Return Shapley value (phi), prediction and base value matrices keyed by (segment, model)."""
    matrices = {}
    for key, rows in group_rows(
        run(comparisons.explain_rent_models), "segment", "model"
    ).items():
        s, cells = segments[key[0]], group_rows(rows, "lease_id", "feature")
        assert len(rows) == len(cells) == s.n_test * len(s.names)
        matrices[key] = [
            np.array(
                [[cells[i, name][0][column] for name in s.names] for i in s.ids[s.test]]
            )
            for column in ("phi", "predicted", "base_value")
        ]
    assert len(matrices) == 2 * len(segments)
    return matrices


def test_shapley_values_and_base_value_sum_to_prediction(explained):
    for phi, predicted, base_values in explained.values():
        assert phi.sum(axis=1) + base_values[:, 0] == pytest.approx(
            predicted[:, 0], rel=1e-9
        )


def test_log_linear_shapley_values_are_within_one_percent_of_exact(explained, segments):
    for name, s in segments.items():
        phi, predicted, base_values = explained[name, "log_linear"]
        coefficients = plain.least_squares(s.design[s.train], np.log(s.rent[s.train]))[
            0
        ]
        rents = np.exp(s.design @ coefficients)
        terms = s.scaled * coefficients[1:]
        assert predicted[:, 0] == pytest.approx(rents[s.test])
        assert base_values == pytest.approx(rents[s.train].mean())
        for actual, lease_terms in list(zip(phi, terms))[:: s.n_test // 60 + 1]:
            exact = np.exp(coefficients[0]) * plain.product_shapley(
                lease_terms, terms[s.train]
            )
            assert np.abs(actual - exact).max() <= 0.01 * np.abs(exact).max()


def test_forest_explanations_match_absolute_error_forest(run, explained, segments):
    estimates = group_rows(run(forests.forest_absolute_error), "segment", "lease_id")
    for name, s in segments.items():
        phi, predicted, base_values = explained[name, "forest"]
        rents = np.array(
            [estimates[name, lease_id][0]["predicted"] for lease_id in s.ids]
        )
        assert predicted[:, 0] == pytest.approx(rents[s.test])
        assert base_values == pytest.approx(rents[s.train].mean())
        assert (
            s.names.index("area_sqft_formatted")
            in np.abs(phi).mean(axis=0).argsort()[-2:]
        )
