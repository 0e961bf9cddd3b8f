"""Test tuned model studies against each other, their saved outputs and a brute-force reference."""

import numpy as np
import pytest

from rentframe.models.knn import KnnModel
from rentframe.models.shapley import mean_importances
from rentframe.plans import knn_study
from rentframe.plans.segments import standard_dataset
from rentframe.queries import comparisons, forests, neighbours
from rentframe.sources.tables import read_input
from tests import plain_models as plain
from tests.support import assert_ranked, assert_same_rows, group_rows, select_columns

STUDIES = {"knn": neighbours.knn_rent_study, "forest": forests.forest_rent_study}
PLOT_COLUMNS = ("rent", "predicted", "residual", "axis_min", "axis_max")


def reference_knn_metrics(segment, counts):
    scores, best_params = plain.knn_grid_search(segment, counts)
    predicted = plain.knn_predict(segment, segment.scaled[segment.test], *best_params)
    mae = plain.metrics(segment.rent[segment.test], predicted)["mae"]
    return {
        "k": best_params[0],
        "weighting": best_params[1],
        "cv_mae": scores[best_params],
        "mae": mae,
    }


@pytest.mark.parametrize("model", STUDIES)
def test_residuals_match_study_metrics_and_written_predictions(
    run, written, segments, model
):
    residuals = group_rows(run(comparisons.tuned_model_residuals), "model")[model]
    predictions = written(STUDIES[model], "study/predictions")
    assert_same_rows([row | {"model": model} for row in predictions], residuals)
    by_model = group_rows(residuals, "segment", "feature_set")
    for key, [scores] in group_rows(
        run(STUDIES[model]), "segment", "feature_set"
    ).items():
        rent, predicted, residual, axis_min, axis_max = np.array(
            [[row[name] for name in PLOT_COLUMNS] for row in by_model[key]]
        ).T
        assert len(rent) == segments[key[0]].n_test
        assert residual == pytest.approx(rent - predicted, abs=1e-4)
        assert np.abs(residual).mean() == pytest.approx(scores["mae"])
        assert (set(axis_min), set(axis_max)) == (
            {min(*rent, *predicted)},
            {max(*rent, *predicted)},
        )


def test_written_knn_importances_match_tuned_model(spark, data_dir, written, tuned):
    dataset = standard_dataset(
        "landed", read_input(spark, data_dir, "landed_data")
    ).scaled()
    model = KnnModel.fit(dataset, *tuned["landed", "all"][2])
    expected = mean_importances(knn_study.explain_knn(model, dataset))
    ranking = written(neighbours.knn_rent_study, "study/importances")
    assert_ranked(ranking)
    actual = {
        row["feature"]: row["importance"]
        for row in group_rows(ranking, "segment")["landed"]
    }
    assert actual == pytest.approx(
        {name: value for name, value in expected.items() if value}
    )


def test_written_forest_importances_match_top_features_query(run, written):
    importances = written(forests.forest_rent_study, "study/importances")
    ranking = group_rows(importances, "segment")["nonlanded"]
    expected = group_rows(run(forests.forest_top_features), "segment")["nonlanded"]
    assert_same_rows([row for row in ranking if row["rank_no"] <= 10], expected)


def test_ablation(run, segments):
    actual = group_rows(
        run(comparisons.feature_ablation_study), "segment", "model", "left_out"
    )
    assert len(actual) == 14
    for (name, model, ablated), [row] in actual.items():
        s = segments[name].only(
            [n for n in segments[name].names if not n.startswith(ablated)]
        )
        baseline = np.abs(s.rent[s.test] - s.rent[s.train].mean()).mean()
        expected = {
            "n_features": len(s.names),
            "test_rows": s.n_test,
            "baseline_mae": baseline,
        }
        expected["mae_ratio"] = row["mae"] / actual[name, model, "none"][0]["mae"]
        if model == "knn":
            expected |= reference_knn_metrics(s, range(2, 15)) | {"n_trees": None}
        else:
            expected |= {"k": None, "weighting": None}
            assert row["n_trees"] in (8, 10, 12, 14)
            assert row["mae"] < 0.8 * baseline or len(s.ids[s.train]) < 1000
        assert_same_rows(select_columns([row], *expected), [expected])
