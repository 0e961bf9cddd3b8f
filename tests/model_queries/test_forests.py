"""Test that forests outperform the baseline on held-out leases and agree across queries."""

import math

import numpy as np
import pytest

from rentframe.models import presets
from rentframe.queries import comparisons, estimates, features, forests
from tests import plain_models as plain
from tests.support import assert_ranked, assert_same_rows, group_rows, select_columns


def align_to_segment(rows, name, segment, row_slice=slice(None)):
    by_id = {
        row["lease_id"]: row["predicted"] for row in rows if row["segment"] == name
    }
    assert len(by_id) == len(segment.ids[row_slice])
    return np.array([by_id[lease_id] for lease_id in segment.ids[row_slice]])


def baseline_error(segment):
    return np.abs(
        segment.rent[segment.test] - segment.rent[segment.train].mean()
    ).mean()


def max_error_ratio(segment):
    """Return the model-to-baseline MAE limit: 0.7 with 1,000+ training rows, else unbounded."""
    return 0.7 if len(segment.ids[segment.train]) >= 1000 else math.inf


@pytest.mark.parametrize(
    "query",
    [
        forests.forest_squared_error,
        forests.forest_absolute_error,
        forests.forest_poisson,
    ],
)
def test_forests_outperform_mean_baseline_on_held_out_leases(run, segments, query):
    for name, s in segments.items():
        predicted = align_to_segment(run(query), name, s)
        assert (
            s.rent[s.train].min() <= predicted.min()
            and predicted.max() <= s.rent[s.train].max()
        )
        assert len(np.unique(np.c_[s.raw, predicted], axis=0)) == len(
            np.unique(s.raw, axis=0)
        )
        assert np.abs(s.rent - predicted)[s.test].mean() <= max_error_ratio(
            s
        ) * baseline_error(s)


def test_node_table_reproduces_forest_predictions(run, segments):
    trees = group_rows(run(forests.forest_node_table), "segment", "tree_no")
    assert set(trees) == {(name, tree_no) for name in segments for tree_no in range(14)}
    for name, s in segments.items():
        prediction_sum = np.zeros(len(s.ids))
        for tree_no in range(14):
            node_masks = {1: np.ones(len(s.ids), bool)}
            for node in sorted(trees[name, tree_no], key=lambda row: row["node_no"]):
                mask = node_masks.pop(node["node_no"])
                assert (
                    node["train_rows"] == mask[s.train].sum() > 0
                    and node["node_no"] < 1024
                )
                if node["feature"] is None:
                    rents = s.rent[s.train][mask[s.train]]
                    assert np.isin(
                        (2 * node["leaf_rent"] - rents).round(6), rents.round(6)
                    ).any()
                    prediction_sum[mask] += node["leaf_rent"]
                else:
                    left = s.raw[:, s.names.index(node["feature"])] <= node["threshold"]
                    node_masks |= {
                        2 * node["node_no"]: mask & left,
                        2 * node["node_no"] + 1: mask & ~left,
                    }
            assert not node_masks
        assert prediction_sum / 14 == pytest.approx(
            align_to_segment(run(forests.forest_absolute_error), name, s)
        )


def test_saved_forests_score_new_leases(run, segments):
    nodes = {
        (n["segment"], n["tree_no"], n["node_no"]): n
        for n in run(forests.forest_node_table)
    }

    def predict_tree(name, tree_no, feature_values):
        node = nodes[name, tree_no, 1]
        while node["feature"]:
            goes_right = feature_values[node["feature"]] > node["threshold"]
            node = nodes[name, tree_no, 2 * node["node_no"] + goes_right]
        return node["leaf_rent"]

    expected = []
    for name, rows in group_rows(run(features.build_model_tables), "segment").items():
        encoded = segments[name].encode(rows).tolist()
        for row, values in zip(
            select_columns(rows, "segment", "lease_id", "rent"), encoded
        ):
            feature_values = dict(zip(segments[name].names, values))
            tree_predictions = [
                predict_tree(name, tree_no, feature_values) for tree_no in range(14)
            ]
            expected.append(row | {"predicted": sum(tree_predictions) / 14})
    assert_same_rows(run(estimates.score_leases_with_saved_forest), expected)


def test_top_forest_features_include_area(run, segments):
    assert_ranked(run(forests.forest_top_features))
    for name, rows in group_rows(run(forests.forest_top_features), "segment").items():
        assert len(rows) <= presets.TOP_FOREST_FEATURES[name]
        assert 0 < sum(row["importance"] for row in rows) <= 1 + 1e-12
        assert "area_sqft_formatted" in [
            row["feature"] for row in rows if row["rank_no"] <= 3
        ]


def test_forest_grid_search(run, segments):
    landed = segments["landed"]
    scores = run(forests.forest_grid_scores)
    rents = landed.rent[landed.train]
    folds = landed.folds(5)
    baseline_mae = np.mean(
        [np.abs(rents[folds == f] - rents[folds != f].mean()).mean() for f in range(5)]
    )
    assert len(group_rows(scores, "criterion", "n_trees")) == 16
    for row in scores:
        assert row["baseline_mae"] == pytest.approx(baseline_mae)
        assert row["mean_mae"] <= max_error_ratio(landed) * baseline_mae
    assert [row["mean_mae"] for row in scores if row["is_best"]] == [
        min(r["mean_mae"] for r in scores)
    ]


def test_forest_study_metrics_match_prediction_queries(run, segments):
    study = group_rows(run(forests.forest_rent_study), "segment", "feature_set")
    best = [row for row in run(forests.forest_grid_scores) if row["is_best"]]
    assert select_columns(
        study["landed", "all"], "criterion", "n_trees"
    ) == select_columns(best, "criterion", "n_trees")
    for (name, feature_set), [row] in study.items():
        s = segments[name]
        assert (row["test_rows"], row["baseline_mae"]) == (
            s.n_test,
            pytest.approx(baseline_error(s)),
        )
        assert row["mae"] <= max_error_ratio(s) * row["baseline_mae"]
        if feature_set == "selected":
            predicted = align_to_segment(
                run(forests.forest_selected_refit), name, s, s.test
            )
        elif name == "nonlanded":
            predicted = align_to_segment(run(forests.forest_absolute_error), name, s)[
                s.test
            ]
        else:
            continue
        expected = plain.metrics(s.rent[s.test], predicted)
        assert_same_rows(select_columns([row], *expected), [expected])


def test_model_comparison(run, segments, fits):
    expected = []
    for name, s in segments.items():
        predictions = {
            "mean": s.rent[s.train].mean(),
            "linear": fits[name, "rent"][1][s.test],
            "log_linear": np.exp(fits[name, "log_rent"][1][s.test]),
            "knn": plain.knn_predict(s, s.scaled[s.test], 5, "uniform"),
            "forest": align_to_segment(run(forests.forest_absolute_error), name, s)[
                s.test
            ],
        }
        scores = [
            plain.metrics(s.rent[s.test], pred) | {"model": m}
            for m, pred in predictions.items()
        ]
        for rank_no, row in enumerate(sorted(scores, key=lambda row: row["mae"]), 1):
            del row["rmse"]
            expected.append(
                row | {"segment": name, "test_rows": s.n_test, "rank_no": rank_no}
            )
    assert_same_rows(run(comparisons.compare_rent_models), expected)


def test_refit_on_ranked_features(run, segments, tuned):
    trials = group_rows(
        run(comparisons.refit_on_ranked_features), "segment", "model", "feature_set"
    )
    assert len(trials) == 12
    for name, s in segments.items():
        for model in ("linear", "knn", "forest"):
            [full_fit], [refit] = (
                trials[name, model, "all"],
                trials[name, model, "ranked"],
            )
            selected = refit["features"].split(", ")
            assert len(selected) == refit["n_features"] <= 10 and set(selected) <= set(
                s.names
            )
            assert "area_sqft_formatted" in selected
            assert refit["mae_ratio"] == pytest.approx(refit["mae"] / full_fit["mae"])
            assert refit["mae"] <= max_error_ratio(s) * baseline_error(s)
        predicted = plain.knn_predict(s, s.scaled[s.test], *tuned[name, "all"][2])
        expected = plain.metrics(s.rent[s.test], predicted)["mae"]
        assert trials[name, "knn", "all"][0]["mae"] == pytest.approx(expected)
