"""Test the nearest-neighbour queries against a brute-force search."""

from pathlib import Path

import numpy as np
import pytest

from rentframe.models import knn
from rentframe.models.dataset import Dataset
from rentframe.operators.neighbours import NeighbourIndex
from rentframe.plans.segments import standard_dataset
from rentframe.queries import neighbours
from rentframe.sources.tables import read_input
from tests import plain_models as plain
from tests.support import assert_ranked, assert_same_rows, group_rows, select_columns


@pytest.fixture(scope="module")
def comparables(segments):
    expected = []
    for name, s in segments.items():
        indices, distances = plain.nearest(
            s.scaled[s.train], s.ids[s.train], s.scaled[s.test], 5
        )
        expected += [
            {"segment": name, "lease_id": int(s.ids[query_idx]), "rank_no": rank + 1}
            | {
                "neighbour_id": int(s.ids[s.train][train_idx]),
                "distance": distances[query_idx, rank],
            }
            | {"neighbour_rent": s.rent[s.train][train_idx]}
            for (query_idx, rank), train_idx in np.ndenumerate(indices)
        ]
    return expected


@pytest.mark.parametrize("as_if_large", [False, True])
def test_comparable_leases(run, comparables, as_if_large):
    assert_same_rows(run(neighbours.comparable_leases, as_if_large), comparables)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_approximate_comparables_reach_90_percent_recall(
    run, segments, comparables, as_if_large
):
    kth_distance = {
        (row["segment"], row["lease_id"]): row["distance"] for row in comparables
    }
    actual = run(neighbours.approx_comparable_leases, as_if_large)
    assert len(group_rows(actual, "segment", "lease_id", "neighbour_id")) == len(
        comparables
    )
    for rows in group_rows(actual, "segment", "lease_id").values():
        distances = [
            row["distance"] for row in sorted(rows, key=lambda row: row["rank_no"])
        ]
        assert distances == sorted(distances)
    for name, rows in group_rows(actual, "segment").items():
        hits = [
            row["distance"] <= kth_distance[name, row["lease_id"]] + 1e-9
            for row in rows
        ]
        assert np.mean(hits) >= 0.9
        s = segments[name]
        test, train = (
            dict(zip(s.ids[split], s.scaled[split])) for split in (s.test, s.train)
        )
        expected = [
            np.linalg.norm(test[row["lease_id"]] - train[row["neighbour_id"]])
            for row in rows
        ]
        assert [row["distance"] for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("segment", ["landed", "nonlanded"])
def test_searching_six_ranges_reaches_90_percent_recall(
    spark, data_dir, scale, segment
):
    leases_df = read_input(
        spark, str(Path(data_dir).with_name(scale)), f"{segment}_data"
    )
    data = standard_dataset(segment, leases_df).scaled()
    exact_df = knn.KnnModel.fit(data).with_neighbours(data.test, ["lease_id"])
    radius_df = exact_df.selectExpr(
        "lease_id", "element_at(neighbours, -1).distance + 1e-9 AS reach"
    )
    min_recall = 0.9
    for curves in (1, 2) if scale == "sf0.01" else (1,):
        approx_df = knn.approximate_neighbours(data, curves=curves, ranges=6).join(
            radius_df, "lease_id"
        )
        pairs_df = approx_df.selectExpr("lease_id", "reach", "inline(neighbours)")
        agg_exprs = "count(DISTINCT lease_id, id)", "avg(int(distance <= reach))"
        n_pairs, recall = pairs_df.selectExpr(*agg_exprs).first()
        assert n_pairs == 5 * data.split.test_rows and recall >= min_recall
        min_recall = recall


def test_cross_validation_searches_once_per_distinct_key(spark, segments, monkeypatch):
    query_counts = []
    original_nearest = NeighbourIndex.nearest

    def nearest_spy(index, queries, **kwargs):
        query_counts.append(queries.count())
        return original_nearest(index, queries, **kwargs)

    monkeypatch.setattr(NeighbourIndex, "nearest", nearest_spy)
    numeric_cols = plain.NUMERIC_FEATURES[:2]
    features = [*plain.NUMERIC_FEATURES[:2], "district_10", "district_15"]
    base_leases = select_columns(
        segments["landed"].leases[:150],
        "rent",
        *numeric_cols,
        "district",
        "property_type",
    )
    leases = [
        lease | {"lease_id": lease_id}
        for lease_id, lease in enumerate(base_leases * 10)
    ]
    data = (
        Dataset.prepare(spark.createDataFrame(leases), numeric_cols)
        .scaled()
        .with_features(features)
    )
    scores = knn.cross_validate(data, range(1, 4))

    s = plain.build_segment(leases, numeric_cols).only(features)
    assert query_counts == [
        len(np.unique(np.column_stack([s.scaled[s.train], s.folds(10)]), axis=0))
    ]
    expected = plain.knn_grid_search(s, range(1, 4))[0]
    assert {score[:2]: score.mean_mae for score in scores} == pytest.approx(expected)


def test_knn_predictions(run, segments):
    expected = []
    for name, s in segments.items():
        predictions = {
            f"predicted_{w}": plain.knn_predict(s, s.scaled, 5, w)
            for w in ("uniform", "distance")
        }
        expected += plain.build_lease_rows(
            name, s, split=np.array(s.splits), **predictions
        )
    assert_same_rows(run(neighbours.knn_predictions), expected)


def test_knn_grid_search(run, segments, tuned):
    expected = [
        {"segment": name, "k": k, "weighting": weighting, "mean_mae": mae}
        | {"is_best": (k, weighting) == tuned[name, "all"][2]}
        for name in segments
        for (k, weighting), mae in tuned[name, "all"][1].items()
    ]
    assert_same_rows(run(neighbours.knn_grid_scores), expected)


def test_knn_refit(run, segments, tuned):
    expected = []
    for name in segments:
        s, _, (k, weighting) = tuned[name, "selected"]
        rows = plain.build_lease_rows(
            name,
            s,
            s.test,
            predicted=plain.knn_predict(s, s.scaled[s.test], k, weighting),
        )
        expected += [row | {"k": k, "weighting": weighting} for row in rows]
    assert_same_rows(run(neighbours.knn_selected_refit), expected)


def test_knn_study(run, tuned):
    expected = []
    for (name, feature_set), (s, scores, (k, weighting)) in tuned.items():
        predicted = plain.knn_predict(s, s.scaled, k, weighting)
        expected.append(
            {
                "segment": name,
                "feature_set": feature_set,
                "k": k,
                "weighting": weighting,
            }
            | {"cv_mae": scores[k, weighting]}
            | {"train_r2": plain.metrics(s.rent[s.train], predicted[s.train])["r2"]}
            | plain.metrics(s.rent[s.test], predicted[s.test])
        )
    assert_same_rows(run(neighbours.knn_rent_study), expected)


def test_knn_shapley_values_and_base_value_sum_to_prediction(run, segments):
    by_lease = group_rows(run(neighbours.knn_shapley_values), "segment", "lease_id")
    assert len(by_lease) == sum(min(s.n_test, 50) for s in segments.values())
    for name, s in segments.items():
        x_test = s.scaled[s.test]
        predicted = plain.knn_predict(s, x_test, 5, "uniform")
        for i in range(s.n_test)[-50:]:
            rows = by_lease[name, s.ids[i]]
            phi = {entry["feature"]: entry["phi"] for entry in rows}
            assert sorted(phi) == sorted(s.names)
            assert rows[0]["predicted"] == pytest.approx(predicted[i])
            assert rows[0]["base_value"] == pytest.approx(predicted[:50].mean())
            assert sum(phi.values()) == pytest.approx(
                predicted[i] - predicted[:50].mean(), abs=1e-6
            )
            constant_features = np.array(s.names)[
                (x_test[:50] == x_test[i]).all(axis=0)
            ]
            assert not any(phi[feature] for feature in constant_features)


def test_knn_importances(run):
    by_feature = group_rows(run(neighbours.knn_shapley_values), "segment", "feature")
    means = {
        key: np.mean([abs(row["phi"]) for row in rows])
        for key, rows in by_feature.items()
    }
    expected = [
        {"segment": s, "feature": f, "importance": mean}
        for (s, f), mean in means.items()
        if mean
    ]
    ranking = run(neighbours.knn_shapley_importance)
    assert_same_rows(select_columns(ranking, *expected[0]), expected)
    assert_ranked(ranking)
