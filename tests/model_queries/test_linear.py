"""Test the linear model queries against a dense NumPy least squares reference."""

import copy
import re

import numpy as np
import pytest

from rentframe import schemas
from rentframe.models.distributions import omnibus
from rentframe.models.linear import TARGETS
from rentframe.queries import (
    comparisons,
    estimates,
    features,
    leases,
    linear,
    profiles,
    streams,
)
from tests import plain_models as plain
from tests.support import assert_same_rows, group_rows, select_columns, table


def reference_backward_elimination(segment, distributions, columns):
    dropped = []
    while True:
        rows, predicted = plain.fitted(segment, "log_rent", distributions, columns)
        p_values = np.array([0] + [row["p_value"] or 0 for row in rows[1:]])
        if p_values.max() <= 0.05:
            return [row | {"dropped_step": None} for row in rows], dropped, predicted
        drop_idx = int(np.argmax(p_values >= p_values.max() - 1e-9))
        dropped.append(
            rows[drop_idx] | {"coefficient": None, "dropped_step": len(dropped) + 1}
        )
        columns = columns[:drop_idx] + columns[drop_idx + 1 :]


@pytest.fixture(scope="module")
def eliminations(segments, distributions):
    return {
        name: reference_backward_elimination(
            segment, distributions, list(range(len(segment.names) + 1))
        )
        for name, segment in segments.items()
    }


def split_scores(segment, actual, predicted, /, **labels):
    for split in ("train", "test"):
        idx = getattr(segment, split)
        [scores] = select_columns(
            [plain.metrics(actual[idx], predicted[idx])], "r2", "mae", "mse", "rmse"
        )
        yield idx, labels | {"split": split, "n_rows": len(actual[idx])} | scores


def test_coefficients(run, fits):
    expected = [
        {"segment": s, "target": t} | row
        for (s, t), (rows, _) in fits.items()
        for row in rows
    ]
    assert_same_rows(run(linear.ols_coefficients), expected, rel=1e-7)


def test_summary(run, segments, fits, distributions):
    expected = []
    for (name, target), (_, predicted) in fits.items():
        segment = segments[name]
        actual = segment.target(target)[segment.train]
        design = segment.design[segment.train]
        resid = actual - predicted[segment.train]
        n = len(actual)
        rank = int(np.linalg.matrix_rank(design))
        r2 = 1 - np.mean(resid**2) / actual.var()
        f_value = float(r2 / (rank - 1) / ((1 - r2) / (n - rank)))
        f_dist = distributions.FDistribution(float(n - rank), float(rank - 1))
        f_p_value = f_dist.cumulativeProbability(1 / f_value)
        log_lik = np.sum(
            -np.log(2 * np.pi * resid.var()) / 2 - resid**2 / (2 * resid.var())
        )
        skew = np.mean((resid / resid.std()) ** 3)
        kurtosis = np.mean((resid / resid.std()) ** 4)
        expected.append(
            {
                "segment": name,
                "target": target,
                "n_rows": n,
                "df_model": rank - 1,
                "df_resid": n - rank,
            }
            | {
                "r2": r2,
                "adj_r2": 1 - np.sum(resid**2) / (n - rank) / actual.var(ddof=1),
            }
            | {"f_value": f_value, "f_p_value": f_p_value, "log_likelihood": log_lik}
            | {"aic": 2 * rank - 2 * log_lik, "bic": rank * np.log(n) - 2 * log_lik}
            | {"skew": skew, "kurtosis": kurtosis}
            | {"jarque_bera": n * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24)}
            | {"omnibus": omnibus(n, skew, kurtosis)}
            | {"durbin_watson": np.sum(np.diff(resid) ** 2) / np.sum(resid**2)}
            | {
                "condition_number": (
                    np.linalg.cond(design) if rank == design.shape[1] else None
                )
            }
        )
    assert_same_rows(run(linear.ols_summary), expected)


def test_residuals(run, segments, fits):
    expected = []
    for name, segment in segments.items():
        predicted = fits[name, "rent"][1]
        plotted = {
            s: np.r_[segment.rent[idx], predicted[idx]]
            for s, idx in (("train", segment.train), ("test", segment.test))
        }
        axes = {
            split: {"axis_min": v.min(), "axis_max": v.max()}
            for split, v in plotted.items()
        }
        rows = plain.build_lease_rows(
            name,
            segment,
            split=np.array(segment.splits),
            predicted=predicted,
            residual=segment.rent - predicted,
        )
        expected += [row | axes[row["split"]] for row in rows]
    assert_same_rows(run(linear.ols_residuals), expected, abs_tol=1e-4)


def test_log_predictions(run, segments, fits):
    expected = []
    for name, segment in segments.items():
        predicted_log = fits[name, "log_rent"][1]
        expected += plain.build_lease_rows(
            name,
            segment,
            split=np.array(segment.splits),
            log_rent=np.log(segment.rent),
            predicted_log=predicted_log,
            predicted_rent=np.exp(predicted_log),
        )
    assert_same_rows(run(linear.log_rent_predictions), expected)


def test_backward_elimination(run, eliminations):
    rows = [
        {"segment": s} | row
        for s, (selected, dropped, _) in eliminations.items()
        for row in selected + dropped
    ]
    expected = select_columns(
        rows, "segment", "term", "dropped_step", "p_value", "coefficient"
    )
    assert_same_rows(run(linear.backward_elimination), expected, rel=1e-7)


def test_top_coefficients(run, eliminations):
    expected = []
    for name, (selected, _, _) in eliminations.items():
        ranked = sorted(
            selected, key=lambda row: (-round(abs(row["coefficient"]), 9), row["term"])
        )
        for rank_no, row in enumerate(
            select_columns(ranked[:10], "term", "coefficient"), 1
        ):
            expected.append(
                row
                | {
                    "segment": name,
                    "rank_no": rank_no,
                    "magnitude": abs(row["coefficient"]),
                }
            )
    assert_same_rows(run(linear.top_coefficients), expected)


def test_variance_inflation(run, segments):
    expected = []
    for name, segment in segments.items():
        for column, feature in enumerate(segment.names):
            y = segment.raw[:, column]
            predictors = np.delete(segment.raw, column, axis=1)
            rss = np.sum((y - predictors @ np.linalg.lstsq(predictors, y)[0]) ** 2)
            vif = y @ y / rss if y @ y < 1e9 * rss else None
            expected.append({"segment": name, "feature": feature, "vif": vif})
    assert_same_rows(run(linear.feature_vif), expected, rel=1e-7)


def test_linear_shapley_values(run, segments, fits):
    expected = []
    for name, segment in segments.items():
        rows, predicted = fits[name, "rent"]
        x_test = segment.scaled[segment.test]
        phi = (x_test - x_test[:50].mean(axis=0)) * [
            row["coefficient"] for row in rows[1:]
        ]
        expected += [
            {
                "segment": name,
                "lease_id": int(segment.ids[row]),
                "feature": segment.names[column],
            }
            | {"phi": value, "base_value": predicted[segment.test][:50].mean()}
            for (row, column), value in np.ndenumerate(phi)
        ]
    assert_same_rows(run(linear.linear_shapley_values), expected, abs_tol=1e-7)


def test_linear_study(run, segments, fits, eliminations):
    expected = []
    for name, segment in segments.items():
        variants = {target: fits[name, target] for target in TARGETS}
        variants["log_rent_selected"] = eliminations[name][::2]
        for variant, (rows, predicted) in variants.items():
            abs_error = np.abs(
                segment.rent - (predicted if variant == "rent" else np.exp(predicted))
            )
            labels = {"segment": name, "variant": variant, "n_features": len(rows) - 1}
            scores = split_scores(segment, segment.target(variant), predicted, **labels)
            expected += [
                row | {"rent_mae": abs_error[idx].mean()} for idx, row in scores
            ]
    assert_same_rows(run(linear.linear_rent_study), expected)


def test_linear_study_outputs_match_standalone_queries(run, written, segments, fits):
    def read_study_output(name):
        rows = written(linear.linear_rent_study, f"study/{name}")
        base_rows = (row for row in rows if row.get("variant", "rent") in TARGETS)
        return [row | {"target": row.get("variant")} for row in base_rows]

    query_by_output = {
        "correlations": profiles.feature_correlations,
        "pair_histograms": profiles.feature_pair_histograms,
        "coefficients": linear.ols_coefficients,
        "summaries": linear.ols_summary,
        "top_coefficients": linear.top_coefficients,
    }
    for name, query in query_by_output.items():
        assert_same_rows(
            select_columns(read_study_output(name), *run(query)[0]),
            run(query),
            rel=1e-7,
        )
    expected = [
        {
            "segment": name,
            "target": target,
            "lease_id": int(lease_id),
            "residual": residual,
        }
        for (name, target), (_, predicted) in fits.items()
        for s in [segments[name]]
        for lease_id, residual in zip(
            s.ids[s.train], (s.target(target) - predicted)[s.train]
        )
    ]
    assert_same_rows(
        select_columns(read_study_output("residuals"), *expected[0]),
        expected,
        abs_tol=1e-6,
    )


def test_unscaled_study(run, written, segments, distributions):
    expected, train_metrics = [], {}
    for name, s in segments.items():
        s = copy.copy(s)
        s.design = np.c_[np.ones(len(s.ids)), s.raw]
        columns = [0, *(np.flatnonzero(np.ptp(s.raw[s.train], axis=0)) + 1).tolist()]
        variants = {
            target: plain.fitted(s, target, distributions, columns)
            for target in TARGETS
        }
        variants["log_rent_selected"] = reference_backward_elimination(
            s, distributions, columns
        )[::2]
        for variant, (rows, predicted) in variants.items():
            errors = plain.metrics(s.target(variant)[s.test], predicted[s.test])
            labels = {"segment": name, "variant": variant}
            labels |= {"test_mae": errors["mae"], "test_rmse": errors["rmse"]}
            terms = select_columns(
                rows, "term", "coefficient", "std_error", "p_value", "ci_low", "ci_high"
            )
            expected += [labels | term for term in terms]
            train_metrics[name, variant] = plain.metrics(
                s.target(variant)[s.train], predicted[s.train]
            )
    query = linear.unscaled_linear_study
    assert_same_rows(run(query), expected, rel=1e-6)

    columns = "segment", "variant", "term", "coefficient"
    coefficients = written(query, "study/coefficients")
    assert_same_rows(
        select_columns(coefficients, *columns), select_columns(run(query), *columns)
    )
    summaries, residuals = (
        group_rows(written(query, f"study/{name}"), "segment", "variant")
        for name in ("summaries", "residuals")
    )
    for key, metrics in train_metrics.items():
        assert summaries[key][0]["r2"] == pytest.approx(metrics["r2"])
        mse = np.mean([row["residual"] ** 2 for row in residuals[key]])
        assert mse == pytest.approx(metrics["mse"])


def test_backtest(run, segments):
    expected = []
    for name, segment in segments.items():
        quarters = {
            4 * int(period[:4]) + int(period[5]): rows
            for period, rows in group_rows(segment.leases, "ref_period").items()
            if re.fullmatch("[1-9][0-9]{3}Q[1-4]", period or "")
        }
        for quarter, rows in quarters.items():
            train_rows = [
                row for lag in range(1, 13) for row in quarters.get(quarter - lag, [])
            ]
            if len(train_rows) < 20:
                continue
            window = plain.build_segment(train_rows, plain.NUMERIC_FEATURES)
            window.train = slice(None)
            encoded = window.raw, window.encode(rows)
            x_train, x_test = (
                np.c_[np.ones(len(raw)), window.scale(raw)] for raw in encoded
            )
            predicted = np.exp(
                x_test @ np.linalg.pinv(x_train, 1e-12) @ np.log(window.rent)
            )
            rent = np.array([row["rent"] for row in rows])
            [errors] = select_columns(
                [plain.metrics(rent, predicted)], "mae", "rmse", "mape"
            )
            expected.append(
                {"segment": name, "ref_period": rows[0]["ref_period"]}
                | {"train_rows": len(train_rows), "test_rows": len(rows)}
                | {
                    "mean_rent": rent.mean(),
                    "mean_predicted": predicted.mean(),
                    **errors,
                }
            )
    assert_same_rows(run(comparisons.backtest_rent_model), expected, rel=1e-8)


def test_queries_handle_high_cardinality_categorical_feature(spark, tmp_path):
    rows = [
        dict.fromkeys(plain.NUMERIC_FEATURES, 1)
        | {"lease_id": n, "rent": 1.0 + n % 7, "property_type": f"t{n % 1100}"}
        for n in range(1500)
    ]
    landed_df = table(spark, schemas.LANDED_DATA, rows).coalesce(1)
    landed_df.write.parquet(f"{tmp_path}/landed_data.parquet")
    table(spark, schemas.NONLANDED_DATA, []).write.parquet(
        f"{tmp_path}/nonlanded_data.parquet"
    )
    row_counts = {
        features.encode_model_features: 5 * 1500 - 2,
        features.split_train_test: 1500,
        features.sample_test_rows: 100,
        linear.ols_coefficients: 2 * (1 + 4 + 1099),
    }
    assert {
        query: query(spark, str(tmp_path)).count() for query in row_counts
    } == row_counts


def test_bi_linear_study(run):
    nonlanded_types = ("Non-landed Properties", "Executive Condominium")
    cleaned = [
        {k: None if v == "" else v for k, v in row.items()}
        for row in run(leases.clean_leases)
    ]
    expected = []
    for name, extra_cols in (("landed", []), ("nonlanded", ["no_of_bedroom"])):
        rows = [
            row
            for row in cleaned
            if (row["property_type"] in nonlanded_types) == bool(extra_cols)
        ]
        segment = plain.build_segment(
            rows, ["area_sqft_formatted", "lease_year", "lease_month", *extra_cols]
        )
        coefs = np.linalg.lstsq(
            segment.design[segment.train], segment.rent[segment.train]
        )[0]
        labels = {"segment": name, "n_features": len(segment.names)}
        expected += [
            row
            for _, row in split_scores(
                segment, segment.rent, segment.design @ coefs, **labels
            )
        ]
    assert_same_rows(run(linear.bi_linear_study), expected)


def test_saved_models_score_new_leases(run, segments, fits):
    expected = []
    for name, rows in group_rows(run(features.build_model_tables), "segment").items():
        intercept, *slopes = (row["coefficient"] for row in fits[name, "rent"][0])
        predicted = (
            intercept + segments[name].scale(segments[name].encode(rows)) @ slopes
        )
        lease_rows = select_columns(rows, "segment", "lease_id", "rent")
        expected += [
            row | {"predicted": value} for row, value in zip(lease_rows, predicted)
        ]
    assert_same_rows(
        run(estimates.score_leases_with_saved_model), expected, abs_tol=1e-7
    )


def test_streaming_scoring(run, segments, fits):
    preds = np.exp(fits["nonlanded", "log_rent"][1])
    scored = [
        row | {"guess": pred} for row, pred in zip(segments["nonlanded"].leases, preds)
    ]
    expected = []
    for quarter, rows in group_rows(scored, "ref_period").items():
        rent, predicted = (
            np.array([row[column] for row in rows]) for column in ("rent", "guess")
        )
        expected.append(
            {"ref_period": quarter, "n_rows": len(rows), "mean_rent": rent.mean()}
            | {
                "mean_predicted": predicted.mean(),
                "mae": np.abs(rent - predicted).mean(),
            }
        )
    assert_same_rows(run(streams.stream_rent_scoring), expected)
