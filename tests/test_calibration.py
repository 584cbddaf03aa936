"""Test the sigmoid fit against a bisection solver, and both calibration methods against reference metrics."""

import json
import random

import numpy as np
import pytest

from tests.builders import collect_by_key, collect_column, create_df
from tests.sql_check import run_sql
from txnrisk.models.stages import Calibrator, CalibratorModel
from txnrisk.plans import common_sql, evaluation, evaluation_sql
from txnrisk.sources.workspace import Workspace

SCHEMA = "raw_score double, is_fraud int"


def sigmoid(z):
    return (1 + np.tanh(z / 2)) / 2


def fit_by_bisection(pairs) -> tuple[float, float]:
    scores, labels = np.array(pairs, float).T
    targets = np.where(
        labels,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )

    def find_root(increasing_fn, low=-1e5, high=1e5):
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
        return mid

    def solve_intercept(slope):
        return find_root(
            lambda intercept: (sigmoid(slope * scores + intercept) - targets).sum()
        )

    slope = find_root(
        lambda slope: (sigmoid(slope * scores + solve_intercept(slope)) - targets)
        @ scores
    )
    return slope, solve_intercept(slope)


@pytest.mark.parametrize(
    "pairs",
    [
        [(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)],
        [
            (n % 20 / 20, int(random.Random(n).random() > n % 20 / 15))
            for n in range(200)
        ],
        [(0.999 + n * 1e-6, 0) for n in range(400)] + [(1.0, 1)] * 3,
    ],
    ids=["separated", "falling", "piled up"],
)
def test_sigmoid_fit_matches_maximum_likelihood_estimate(spark, pairs):
    model = Calibrator(method="sigmoid").fit(
        create_df(spark, SCHEMA, [*pairs, (None, 1), (0.5, None)])
    )
    assert model.map == pytest.approx(fit_by_bisection(pairs), rel=1e-6)


@pytest.mark.parametrize(
    ("pairs", "probability"),
    [([(0.3, 1), (0.3, 0), (0.3, 0)], 7 / 18), ([(0.1, 0), (0.9, 0)], 1 / 4)],
)
def test_sigmoid_has_zero_slope_for_constant_score_or_single_class(
    spark, pairs, probability
):
    model = Calibrator(method="sigmoid").fit(create_df(spark, SCHEMA, pairs))
    assert (model.map.slope, sigmoid(model.map.intercept)) == (
        0,
        pytest.approx(probability),
    )


def test_calibrator_defaults_to_isotonic_and_rejects_unknown_method(spark):
    df = create_df(
        spark, "risk double, bad int", [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    )
    model = Calibrator(inputCol="risk", labelCol="bad", outputCol="p").fit(df)
    assert collect_column(model.transform(df), "p", "risk") == [0, 0.5, 0.5, 1]
    with pytest.raises(ValueError, match="beta"):
        Calibrator(method="beta", inputCol="risk", labelCol="bad").fit(df)


def test_both_methods_are_compared_and_saved(spark, data_dir, tmp_path):
    report = collect_by_key(
        evaluation.compare_calibration_methods(spark, data_dir, tmp_path),
        "model_version",
    )
    split_expr = f"(transaction_dt > {common_sql.time_cutoff(0.7)})::int + (transaction_dt > {common_sql.time_cutoff(0.8)})::int as part"
    isotonic_join = f"({evaluation_sql.CALIBRATED_SCORES}) using (model_version, transaction_id, score)"
    rows = run_sql(
        f"select *, {split_expr} from {common_sql.SCORED} left join {isotonic_join}",
        data_dir,
    )
    assert set(report) == {row["model_version"] for row in rows if row["part"] == 1}
    for version, actual in report.items():
        calibration_rows, test_rows = (
            [r for r in rows if (r["model_version"], r["part"]) == (version, split)]
            for split in (1, 2)
        )
        slope, intercept = fit_by_bisection(
            [(row["score"], row["is_fraud"]) for row in calibration_rows]
        )
        errors = [
            np.array(
                [
                    r["score"],
                    r["calibrated_score"],
                    sigmoid(slope * r["score"] + intercept),
                ]
            )
            - r["is_fraud"]
            for r in test_rows
        ]
        brier_scores = np.square(errors).mean(axis=0) if test_rows else [None] * 3
        assert tuple(actual)[1:] == pytest.approx(
            (len(calibration_rows), len(test_rows), slope, intercept, *brier_scores),
            rel=1e-6,
        )

    map_rows = (
        Workspace(spark, tmp_path).table("calibration/methods/maps").read().collect()
    )
    saved_models = {
        (model_version, method): CalibratorModel(
            method=method, fitted=json.loads(fit_json)
        )
        for model_version, method, fit_json in map_rows
    }
    assert len(saved_models) == 2 * len(report) and saved_models[
        version, "sigmoid"
    ].map == (actual.slope, actual.intercept)
