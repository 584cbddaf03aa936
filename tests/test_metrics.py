import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    collect_by_key,
    collect_column,
    create_df,
    create_file_backed_df,
    write_tables,
)
from tests.sql_check import assert_matches_sql
from txnrisk.models.calibration import Calibration, fraud_rate_by_score
from txnrisk.operators import costs, ranking
from txnrisk.plans import evaluation, evaluation_sql
from txnrisk.sources.tables import InputTables

SCHEMA = "transaction_id bigint, is_fraud int, score double, transaction_amt double, model string"


def scored(spark, labels, scores, amounts=None):
    amounts = amounts or [1.0] * len(labels)
    return create_file_backed_df(
        spark,
        SCHEMA,
        [(i, *row, "m") for i, row in enumerate(zip(labels, scores, amounts))],
    )


def test_ranking_metrics_and_costs_match_known_values(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], [10, 20, 100, 200])
    metrics = ranking.ranking_metrics(df).first()
    assert (metrics.pr_auc, metrics.roc_auc, metrics.brier_score) == pytest.approx(
        (5 / 6, 0.75, 0.158125)
    )
    best = costs.select_min_cost_threshold(costs.sweep_thresholds(df)).first()
    assert (
        best.grid_no,
        best.total_cost,
        best.cost_block_none,
        best.cost_block_all,
    ) == (51, 25, 300, 50)
    point = costs.operating_points(df.withColumn("threshold", F.lit(0.5))).first()
    assert (point.tp, point.fp, point.fn, point.total_cost) == (1, 0, 1, 100)


def test_metrics_and_curve_reuse_sorted_scores(spark):
    df = scored(spark, [0, 0, 1, 1, None], [0.1, 0.4, 0.4, 0.8, 0.3])
    metrics_df, curve_df = ranking.metrics_and_curve(df, ["model"])
    assert metrics_df.collect() == ranking.ranking_metrics(df, ["model"]).collect()
    assert sorted(curve_df.collect()) == sorted(
        ranking.precision_recall_curve(df, ["model"]).collect()
    )
    assert (
        set(metrics_df.inputFiles())
        == set(curve_df.inputFiles())
        != set(df.inputFiles())
    )


def test_metrics_match_brute_force_with_ties(spark, any_slicing):
    rng = random.Random(1)
    scores = [round(rng.random(), 2) for _ in range(300)]
    labels = [int(rng.random() < score / 2) for score in scores]
    amounts = [round(rng.uniform(0, 200), 2) for _ in scores]
    df = scored(spark, labels, scores, amounts)
    metrics = ranking.ranking_metrics(df, ["model"]).first()
    assert metrics.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores)
    )
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    expected = [
        brute_force.cost(labels, scores, amounts, i * 0.002) for i in range(501)
    ]
    assert collect_column(
        costs.sweep_thresholds(df), "total_cost", "grid_no"
    ) == pytest.approx(expected)


def test_metrics_without_positive_labels(spark):
    df = scored(spark, [0, 0], [0.2, 0.9])
    metrics = ranking.ranking_metrics(df).first()
    assert (metrics.pr_auc, metrics.roc_auc, metrics.lift_over_base) == (0, None, None)
    assert collect_column(
        ranking.precision_recall_curve(df), "recall_value", "score"
    ) == [0, 0]


def test_alert_budget_breaks_ties_by_id(spark):
    budgets_df = ranking.precision_at_budgets(
        scored(spark, [0, 1, 1], [0.5, 0.5, 0.1]), ["model"], (1, 2, 9)
    )
    assert [
        tuple(row)[1:4] for row in budgets_df.orderBy("alert_budget").collect()
    ] == [(1, 1, 0), (2, 2, 1), (9, 3, 2)]


def test_reliability_bin_edges_use_double_arithmetic(spark):
    bins_df = ranking.reliability_bins(scored(spark, [0] * 5, [0, 0.3, 0.6, 0.7, 1]))
    assert collect_column(bins_df, "n_rows", "bin_no") == [1, 0, 1, 0, 0, 1, 1, 0, 0, 1]


@pytest.mark.parametrize(
    "spread",
    [
        lambda u: u,
        lambda u: 1 - 10 ** (-12 * u),
        lambda u: u**40,
        lambda u: 0.5 + u * 1e-7,
        lambda u: round(u, 1),
    ],
    ids=["even", "near one", "near zero", "crowded", "tied"],
)
def test_binned_metrics_are_within_tolerance_across_score_distributions(spark, spread):
    rng = random.Random(2)
    risks = [rng.random() for _ in range(1500)]
    labels = [int(rng.random() < risk**6) for risk in risks]
    scores = [spread(risk) for risk in risks]
    [estimate] = ranking.binned_ranking_metrics(
        scored(spark, labels, scores), ["model"]
    ).collect()
    assert estimate.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores), abs=0.01
    )
    assert estimate.roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.01
    )


def test_calibration_pools_interpolates_and_clamps(spark):
    calibration = Calibration.fit(
        fraud_rate_by_score(scored(spark, [0, 1, 0, 0, 1], [0.1, 0.2, 0.3, 0.3, 0.7]))
    )
    test_df = create_df(
        spark,
        "transaction_id bigint, score double",
        enumerate([0.0, 0.15, 0.25, 0.5, 0.9, None]),
    )
    calibrated = collect_column(
        test_df.withColumn("p", calibration.apply(F.col("score"))), "p"
    )
    assert calibrated[-1] is None
    assert np.array(calibrated[:-1]) == pytest.approx([0, 1 / 6, 1 / 3, 2 / 3, 1])


@pytest.mark.parametrize(
    ("challenger", "champion", "margin", "promoted"),
    [
        (0.41, 0.4, 0, True),
        (0.42, 0.4, 0.01, True),
        (0.39, 0.4, 0, False),
        (0.4, 0.4, 0, False),
        (0.405, 0.4, 0.01, False),
    ],
)
def test_promotion_gate_is_strict(challenger, champion, margin, promoted):
    assert ranking.passes_promotion_gate(challenger, champion, margin) is promoted


@pytest.mark.parametrize(
    "champion", [None, 99], ids=["no champion", "champion without scores"]
)
def test_reports_handle_missing_champion_scores(
    spark, tiny_data_dir, tmp_path, champion
):
    source_tables = InputTables(spark, tiny_data_dir)
    versions_df = create_df(
        spark,
        "model_version bigint, model_alias string",
        [(99, "champion" if champion else "Champion")],
    )
    tables = {
        name: source_tables.read(name)
        for name in ("card_transactions", "txn_identities", "model_scores")
    }
    input_dir = write_tables(tmp_path, model_versions=versions_df, **tables)
    comparison_df = evaluation.champion_challenger(spark, input_dir)
    assert_matches_sql(comparison_df, evaluation_sql.CHAMPION_CHALLENGER, input_dir)
    assert {
        row.promoted for row in collect_by_key(comparison_df, "model_version").values()
    } == {champion is None}
    assert evaluation.daily_alert_queue(spark, input_dir).isEmpty()


def test_costs_handle_extreme_amounts(spark):
    schema = "score double, is_fraud int, transaction_amt double, threshold double"
    df = create_df(spark, schema, [(0.1, 1, 4e-10, 0.5), (0.9, 1, 1e300, 0.5)])
    assert collect_column(
        costs.sweep_thresholds(df, n_steps=2), "total_cost", "grid_no"
    ) == [0, 4e-10, 1e300]
    point = costs.operating_points(df).first()
    assert (point.total_cost, point.fraud_amount_recall) == (4e-10, 1)
