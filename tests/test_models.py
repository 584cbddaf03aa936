"""Test training and scoring jobs by checking holdout performance and recomputing reported metrics."""

import csv
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import collect_by_key, collect_column
from txnrisk.models import training_rows
from txnrisk.models.boosted import BoostingParams, FraudModel, TrainingSet
from txnrisk.models.ensembles import ENSEMBLE_DIR_SETTING
from txnrisk.models.registry import ModelRegistry
from txnrisk.models.tuning import load_boosting_params
from txnrisk.plans import (
    deliveries,
    training,
)
from txnrisk.sources.feature_table import FeatureTable
from txnrisk.sources.scratch import stage_and_check_any
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Table, Workspace

# Use far fewer trees than the default to keep the tests fast.
CHAMPION_TREES, TREES = 20, 8


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("work"))
    return (
        workspace,
        training.train_calibrated_model(
            spark, data_dir, workspace.root, CHAMPION_TREES
        ).toPandas(),
    )


@pytest.fixture
def workspace(trained) -> Workspace:
    """Return a workspace with a feature table and a serving champion model."""
    return trained[0]


@pytest.fixture
def scores(trained) -> pd.DataFrame:
    return trained[1]


def quality(predictions: pd.DataFrame, score_col: str) -> tuple[float, float]:
    labels = predictions.is_fraud.tolist()
    values = predictions[score_col].tolist()
    assert predictions[score_col].between(0, 1).all()
    return brute_force.average_precision(labels, values), brute_force.roc_auc(
        labels, values
    )


def assert_decided_by_threshold(predictions: pd.DataFrame) -> None:
    assert predictions.threshold.nunique() == 1
    assert (
        (predictions.decision == "block")
        == (predictions.fraud_probability >= predictions.threshold)
    ).all()


def test_training_defaults_to_500_trees_with_or_without_workspace(
    spark, tiny_data_dir, tmp_path, monkeypatch
):
    def fake_fit(train, calibration, boosting, method):
        raise InterruptedError(boosting.trees)

    monkeypatch.setattr(FraudModel, "fit", fake_fit)
    with pytest.raises(InterruptedError, match="500"):
        training.train_calibrated_model(spark, tiny_data_dir)
    assert [
        load_boosting_params(Workspace(spark, tmp_path), n_trees).trees
        for n_trees in (None, 7)
    ] == [500, 7]


def test_baseline_trains_after_observed_write_in_same_session(
    spark, data_dir, tmp_path
):
    stage_and_check_any(spark.range(1))
    predictions = training.train_logistic_baseline(spark, data_dir, tmp_path).toPandas()
    pr_auc, roc_auc = quality(predictions, "score")
    assert roc_auc > 0.65
    assert predictions.pr_auc.unique() == pytest.approx([pr_auc])
    split_sizes = collect_by_key(
        Workspace(spark, tmp_path).table("runs/baseline/parameters").read(),
        "split_name",
    )
    assert (split_sizes["train"].n_rows, split_sizes["validation"].n_rows) == (
        10_000 - len(predictions),
        len(predictions),
    )


def test_calibrated_model(scores):
    calibration = scores[scores.split_name == "calibration"]
    assert (
        quality(scores[scores.split_name == "validation"], "fraud_probability")[1]
        > 0.65
    )
    assert scores.sort_values("raw_score").fraud_probability.is_monotonic_increasing
    assert calibration.fraud_probability.mean() == pytest.approx(
        calibration.is_fraud.mean()
    )
    columns = [
        calibration[name].tolist()
        for name in ("is_fraud", "fraud_probability", "transaction_amt")
    ]
    costs = [round(brute_force.cost(*columns, i * 0.002), 4) for i in range(501)]
    assert scores.threshold[0] == costs.index(min(costs)) * 0.002
    assert_decided_by_threshold(scores)


def test_training_reports(workspace, scores):
    reports = ModelRegistry(workspace).folder.within("reports/1")
    validation = scores[scores.split_name == "validation"]
    metrics = collect_by_key(
        reports.table("metrics").read().where("split_name = 'validation'"), "score_kind"
    )
    assert metrics["calibrated"].pr_auc == pytest.approx(
        quality(validation, "fraud_probability")[0]
    )
    assert metrics["calibrated"].brier_score < metrics["raw"].brier_score
    costs = collect_by_key(
        reports.table("costs").read().where("split_name = 'validation'"), "policy"
    )
    assert costs["block_none"].total_cost == pytest.approx(
        validation.transaction_amt[validation.is_fraud == 1].sum()
    )
    assert costs["block_all"].total_cost == 25 * (validation.is_fraud == 0).sum()
    assert all(
        reports.table(name).exists()
        for name in ("pr_curve", "reliability", "cost_curve", "feature_importance")
    )


@pytest.fixture
def forget_ensembles(spark, tmp_path_factory):
    """Yield a function that points the ensemble cache at a new, empty directory and returns its path."""

    def reset_cache() -> Path:
        cache_dir = tmp_path_factory.mktemp("ensembles")
        spark.conf.set(ENSEMBLE_DIR_SETTING, str(cache_dir))
        return cache_dir

    yield reset_cache
    spark.conf.unset(ENSEMBLE_DIR_SETTING)


def test_fit_ignores_validation_labels_and_row_order(
    spark, data_dir, workspace, forget_ensembles
):
    cut_points = InputTables(spark, data_dir).cuts
    features_df = FeatureTable(workspace).read()
    relabeled_df = features_df.withColumn(
        "is_fraud", F.when(cut_points.in_validation(), 1).otherwise(F.col("is_fraud"))
    )
    first_model = training.fit_on_splits(
        features_df, cut_points, BoostingParams(trees=2)
    )
    forget_ensembles()
    second_model = training.fit_on_splits(
        relabeled_df.repartition(5), cut_points, BoostingParams(trees=2)
    )
    assert collect_column(
        first_model.score(features_df), "fraud_probability"
    ) == collect_column(second_model.score(features_df), "fraud_probability")


def test_fit_is_independent_of_core_count(spark, monkeypatch, forget_ensembles):
    def fit_and_score(n_cores):
        forget_ensembles()
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = spark.range(50_000, numPartitions=n_cores).selectExpr(
            *(
                "id as transaction_id",
                "double(pmod(hash(id), 997)) as transaction_amt",
                "string(id % 7) as kind",
            ),
            "int(pmod(hash(id, 1), 5000) < transaction_amt) as is_fraud",
        )
        model = FraudModel.fit(
            df.where("id < 45000"), df.where("id >= 45000"), BoostingParams(trees=2)
        )
        assert model.boosting.partitions == 3
        return collect_column(model.score(df.where("id >= 45000")), "raw_score")

    assert fit_and_score(2) == fit_and_score(5)


def test_training_partitions_fill_to_row_limit_before_count_increases(spark):
    df = spark.range(400_000).selectExpr(
        "id as transaction_id", "int(id % 30 = 0) as is_fraud", "id % 97 as c1"
    )
    training_set = TrainingSet.of(df)
    assert (training_set.partitions, training_set.examples.rdd.getNumPartitions()) == (
        12,
        12,
    )
    assert training_set.examples.count() == 400_000
    for n_rows in (6_000_000, 6_000_001, 10**9):
        assert (
            n_rows / training_rows.get_num_tree_partitions(n_rows)
            <= training_rows.MAX_PARTITION_ROWS
        )


def fit_single_tree(
    spark, n_frauds: int = 30, signal: str = "id", **params
) -> GBTClassificationModel:
    df = spark.range(99).selectExpr(
        "id as transaction_id", f"int(id < {n_frauds}) as is_fraud", f"{signal} as c1"
    )
    return TrainingSet.of(df).grow(BoostingParams(trees=1, **params))


def test_cached_model_is_reused_only_for_identical_data_and_params(spark):
    original = fit_single_tree(spark)
    cached = fit_single_tree(spark)
    assert (cached.uid, cached.toDebugString) == (original.uid, original.toDebugString)
    assert cached.featureImportances == original.featureImportances
    variants = (
        fit_single_tree(spark, n_frauds=31),
        fit_single_tree(spark, signal="if(id = 7, 8, id)"),
        fit_single_tree(spark, seed=1),
    )
    assert len({original.uid, *(model.uid for model in variants)}) == 4


def test_partially_saved_model_is_retrained(spark, monkeypatch, forget_ensembles):
    def interrupted_save(model, path):
        Path(path, "metadata").mkdir(parents=True)
        raise InterruptedError

    cache_dir = forget_ensembles()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GBTClassificationModel, "save", interrupted_save)
        fit_single_tree(spark)
    assert fit_single_tree(spark).uid == fit_single_tree(spark).uid
    assert len(list(cache_dir.glob("*/*"))) == 2


def test_feature_importance(spark, data_dir, workspace):
    top_features = training.feature_importance(
        spark, data_dir, workspace.root
    ).toPandas()
    assert top_features.importance_rank.tolist() == list(range(1, 21))
    assert (
        top_features.importance.is_monotonic_decreasing
        and 0 < top_features.importance.sum() <= 1
    )
    [report_path] = Path(workspace.path("reports/feature_importance")).glob("*/*.csv")
    assert (
        pd.read_csv(report_path).feature_name.tolist()
        == top_features.feature_name.tolist()
    )


def test_exported_model_scores_directory_idempotently_without_registry(
    spark, tiny_data_dir, workspace, tmp_path
):
    export_path = ModelRegistry(workspace).export(1, f"{tmp_path}/model")
    (tmp_path / "csv").mkdir()
    # Synthetic data with a type mismatch, a duplicate ID, a missing amount and a truncated line.
    csv_text = "transaction_id,transaction_dt,transaction_amt,card1,dist1\n1,5,2,-7,far\n1,6,9,-7,\n2,7,6,-7,\n3,8,,-7,\n4"
    (tmp_path / "csv" / "a.csv").write_text(csv_text)
    for _ in range(2):
        decisions_df = deliveries.score_delivered_files(
            spark, tiny_data_dir, tmp_path / "work", export_path, f"{tmp_path}/csv"
        )
    assert collect_column(decisions_df, "amt_vs_card_mean_ratio") == [None, 3]
    output_workspace = Workspace(spark, tmp_path / "work" / "deliveries")
    assert collect_column(
        output_workspace.table("decisions").read(), "model_version"
    ) == [1, 1]
    assert collect_column(
        output_workspace.table("quarantine").read(), "reason", "line_no"
    ) == ["incomplete", "malformed"]
    assert not (tmp_path / "work" / "models").exists()


def test_exported_model_loads_as_pipeline_model_in_separate_process(
    spark, workspace, tmp_path
):
    registry = ModelRegistry(workspace)
    features_df = FeatureTable(workspace).read()
    Path(registry.export(1, f"{tmp_path}/written")).rename(tmp_path / "model")
    features_df.drop("is_fraud").write.parquet(f"{tmp_path}/rows")
    script = f"""
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load("{tmp_path}/model").transform(spark.read.parquet("{tmp_path}/rows"))
scored.select("transaction_id", "fraud_probability").write.parquet("{tmp_path}/scores")
"""
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1]
    )
    actual = collect_column(
        spark.read.parquet(f"{tmp_path}/scores"), "fraud_probability"
    )
    assert actual == collect_column(
        registry.load(1).score(features_df), "fraud_probability"
    )
