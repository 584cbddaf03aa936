"""Training and comparing models."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import union_with_label
from txnrisk.functions.literals import collection_literal, records_to_df
from txnrisk.models.baseline import LogisticBaseline
from txnrisk.models.boosted import BoostingParams, FraudModel
from txnrisk.models.registry import SERVING_MODEL, ModelRegistry
from txnrisk.models.regularised import (
    L2_PENALTY,
    MIN_CHILD_WEIGHT,
    RegularisedTrees,
    fit_regularised,
)
from txnrisk.models.retraining import challenge, holdout_scores
from txnrisk.models.tuning import (
    load_boosting_params,
    save_best_settings,
    score_candidates,
)
from txnrisk.operators import costs, ranking
from txnrisk.operators.profile import fraud_rates
from txnrisk.operators.quantiles import RankIndex
from txnrisk.operators.splits import TimeCuts, filter_time_range
from txnrisk.operators.validation import require_trainable
from txnrisk.plans.features import load_or_refresh_features
from txnrisk.plans.graph import graph_features
from txnrisk.plans.ingestion import require_valid_history
from txnrisk.schema import TRAIN_FRACTION
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import stage
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace

GRAPH_MODEL = "graph"
REGULARISED_MODEL = "regularised"
TUNING_GRID = {"depth": (4, 6, 8), "trees": (100, 300, 500)}
IMPORTANCE_SCHEMA = "importance_rank int, feature_name string, importance double"

# Probability thresholds that block no transactions and all transactions, respectively.
BLOCK_NONE, BLOCK_ALL = 1.01, 0.0


def train_logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    c: float = 1.0,
    max_iterations: int = 2000,
) -> DataFrame:
    """Train the class-balanced logistic baseline on the first 80% of the history and write its evaluation reports.

    Returns the score of every validation transaction, with the overall average precision as ``pr_auc``.
    """
    tables = InputTables(spark, data_dir)
    run_workspace = Workspace(spark, work_dir).within("runs/baseline")
    require_valid_history(tables)
    history, cuts = run_concurrently(
        spark,
        lambda: stage(tables.joined_by_id),
        lambda: TimeCuts.two_way(tables.times),
    )
    model = LogisticBaseline.fit(
        history.filter(~cuts.in_validation()), c, max_iterations
    )
    scored = model.score(history.filter(cuts.in_validation()))
    scored = run_workspace.table("scores").replace(
        scored.select("transaction_id", "is_fraud", "score", cuts.split_name())
    )
    reports = run_workspace.replace_all(
        parameters=lambda: _summarise_run(
            tables, cuts, {"c": c, "max_iterations": max_iterations}
        ),
        **_build_ranking_reports(scored, ["split_name"]),
    )
    return scored.drop("split_name").withColumn(
        "pr_auc", F.lit(reports["metrics"].first().pr_auc)
    )


def train_calibrated_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int | None = None,
    method: str = "isotonic",
) -> DataFrame:
    """Train and calibrate the boosted model, select its block threshold, and promote it to champion.

    The calibration ``method`` is isotonic or sigmoid. Metrics, curves and top feature importances are saved with
    the model version. Returns the scores and decisions for the calibration and validation splits.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    version, scored = _train_version(
        tables, workspace, load_boosting_params(workspace, trees), method
    )
    ModelRegistry(workspace).promote(version)
    return scored


def train_regularised_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int | None = None,
    l2: float = L2_PENALTY,
    min_child_weight: float = MIN_CHILD_WEIGHT,
) -> DataFrame:
    """Train boosted trees with regularised leaves and a learned default direction for missing values.

    The model is calibrated, assigned a threshold and registered under its own name. Its validation metrics are
    compared with those of the serving champion, or of a standard boosted model if there is no champion.
    The serving champion is unchanged. Returns the tree nodes.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting_params = load_boosting_params(workspace, trees)
    features = load_training_features(tables, workspace)
    registry = ModelRegistry(workspace, REGULARISED_MODEL)
    serving_registry = ModelRegistry(workspace)
    train, calibration, validation = tables.cuts.require_three_splits().splits(features)

    def fit_and_register_regularised():
        estimator = RegularisedTrees(
            boosting=asdict(boosting_params), l2=l2, minChildWeight=min_child_weight
        )
        params = {
            **asdict(boosting_params),
            "l2": l2,
            "min_child_weight": min_child_weight,
        }
        return registry.register(fit_regularised(train, calibration, estimator), params)

    def load_or_fit_reference():
        champion = serving_registry.champion_version()
        return (
            FraudModel.fit(train, calibration, boosting_params)
            if champion is None
            else serving_registry.load(champion)
        )

    version, reference_model = run_concurrently(
        spark, fit_and_register_regularised, load_or_fit_reference
    )
    model = registry.load(version)
    scored = union_with_label(
        "variant",
        plain=holdout_scores(reference_model, validation),
        regularised=holdout_scores(model, validation),
    )
    comparison = _compare_variants(stage(scored), "plain", "regularised")
    registry.folder.table(f"reports/{version}/comparison").replace(comparison)
    registry.promote(version)
    return model.trees.table


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int | None = None,
    k: int = 20,
) -> DataFrame:
    """Rank the champion's features by their share of total gain and write the top ``k`` as CSV."""
    workspace = Workspace(spark, work_dir)
    _, model = load_champion(
        InputTables(spark, data_dir), workspace, load_boosting_params(workspace, trees)
    )
    return _write_importances(workspace.within("reports"), model, k)


def run_graph_feature_experiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Compare models trained with and without graph features on the same split.

    The graph model runs its champion/challenger comparison under its own name and never replaces the serving
    champion. Returns both models' scores for every validation transaction.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting_params = load_boosting_params(workspace, trees)
    registry = ModelRegistry(workspace, GRAPH_MODEL)
    features = load_training_features(tables, workspace)
    in_validation = tables.cuts.in_validation()

    def evaluate_base_model():
        return stage(
            holdout_scores(
                fit_on_splits(features, tables.cuts, boosting_params),
                features.filter(in_validation),
            )
        )

    def evaluate_graph_model():
        graph_df = stage(graph_features(spark, data_dir))
        combined_features = features.join(graph_df, "transaction_id")
        model = fit_on_splits(combined_features, tables.cuts, boosting_params)
        return (
            graph_df,
            model,
            *challenge(registry, model, combined_features.filter(in_validation)),
        )

    base_scores, (graph_df, model, challenge_result, graph_scores) = run_concurrently(
        spark, evaluate_base_model, evaluate_graph_model
    )
    scored = union_with_label("variant", base=base_scores, graph=graph_scores)
    graph_importances = [
        entry
        for entry in model.importances()
        if entry["feature_name"] in graph_df.columns
    ]
    reports = registry.folder.within(
        f"reports/{challenge_result.challenger_version}"
    ).replace_all(
        comparison=lambda: _compare_variants(scored, "base", "graph"),
        graph_importances=lambda: records_to_df(
            spark, graph_importances, IMPORTANCE_SCHEMA
        ).selectExpr("*", "importance_rank <= 40 and importance > 0 as in_top_40"),
    )
    pr_auc = reports["comparison"].filter("metric = 'pr_auc'").first()
    return (
        base_scores.withColumnRenamed("score", "base_score")
        .join(
            graph_scores.selectExpr("transaction_id", "score as graph_score"),
            "transaction_id",
        )
        .join(graph_df, "transaction_id")
        .select(
            "transaction_id", "is_fraud", "ring_card_count", "base_score", "graph_score"
        )
        .withColumns(
            {"base_pr_auc": F.lit(pr_auc.base), "graph_pr_auc": F.lit(pr_auc.graph)}
        )
    )


def gain_over_baseline(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Train the baseline and the boosted model, and compare them on the same validation transactions.

    The boosted model is registered as a new version whose reports include the comparison and the PR AUC gain.
    The champion is unchanged regardless of the result. Returns both models' scores along with the gain.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    baseline_scores, (version, scored) = run_concurrently(
        spark,
        lambda: train_logistic_baseline(spark, data_dir, workspace.root).drop("pr_auc"),
        lambda: _train_version(
            tables, workspace, load_boosting_params(workspace, trees)
        ),
    )
    boosted_scores = scored.filter("split_name = 'validation'").withColumn(
        "score", F.col("fraud_probability")
    )
    combined_scores = union_with_label(
        "variant",
        baseline=baseline_scores,
        model=boosted_scores.select(baseline_scores.columns),
    )
    report_workspace = ModelRegistry(workspace).folder.within(f"reports/{version}")
    comparison = report_workspace.table("baseline_comparison").replace(
        _compare_variants(combined_scores, "baseline", "model")
    )
    gain = comparison.filter("metric = 'pr_auc'").selectExpr(
        "baseline as baseline_pr_auc",
        "model as model_pr_auc",
        "difference as pr_auc_gain",
        "try_divide(difference, baseline) as relative_gain",
        "difference > 0 as beats_baseline",
    )
    gain_struct = collection_literal(
        report_workspace.table("gain_over_baseline").replace(gain).first().asDict(),
        gain.schema.simpleString(),
    )
    return (
        baseline_scores.withColumnRenamed("score", "baseline_score")
        .join(
            boosted_scores.selectExpr("transaction_id", "score as model_score"),
            "transaction_id",
        )
        .select("*", *(gain_struct[name].alias(name) for name in gain.columns))
    )


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grid: Mapping[str, Sequence] = TUNING_GRID,
) -> DataFrame:
    """Grid-search hyperparameters on a time-based split of the training set and save the best for later fits.

    ``grid`` maps ``BoostingParams`` fields to candidate values. The highest average precision is selected, with
    ties broken by fewer trees, then lower depth. No model is saved. Returns every candidate's holdout scores.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    candidates = [
        BoostingParams(**dict(zip(grid, values))) for values in product(*grid.values())
    ]
    train = load_training_features(tables, workspace).filter(
        ~tables.cuts.after_training()
    )
    is_holdout = TimeCuts.two_way(RankIndex(train), TRAIN_FRACTION).in_validation()
    scores = score_candidates(
        train.filter(~is_holdout), train.filter(is_holdout), candidates
    )

    metrics = ranking.ranking_metrics(
        scores.withColumnRenamed("raw_score", "score"), ["candidate"]
    )
    pr_aucs = [
        row.pr_auc for row in sorted(metrics.select("candidate", "pr_auc").collect())
    ]
    top_candidates = (
        params
        for params, pr_auc in zip(candidates, pr_aucs)
        if not ranking.passes_promotion_gate(max(pr_aucs), pr_auc)
    )
    best_params = min(top_candidates, key=lambda params: (params.trees, params.depth))
    results = [
        {
            **asdict(params),
            "boosting": json.dumps(asdict(params)),
            "pr_auc": pr_auc,
            "is_best": params is best_params,
        }
        for params, pr_auc in zip(candidates, pr_aucs)
    ]
    schema = "depth int, trees int, boosting string, pr_auc double, is_best boolean"
    workspace.table("models/tuning/candidates").replace(
        records_to_df(spark, results, schema)
    )
    save_best_settings(workspace, best_params)
    return scores.withColumn(
        "outcome",
        collection_literal(results, f"array<struct<{schema}>>")[F.col("candidate")],
    ).selectExpr(
        *("outcome.depth as max_depth", "outcome.trees as n_trees"),
        *(
            "transaction_id",
            "is_fraud",
            "raw_score",
            "outcome.pr_auc",
            "outcome.is_best",
        ),
    )


def load_training_features(tables: InputTables, workspace: Workspace) -> DataFrame:
    """Load and validate the feature table's historical rows, computing the split cutoffs concurrently."""
    all_features, _ = run_concurrently(
        tables.spark,
        lambda: load_or_refresh_features(tables, workspace),
        lambda: tables.cuts,
    )
    features = all_features.filter("not is_new")
    require_trainable(features)
    return features


def fit_on_splits(
    features: DataFrame,
    cuts: TimeCuts,
    boosting_params: BoostingParams,
    method: str = "isotonic",
) -> FraudModel:
    train, calibration, _ = cuts.require_three_splits().splits(features)
    return FraudModel.fit(train, calibration, boosting_params, method)


def champion_version(
    tables: InputTables,
    workspace: Workspace,
    boosting_params: BoostingParams,
    model_name: str = SERVING_MODEL,
) -> int:
    """Return a model's champion version, training and promoting one if none exists."""
    registry = ModelRegistry(workspace, model_name)
    version = registry.champion_version()
    if version is None:
        version = registry.register(
            fit_on_splits(
                load_training_features(tables, workspace), tables.cuts, boosting_params
            )
        )
        registry.promote(version)
    return version


def load_champion(
    tables: InputTables,
    workspace: Workspace,
    boosting_params: BoostingParams,
    model_name: str = SERVING_MODEL,
) -> tuple[int, FraudModel]:
    """Return the ``champion_version`` and the corresponding model from the registry."""
    version = champion_version(tables, workspace, boosting_params, model_name)
    return version, ModelRegistry(workspace, model_name).load(version)


def _train_version(
    tables: InputTables,
    workspace: Workspace,
    boosting_params: BoostingParams,
    method: str = "isotonic",
) -> tuple[int, DataFrame]:
    """Fit and register a version of the serving model and write its reports.

    Returns the version and its scores for the calibration and validation splits.
    """
    registry = ModelRegistry(workspace)
    features = load_training_features(tables, workspace)
    model = fit_on_splits(features, tables.cuts, boosting_params, method)
    scored = model.score(
        filter_time_range(features, after=tables.cuts.train_end)
    ).select(
        "transaction_id",
        tables.cuts.split_name(),
        *(
            "is_fraud",
            "transaction_amt",
            "raw_score",
            "fraud_probability",
            "threshold",
            "decision",
        ),
    )
    version, scored = run_concurrently(
        tables.spark, lambda: registry.register(model), lambda: stage(scored)
    )

    group_cols = ["split_name", "score_kind"]
    stacked_scores = scored.selectExpr(
        "*",
        "stack(2, 'raw', raw_score, 'calibrated', fraud_probability) as (score_kind, score)",
    )
    calibrated_scores = stacked_scores.filter("score_kind = 'calibrated'")
    policies_expr = f"stack(3, 'threshold', threshold, 'block_none', {BLOCK_NONE}d, 'block_all', {BLOCK_ALL}d)"
    policy_scores = calibrated_scores.selectExpr(
        "* except (threshold)", f"{policies_expr} as (policy, threshold)"
    )
    report_workspace = registry.folder.within(f"reports/{version}")
    report_workspace.replace_all(
        **_build_ranking_reports(stacked_scores, group_cols),
        reliability=lambda: ranking.reliability_bins(stacked_scores, group_cols),
        cost_curve=lambda: costs.sweep_thresholds(calibrated_scores, ["split_name"]),
        costs=lambda: costs.operating_points(policy_scores, ["split_name", "policy"]),
        parameters=lambda: _summarise_run(tables, tables.cuts, asdict(model.boosting)),
    )
    _write_importances(report_workspace, model)
    return version, scored


def _build_ranking_reports(
    scored: DataFrame, group_cols: list[str]
) -> dict[str, Callable[[], DataFrame]]:
    metrics, curve = ranking.metrics_and_curve(scored, group_cols)
    return {
        "metrics": lambda: metrics,
        "precision_at_k": lambda: ranking.precision_at_budgets(scored, group_cols),
        "pr_curve": lambda: curve,
    }


def _summarise_run(
    tables: InputTables, cuts: TimeCuts, parameters: Mapping[str, float]
) -> DataFrame:
    """Return each split's row count and fraud rate, with the cutoffs and run parameters as columns."""
    split_stats = fraud_rates(tables.transactions, cuts.split_name())
    return split_stats.withColumns(
        {name: F.lit(value) for name, value in {**cuts._asdict(), **parameters}.items()}
    )


def _write_importances(
    workspace: Workspace, model: FraudModel, k: int = 20
) -> DataFrame:
    top_features = records_to_df(
        workspace.spark, model.importances()[:k], IMPORTANCE_SCHEMA
    )
    return workspace.table("feature_importance", file_format="csv").replace(
        top_features
    )


def _compare_variants(scored: DataFrame, reference: str, candidate: str) -> DataFrame:
    """Return one row per metric, with both variants' values and their ``difference`` (candidate minus reference)."""
    auc_metrics = ranking.ranking_metrics(scored, ["variant"]).unpivot(
        "variant", ["pr_auc", "roc_auc"], "metric", "value"
    )
    stack_args = ", ".join(
        f"'{metric}_at_' || alert_budget, {metric}_value"
        for metric in ("precision", "recall")
    )
    budget_metrics = ranking.precision_at_budgets(scored, ["variant"])
    metrics = auc_metrics.union(
        budget_metrics.selectExpr("variant", f"stack(2, {stack_args})")
    )
    pivoted = (
        metrics.groupBy("metric").pivot("variant", [reference, candidate]).max("value")
    )
    return pivoted.selectExpr("*", f"{candidate} - {reference} as difference")
