"""Model evaluation and decisioning jobs based on logged scores."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import fill_missing_category, period_no, with_card_id
from txnrisk.functions.literals import records_to_df
from txnrisk.models.calibration import METHODS, CalibrationMap, fraud_rate_by_score
from txnrisk.operators import costs, ranking
from txnrisk.operators.labels import with_matured_labels
from txnrisk.operators.ordered import top_per_group
from txnrisk.operators.sharing import sharing_counts
from txnrisk.operators.skew import lookup_join, stage_if_large
from txnrisk.operators.velocity import velocity_features
from txnrisk.schema import DAY, WEEK
from txnrisk.session import run_concurrently
from txnrisk.sources.score_log import (
    get_champion_scores,
    champion_version,
    join_scores_to_transactions,
    with_thresholds,
)
from txnrisk.sources.scratch import stage
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace

BY_VERSION = ("model_version",)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve on the validation period."""
    return ranking.precision_recall_curve(
        _read_validation_scores(InputTables(spark, data_dir)), BY_VERSION
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's validation metrics: average precision, ROC-AUC, lift, Brier score and saturation."""
    return ranking.ranking_metrics(
        _read_validation_scores(InputTables(spark, data_dir)), BY_VERSION
    ).drop("n_scored")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation precision and recall at fixed alert budgets."""
    return ranking.precision_at_budgets(
        _read_validation_scores(InputTables(spark, data_dir)), BY_VERSION
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed fraud rates on validation, in ten score bins."""
    return ranking.reliability_bins(
        _read_validation_scores(InputTables(spark, data_dir)), BY_VERSION
    )


def cost_curve(
    spark: SparkSession, data_dir: str, false_block_cost: float = costs.FALSE_BLOCK_COST
) -> DataFrame:
    """Compute each model's validation cost at 501 block thresholds."""
    scored = _read_validation_scores(InputTables(spark, data_dir))
    return costs.sweep_thresholds(scored, BY_VERSION, false_block_cost).drop(
        "cost_block_none"
    )


def best_threshold(
    spark: SparkSession, data_dir: str, false_block_cost: float = costs.FALSE_BLOCK_COST
) -> DataFrame:
    """Select each model's minimum-cost threshold on the calibration period, and report its validation cost."""
    tables = InputTables(spark, data_dir)
    scored = _read_scores(tables, tables.cuts.after_training()).select(
        "*", tables.cuts.split_name()
    )
    sweeps = costs.sweep_thresholds(
        scored, [*BY_VERSION, "split_name"], false_block_cost
    )
    validation_cost = F.expr("max(if(split_name = 'validation', total_cost, null))")
    sweeps = sweeps.withColumn(
        "validation_cost",
        validation_cost.over(Window.partitionBy(*BY_VERSION, "grid_no")),
    )
    return (
        costs.select_min_cost_threshold(
            sweeps.filter("split_name = 'calibration'"), BY_VERSION
        )
        .withColumnRenamed("total_cost", "cost_at_threshold")
        .select(
            *BY_VERSION,
            "threshold",
            "cost_at_threshold",
            "cost_block_none",
            "cost_block_all",
            "validation_cost",
        )
    )


def operating_point(
    spark: SparkSession, data_dir: str, false_block_cost: float = costs.FALSE_BLOCK_COST
) -> DataFrame:
    """Report each model's validation block rate, classification metrics and cost at its registered threshold."""
    tables = InputTables(spark, data_dir)
    scored = with_thresholds(
        _read_validation_scores(tables), tables.read("model_versions")
    )
    return costs.operating_points(scored, BY_VERSION, false_block_cost)


def block_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every logged score to an allow or block decision using its model's registered threshold."""
    tables = InputTables(spark, data_dir)
    scores = (
        tables.read("model_scores")
        .select("model_version", "transaction_id", "score")
        .distinct()
    )
    return with_thresholds(scores, tables.read("model_versions")).select(
        "*", costs.decision("score")
    )


def segment_score_report(
    spark: SparkSession, data_dir: str, threshold: float = costs.DEFAULT_THRESHOLD
) -> DataFrame:
    """Report each model's validation metrics and cost, segmented by product and presence of identity data."""
    tables = InputTables(spark, data_dir)
    validation = tables.joined.filter(tables.cuts.in_validation()).select(
        "transaction_id",
        "is_fraud",
        "transaction_amt",
        "has_identity",
        fill_missing_category("product_cd").alias("product_cd"),
    )
    scored = stage_if_large(
        join_scores_to_transactions(tables.read("model_scores"), validation)
    )
    group_keys = [*BY_VERSION, "product_cd", "has_identity"]
    segment_costs = costs.operating_points(
        scored.withColumn("threshold", F.lit(threshold)), group_keys
    )
    metrics = ranking.ranking_metrics(scored, group_keys)
    return metrics.join(segment_costs, group_keys).select(
        *group_keys, "n_rows", "n_fraud", "pr_auc", "roc_auc", "total_cost"
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Estimate average precision and ROC-AUC over each model's entire log, from a histogram of its scores."""
    scored = _read_scores(InputTables(spark, data_dir), in_period=F.lit(True))
    estimates = ranking.binned_ranking_metrics(scored, BY_VERSION, tolerance)
    return estimates.withColumnsRenamed(
        {"pr_auc": "approx_pr_auc", "roc_auc": "approx_roc_auc"}
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibrator per model on the calibration period, and apply it to the validation scores.

    Also writes the calibration maps and the Brier scores before and after calibration.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir).within("calibration")
    version_col = F.col("model_version")
    calibrators = _fit_each_version(_calibration_rates(tables), "isotonic")
    knots = [
        {"model_version": version, "score": x, "calibrated_score": y}
        for version in calibrators
        for x, y in zip(*calibrators[version])
    ]
    validation = _read_validation_scores(tables).filter(
        version_col.isin(list(calibrators))
    )
    calibrated = workspace.replace_all(
        scores=lambda: validation.withColumn(
            "calibrated_score", _calibrated_score(calibrators)
        ),
        maps=lambda: records_to_df(
            spark, knots, "model_version bigint, score double, calibrated_score double"
        ),
    )["scores"]
    workspace.table("brier").replace(
        calibrated.groupBy(version_col).agg(
            F.expr("avg(pow(score - is_fraud, 2)) as brier_before"),
            F.expr("avg(pow(calibrated_score - is_fraud, 2)) as brier_after"),
        )
    )
    return calibrated.select(version_col, "transaction_id", "score", "calibrated_score")


def compare_calibration_methods(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit isotonic and sigmoid calibrators to each model's logged scores, and compare their validation Brier scores.

    Also writes both calibration maps per version, as the ``method`` and ``fitted`` JSON that ``CalibratorModel`` takes.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, work_dir).within("calibration/methods")
    rates = _calibration_rates(tables)
    calibrators = dict(
        zip(
            METHODS,
            run_concurrently(
                spark,
                *(partial(_fit_each_version, rates, method) for method in METHODS),
            ),
        )
    )
    map_records = [
        {
            "model_version": version,
            "method": method,
            "fitted": json.dumps(calibrator._asdict()),
        }
        for method in METHODS
        for version, calibrator in calibrators[method].items()
    ]
    scores = {"raw": F.col("score")} | {
        method: _calibrated_score(calibrators[method]) for method in METHODS
    }
    brier_exprs = (
        F.avg((score - F.col("is_fraud")) ** 2).alias(f"brier_{name}")
        for name, score in scores.items()
    )
    metrics = (
        _read_validation_scores(tables)
        .groupBy(*BY_VERSION)
        .agg(F.count("*").alias("n_validation"), *brier_exprs)
    )

    sigmoid_params = [
        {"model_version": version, **calibrator._asdict()}
        for version, calibrator in calibrators["sigmoid"].items()
    ]
    comparison = (
        rates.groupBy(*BY_VERSION)
        .agg(F.sum("n_rows").alias("n_calibration"))
        .join(
            records_to_df(
                spark,
                sigmoid_params,
                "model_version bigint, slope double, intercept double",
            ),
            "model_version",
        )
        .join(metrics, "model_version", "left")
        .fillna(0, "n_validation")
        .select(
            "model_version",
            "n_calibration",
            "n_validation",
            "slope",
            "intercept",
            *(f"brier_{s}" for s in scores),
        )
    )
    return workspace.replace_all(
        comparison=lambda: comparison,
        maps=lambda: records_to_df(
            spark, map_records, "model_version bigint, method string, fitted string"
        ),
    )["comparison"]


def champion_challenger(
    spark: SparkSession, data_dir: str, margin: float = 0.0
) -> DataFrame:
    """Determine which versions beat the champion's PR-AUC on the holdout transactions that both have scored."""
    tables = InputTables(spark, data_dir)
    champion = champion_version(tables.read("model_versions"))
    scored = stage_if_large(_read_scores(tables, tables.cuts.in_holdout()))
    if champion is None:
        scores_by_role = scored.withColumn("role", F.lit("challenger"))
    else:
        champion_scores = scored.filter(F.col("model_version") == champion).selectExpr(
            "transaction_id", "score as defence"
        )
        scores_by_role = (
            scored.filter(F.col("model_version") != champion)
            .join(champion_scores, "transaction_id", "left")
            .selectExpr(
                "model_version",
                "if(defence is null, null, is_fraud) as is_fraud",
                "stack(2, 'challenger', score, 'champion', coalesce(defence, 0d)) as (role, score)",
            )
        )
    challenger_pr_auc, champion_pr_auc = (
        F.expr(f"max(if(role = '{role}', coalesce(pr_auc, 0d), null))")
        for role in ("challenger", "champion")
    )
    return (
        ranking.ranking_metrics(scores_by_role, [*BY_VERSION, "role"])
        .groupBy(*BY_VERSION)
        .agg(
            F.lit(champion).cast("bigint").alias("champion_version"),
            F.max("n_rows").alias("n_rows"),
            challenger_pr_auc.alias("challenger_pr_auc"),
            champion_pr_auc.alias("champion_pr_auc"),
            F.coalesce(
                ranking.passes_promotion_gate(
                    challenger_pr_auc, champion_pr_auc, margin
                ),
                F.lit(True),
            ).alias("promoted"),
        )
    )


def weekly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics to track model decay, using only labels available as of the latest transaction."""
    tables = InputTables(spark, data_dir)
    [as_of_dt] = tables.transactions.agg(F.max("transaction_dt")).first()
    txn_weeks = tables.transactions.select(
        "transaction_id", period_no(WEEK).alias("week_no")
    )
    scored = join_scores_to_transactions(tables.read("model_scores"), txn_weeks)
    labelled_scores = with_matured_labels(
        scored, tables.read("label_arrivals"), as_of_dt, "left"
    )
    return ranking.ranking_metrics(
        labelled_scores, [*BY_VERSION, "week_no"]
    ).selectExpr(
        *BY_VERSION,
        "week_no",
        "n_scored",
        "n_rows as n_labelled",
        "n_fraud",
        "pr_auc",
        "brier_score",
    )


def daily_alert_queue(
    spark: SparkSession, data_dir: str, alerts_per_day: int = 100
) -> DataFrame:
    """Return each day's top transactions by champion score, with card and device context for analyst review.

    Context is computed from the full history of only the cards and devices that have an alert.
    """
    tables = InputTables(spark, data_dir)
    events = stage_if_large(with_card_id(tables.events()))
    scored = get_champion_scores(
        tables.read("model_scores"), tables.read("model_versions")
    ).join(events, "transaction_id")
    scored = scored.withColumn("day_no", period_no(DAY))
    alerts = stage(
        top_per_group(
            scored,
            ["day_no"],
            [F.desc("score"), "transaction_id"],
            alerts_per_day,
            "alert_rank",
        )
    )

    def get_history(key):
        return lookup_join(events, alerts.select(key).distinct(), [key], "left_semi")

    card_context = velocity_features(get_history("card_id")).select(
        "transaction_id", "card_txn_count_24h", "new_device"
    )
    device_context = sharing_counts(get_history("device_info").drop("addr1")).select(
        "transaction_id", "device_n_cards"
    )
    return (
        alerts.join(card_context, "transaction_id")
        .join(device_context, "transaction_id", "left")
        .select(
            *(
                "day_no",
                "alert_rank",
                "transaction_id",
                "score",
                "transaction_amt",
                "card_id",
            ),
            *("card_txn_count_24h", "new_device", "device_n_cards"),
        )
    )


def _read_scores(tables: InputTables, in_period: Column) -> DataFrame:
    transactions = tables.transactions.select(
        "transaction_id", "transaction_dt", "is_fraud", "transaction_amt"
    )
    return join_scores_to_transactions(
        tables.read("model_scores"), transactions.filter(in_period)
    )


def _read_validation_scores(tables: InputTables) -> DataFrame:
    return _read_scores(tables, tables.cuts.in_validation())


def _calibration_rates(tables: InputTables) -> DataFrame:
    in_calibration = tables.cuts.after_training() & ~tables.cuts.in_validation()
    return stage(fraud_rate_by_score(_read_scores(tables, in_calibration), *BY_VERSION))


def _fit_each_version(rates: DataFrame, method: str) -> dict[int, CalibrationMap]:
    versions = [
        row.model_version for row in rates.select(*BY_VERSION).distinct().collect()
    ]
    fit_tasks = (
        partial(METHODS[method].fit, rates.filter(F.col("model_version") == version))
        for version in versions
    )
    return dict(zip(versions, run_concurrently(rates.sparkSession, *fit_tasks)))


def _calibrated_score(calibrators: Mapping[int, CalibrationMap]) -> Column:
    """Calibrate ``score`` with the map for the row's model version, or return null if that version has no map."""
    branches = (
        F.when(F.col("model_version") == version, calibrator.apply(F.col("score")))
        for version, calibrator in calibrators.items()
    )
    return F.coalesce(*branches, F.lit(None).cast("double"))
