"""Ranking and calibration metrics for fraud scores.

The metric functions take a DataFrame with ``score`` and ``is_fraud`` plus the grouping columns ``by``, so any number
of models, weeks or segments can be evaluated in one job. Rows are aggregated by distinct score before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import share
from txnrisk.operators.ordered import fill_bins, with_running_aggregates, top_per_group
from txnrisk.operators.skew import lookup_join, stage_if_large
from txnrisk.sources.scratch import stage

ALERT_BUDGETS = (100, 500, 1000, 2000, 5000)
SATURATED_SCORE = 0.999

# Average precision: the precision at each score, weighted by its fraud count. This is not the trapezoidal area.
PR_AUC = "coalesce(try_divide(sum(frauds * try_divide(n_caught, n_flagged)), sum(frauds)), 0d)"
# For each legitimate row, count the frauds with a higher score plus half of those with the same score.
ROC_AUC = "try_divide(sum((n - frauds) * (n_caught - frauds / 2)), double(sum(frauds)) * sum(n - frauds))"

# Differences in average precision below this tolerance are treated as rounding error.
TIE_TOLERANCE = 1e-12


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], **totals: str
) -> DataFrame:
    """Add the cumulative row and fraud counts at or above each ``score``."""
    return with_running_aggregates(
        stage_if_large(counts.withColumn("_descending", -F.col("score"))),
        by,
        ["_descending"],
        sums={"n_flagged": "n", "n_caught": "frauds"},
        totals=totals,
    )


def _count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, "score").agg(
        F.expr("count(*) as n_scored"),
        F.expr("count(is_fraud) as n"),
        F.expr("count_if(is_fraud = 1) as frauds"),
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return _compute_pr_curve(
        _with_cumulative_counts(_count_by_score(scored, by), by, all_frauds="frauds"),
        by,
    )


def ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact average precision, ROC-AUC, lift, Brier score and saturation.

    Unlabeled rows are counted only in ``n_scored``.
    """
    return _aggregate_metrics(
        _with_cumulative_counts(_count_by_score(scored, by), by), by
    )


def metrics_and_curve(
    scored: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return ``ranking_metrics`` and ``precision_recall_curve``, aggregating and sorting the scores only once."""
    ranked = stage(
        _with_cumulative_counts(_count_by_score(scored, by), by, all_frauds="frauds")
    )
    return _aggregate_metrics(ranked, by), _compute_pr_curve(ranked, by)


def _compute_pr_curve(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranked.select(
        *by,
        "score",
        "n_flagged",
        "n_caught",
        share("n_caught", "n_flagged").alias("precision_value"),
        share("n_caught", "all_frauds").alias("recall_value"),
    )


def _aggregate_metrics(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        ranked.groupBy(*by)
        .agg(
            F.expr("sum(n_scored) as n_scored"),
            F.expr("sum(n) as n_rows"),
            F.expr("sum(frauds) as n_fraud"),
            F.expr("try_divide(sum(frauds), sum(n)) as base_rate"),
            F.expr(f"if(sum(n) > 0, {PR_AUC}, null) as pr_auc"),
            F.expr(
                f"try_divide({PR_AUC}, try_divide(sum(frauds), sum(n))) as lift_over_base"
            ),
            F.expr(f"{ROC_AUC} as roc_auc"),
            F.expr(
                "try_divide(sum(frauds * pow(1 - score, 2) + (n - frauds) * pow(score, 2)), sum(n)) as brier_score"
            ),
            F.expr(f"sum(if(score >= {SATURATED_SCORE}d, n, 0)) as n_saturated"),
        )
        .withColumn("saturated_share", F.try_divide("n_saturated", "n_rows"))
    )


def binned_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.01,
    bins_per_logit: int = 1000,
) -> DataFrame:
    """Approximate average precision and ROC-AUC within ``tolerance`` from a histogram of score log-odds.

    The histogram stays small regardless of score cardinality and has the highest resolution near 0 and 1. It
    also provides an error bound; groups whose scores are concentrated in too few bins fall back to exact metrics.
    """
    log_odds = "case when score <= 0 then -1000 when score >= 1 then 1000 else ln(score) - log1p(-score) end"
    bins = scored.groupBy(
        *by, F.expr(f"floor({log_odds} * {bins_per_logit}) as _bin")
    ).agg(
        F.expr("count(*) as n"),
        F.expr("count_if(is_fraud = 1) as frauds"),
        F.expr("min(score) != max(score) as is_mixed"),
    )
    # Precision bounds: in a bin with different scores, the frauds could all rank first or all rank last.
    max_precision = "n_caught / (n_flagged - n + frauds)"
    min_precision = "(n_caught - frauds + 1) / (n_flagged - frauds + 1)"
    estimates = stage(
        _with_cumulative_counts(bins.withColumnRenamed("_bin", "score"), by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(frauds) as n_fraud"),
            F.expr(f"{PR_AUC} as pr_auc"),
            F.expr(f"{ROC_AUC} as roc_auc"),
            F.expr(
                f"sum(if(is_mixed and frauds > 0, frauds * ({max_precision} - {min_precision}), 0)) <= {tolerance}d * sum(frauds) and "
                f"sum(if(is_mixed, frauds / 2 * (n - frauds), 0)) <= {tolerance}d * sum(frauds) * sum(n - frauds)"
            ).alias("is_close"),
        )
    )
    columns = [*by, "n_rows", "n_fraud", "pr_auc", "roc_auc"]
    approx_metrics = estimates.filter("is_close").select(columns)
    fallback_groups = estimates.filter("not is_close").select(*by)
    if fallback_groups.isEmpty():
        return approx_metrics
    return approx_metrics.unionByName(
        ranking_metrics(
            lookup_join(scored, fallback_groups, by, "left_semi"), by
        ).select(columns)
    )


def precision_at_budgets(
    scored: DataFrame, by: Sequence[str], budgets: Sequence[int] = ALERT_BUDGETS
) -> DataFrame:
    """Compute precision and recall at k for each alert budget. Ties are broken by ascending transaction id."""
    scored = stage_if_large(scored.select(*by, "transaction_id", "score", "is_fraud"))
    alerts = top_per_group(
        scored, by, [F.desc("score"), "transaction_id"], max(budgets), "_rank"
    )
    fraud_counts = scored.groupBy(*by).agg(
        F.expr("count_if(is_fraud = 1) as all_frauds")
    )
    return (
        alerts.unionByName(fraud_counts, allowMissingColumns=True)
        .withColumn("alert_budget", F.explode(F.lit(list(budgets))))
        .groupBy(*by, "alert_budget")
        .agg(
            F.expr("count_if(_rank <= alert_budget) as n_alerts"),
            F.expr("count_if(_rank <= alert_budget and is_fraud = 1) as n_caught"),
            F.expr("max(all_frauds) as all_frauds"),
        )
        .withColumn("precision_value", share("n_caught", "n_alerts"))
        .withColumn("recall_value", share("n_caught", "all_frauds"))
        .drop("all_frauds")
    )


def reliability_bins(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate in equal-width bins, including empty bins."""
    bins = scored.groupBy(
        *by, F.expr(f"least({grid_cell_sql(n_bins)}, {n_bins - 1}) as bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("is_fraud").alias("observed_rate"),
    )
    row_share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
    return (
        fill_bins(bins, by, "bin_no", n_bins)
        .fillna(0, "n_rows")
        .select(
            *by,
            "bin_no",
            "n_rows",
            row_share.alias("row_share"),
            "mean_score",
            "observed_rate",
        )
    )


def grid_cell_sql(n_steps: int) -> str:
    """Return SQL for the largest i in 0..``n_steps`` with ``i * (1 / n_steps) <= score`` in double precision."""
    nearest = f"int(rint(score * {n_steps}))"
    return f"({nearest} - if({nearest} * {1 / n_steps!r}d > score, 1, 0))"


def passes_promotion_gate(challenger, champion, margin: float = 0.0):
    """Check that the challenger's average precision exceeds the champion's by more than ``margin``.

    Accepts numbers or columns. A tie does not pass.
    """
    return challenger > champion + margin + TIE_TOLERANCE
