"""Cost model for blocking thresholds: the amount of each missed fraud plus a fixed cost per false positive.

Input DataFrames need ``score`` in [0, 1], ``is_fraud`` and ``transaction_amt``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import amount_sums, money_sum, share
from txnrisk.operators.ordered import fill_bins
from txnrisk.operators.ranking import grid_cell_sql

FALSE_BLOCK_COST = 25.0
DEFAULT_THRESHOLD = 0.08
GRID_STEPS = 500


def decision(score_col: str) -> Column:
    """Return ``block`` for scores at or above the row's ``threshold``, ``allow`` below it, and null for null scores."""
    return F.expr(
        f"case when {score_col} >= threshold then 'block' when {score_col} < threshold then 'allow' end as decision"
    )


def sweep_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    false_block_cost: float = FALSE_BLOCK_COST,
    n_steps: int = GRID_STEPS,
) -> DataFrame:
    """Compute the cost at ``n_steps + 1`` evenly spaced thresholds from 0 to 1 in a single pass.

    ``cost_block_none`` is the group's total fraud amount and is constant within the group.
    """
    bins = scored_df.groupBy(
        *group_cols, F.expr(f"{grid_cell_sql(n_steps)} as grid_no")
    ).agg(
        *amount_sums("if(is_fraud = 1, transaction_amt, 0)"),
        F.expr("count_if(is_fraud = 0) as n_legitimate"),
    )
    grid_window = Window.partitionBy(*group_cols).orderBy("grid_no")

    def sum_over_frame(name, start, end):
        return F.coalesce(
            F.sum(name).over(grid_window.rowsBetween(start, end)), F.lit(0)
        )

    def sum_fraud_amount(start, end):
        return sum_over_frame("amount", start, end).cast("double") + sum_over_frame(
            "rest", start, end
        )

    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    missed_amount = sum_fraud_amount(*preceding_frame)
    n_false_blocks = sum_over_frame("n_legitimate", *full_frame) - sum_over_frame(
        "n_legitimate", *preceding_frame
    )
    return fill_bins(bins, group_cols, "grid_no", n_steps + 1).select(
        *group_cols,
        "grid_no",
        (F.col("grid_no") * (1 / n_steps)).alias("threshold"),
        missed_amount.alias("missed_fraud_amount"),
        n_false_blocks.alias("n_false_blocks"),
        (missed_amount + n_false_blocks * false_block_cost).alias("total_cost"),
        sum_fraud_amount(*full_frame).alias("cost_block_none"),
    )


def select_min_cost_threshold(
    sweep_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum-cost row per group, adding ``cost_block_all``. Ties resolve to the lowest threshold."""
    row_struct = F.struct(
        *(name for name in sweep_df.columns if name not in group_cols)
    )
    return (
        sweep_df.groupBy(*group_cols)
        .agg(
            F.min_by(row_struct, F.struct(F.round("total_cost", 4), "grid_no")).alias(
                "_cheapest"
            ),
            F.min_by("total_cost", "grid_no").alias("cost_block_all"),
        )
        .select(*group_cols, "_cheapest.*", "cost_block_all")
    )


def operating_points(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    false_block_cost: float = FALSE_BLOCK_COST,
) -> DataFrame:
    """Compute block rate, confusion counts, precision, recall and cost using each row's ``threshold``."""
    is_blocked = F.col("score") >= F.col("threshold")
    is_fraud = F.col("is_fraud") == 1
    caught_amount, missed_amount = (
        money_sum(f"if(is_fraud = 1 and score {op} threshold, transaction_amt, 0)")
        for op in (">=", "<")
    )
    tp = F.count_if(is_blocked & is_fraud)
    fp = F.count_if(is_blocked & ~is_fraud)
    fn = F.count_if(~is_blocked & is_fraud)
    return scored_df.groupBy(*group_cols, "threshold").agg(
        F.count_if(is_blocked).alias("n_blocked"),
        share(F.count_if(is_blocked), F.count("*")).alias("block_rate"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        share(tp, tp + fp).alias("precision_value"),
        share(tp, tp + fn).alias("recall_value"),
        share(caught_amount, caught_amount + missed_amount).alias(
            "fraud_amount_recall"
        ),
        (missed_amount + fp * false_block_cost).alias("total_cost"),
    )
