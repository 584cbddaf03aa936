"""Jobs that split the transaction history by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.literals import records_to_df
from txnrisk.operators.sampling import earliest
from txnrisk.operators.splits import TimeCuts
from txnrisk.schema import HISTORY_FRACTION, TRAIN_FRACTION
from txnrisk.sources.tables import InputTables


def time_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact transaction time deciles used as split, holdout and state cutoffs."""
    times = InputTables(spark, data_dir).times
    percentiles = range(10, 100, 10) if times.n_rows else ()
    cutoffs = times.at_positions(
        [times.lower_position(pct / 100) for pct in percentiles]
    )
    records = [
        {
            "pct": pct,
            "cut_dt": cutoff.value,
            "n_before": cutoff.n_before,
            "n_at_cut": cutoff.n_equal,
        }
        for pct, cutoff in zip(percentiles, cutoffs)
    ]
    return records_to_df(
        spark, records, "pct int, cut_dt bigint, n_before bigint, n_at_cut bigint"
    )


def time_split_summary(
    spark: SparkSession, data_dir: str, fraction: float = HISTORY_FRACTION
) -> DataFrame:
    """Split the history by time into training and validation sets, and return summary statistics for each."""
    tables = InputTables(spark, data_dir)
    return tables.transactions.groupBy(
        TimeCuts.two_way(tables.times, fraction).split_name()
    ).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") / tables.times.n_rows).alias("row_share"),
        F.avg("is_fraud").alias("fraud_rate"),
        F.min("transaction_dt").alias("min_dt"),
        F.max("transaction_dt").alias("max_dt"),
    )


def time_split_three_way(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    history_fraction: float = HISTORY_FRACTION,
) -> DataFrame:
    """Assign each transaction to the training, calibration or validation split by transaction time."""
    tables = InputTables(spark, data_dir)
    cutoffs = TimeCuts.of(
        tables.times, train_fraction, history_fraction
    ).require_three_splits()
    return tables.transactions.select(
        "transaction_id", "transaction_dt", "is_fraud", cutoffs.split_name()
    )


def earliest_transactions(
    spark: SparkSession, data_dir: str, n: int = 50_000
) -> DataFrame:
    """Select the earliest ``n`` transactions for replay."""
    tables = InputTables(spark, data_dir)
    return earliest(tables.events(), n, tables.times).selectExpr(
        "transaction_id",
        "bigint(replay_position) as replay_position",
        "* except (transaction_id, replay_position)",
    )
