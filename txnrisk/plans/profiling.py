"""Data profiling jobs for the labelled transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import profile
from txnrisk.plans.ingestion import require_valid_history
from txnrisk.schema import DAY, HISTORY_FRACTION
from txnrisk.sources.tables import InputTables
from txnrisk.sources.workspace import Workspace


def profile_training_data(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the history, write all profiling reports, and return their summary statistics."""
    tables = InputTables(spark, data_dir)
    require_valid_history(tables)
    reports = (
        Workspace(spark, work_dir)
        .within("reports/profile")
        .replace_all(
            missingness=lambda: profile.missing_shares(
                tables.transactions, tables.identities
            ),
            daily_fraud_rate=lambda: profile.daily_rates(tables.transactions),
            identity=lambda: profile.identity_signal(tables.joined),
            amounts=lambda: profile.amount_statistics(tables.transactions),
            amount_histogram=lambda: profile.amount_bins(tables.transactions),
            segments=lambda: profile.segment_rates(tables.joined),
            devices=lambda: profile.busiest_devices(tables.events("is_fraud")),
            class_balance=lambda: profile.class_weights(tables.transactions),
        )
    )
    first_dt, split_dt, last_dt = tables.times.lower(0.0, HISTORY_FRACTION, 1.0)
    return reports["daily_fraud_rate"].select(
        F.expr("sum(n_rows) as n_rows"),
        F.lit(len(tables.joined.columns)).alias("n_columns"),
        F.expr("sum(n_fraud) as n_fraud"),
        F.expr("max(overall_rate) as fraud_rate"),
        F.lit(reports["identity"].first().match_rate).alias("identity_match_rate"),
        F.lit(first_dt).cast("bigint").alias("min_dt"),
        F.lit(last_dt).cast("bigint").alias("max_dt"),
        F.lit((last_dt - first_dt) / DAY).alias("span_days"),
        F.lit(split_dt / DAY).alias("split_day"),
        F.expr("min(fraud_rate) as daily_rate_min"),
        F.expr("max(fraud_rate) as daily_rate_max"),
        F.expr("stddev_samp(fraud_rate) as daily_rate_stddev"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the resulting class weights for both models."""
    return profile.class_weights(InputTables(spark, data_dir).transactions)


def missingness_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate for each block of related columns in the joined history."""
    tables = InputTables(spark, data_dir)
    return profile.missing_shares(tables.transactions, tables.identities)


def fraud_rate_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rates of transactions with and without identity data."""
    return profile.identity_signal(InputTables(spark, data_dir).joined)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate by device type, product, card network and funding type."""
    return profile.segment_rates(InputTables(spark, data_dir).joined)


def top_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` devices by transaction count with their fraud rates; null devices form one group."""
    return profile.busiest_devices(InputTables(spark, data_dir).events("is_fraud"), k)


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for transaction amounts, overall and per label."""
    return profile.amount_statistics(InputTables(spark, data_dir).transactions)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two 80-bin amount histograms, one capped at 1,000 and one on a log scale."""
    return profile.amount_bins(InputTables(spark, data_dir).transactions)


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and fraud rate, alongside the overall rate."""
    return profile.daily_rates(InputTables(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by week and product in one pass, to track shifts in spending."""
    return profile.weekly_amount_sketch(InputTables(spark, data_dir).transactions)


def approx_shared_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per device and address in one pass, to detect hub nodes before the graph jobs run."""
    return profile.shared_card_sketch(InputTables(spark, data_dir).events())
