"""Data quality checks that a table must pass before it is used for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.schema import REQUIRED_COLUMNS, DataError


def compute_quality_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, time range and data quality violation counts for each group of transactions."""
    has_identity_sql = "has_identity" if "has_identity" in df.columns else "0"
    stats_by_id = df.groupBy(*by, "transaction_id").agg(
        F.expr("count(*) as n_rows"),
        F.expr("count_if(is_fraud = 1) as n_fraud"),
        F.expr(f"sum({has_identity_sql}) as n_with_identity"),
        F.expr("count_if(is_fraud not in (0, 1)) as n_bad_labels"),
        F.expr("count_if(is_fraud is null) as n_null_labels"),
        F.expr("count_if(transaction_dt is null) as n_null_times"),
        F.expr("min(transaction_dt) as min_dt"),
        F.expr("max(transaction_dt) as max_dt"),
    )
    return stats_by_id.groupBy(*by).agg(
        *(
            F.sum(name).alias(name)
            for name in stats_by_id.columns
            if name.startswith("n_")
        ),
        F.expr("count_if(n_rows > 1) as n_repeated_ids"),
        F.expr("min(min_dt) as min_dt"),
        F.expr("max(max_dt) as max_dt"),
    )


def verdict(has_missing_column: Column) -> Column:
    """Return the first failed check for a row of ``compute_quality_stats``, or ``ok`` if all pass."""
    return (
        F.when(F.coalesce("n_rows", F.lit(0)) == 0, "empty")
        .when(has_missing_column, "missing_column")
        .when(F.col("n_bad_labels") > 0, "bad_label")
        .when(F.col("n_null_labels") > 0, "null_label")
        .when(F.col("n_null_times") > 0, "null_time")
        .when(F.col("n_repeated_ids") > 0, "duplicate_id")
        .otherwise("ok")
    )


def require_trainable(df: DataFrame) -> Row:
    """Return the table's ``compute_quality_stats`` row, or raise ``DataError`` if it fails a check."""
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in df.columns]
    if missing_cols:
        raise DataError(f"transactions rejected: missing_column {missing_cols}")
    summary = (
        compute_quality_stats(df).withColumn("verdict", verdict(F.lit(False))).first()
    )
    if summary.verdict != "ok":
        raise DataError(f"transactions rejected: {summary.verdict} {summary.asDict()}")
    return summary


def require_unique_ids(identities: DataFrame | None) -> None:
    """Raise ``DataError`` if the identity table has duplicate transaction ids, which would fan out the join."""
    if identities is None:
        return
    duplicate = identities.groupBy("transaction_id").count().filter("count > 1").first()
    if duplicate:
        raise DataError(
            f"identities rejected: duplicate_id, such as {duplicate.transaction_id}"
        )
