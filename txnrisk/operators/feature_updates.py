"""Incrementally update a feature table with new transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_card_id
from txnrisk.operators.skew import lookup_join, exclude_existing_keys
from txnrisk.operators.splits import filter_time_range
from txnrisk.operators.velocity import VELOCITY_FEATURES, features_since
from txnrisk.schema import MESSAGE_FIELDS
from txnrisk.sources.scratch import stage


def compute_feature_upserts(features: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the rows to upsert into the ``features`` table so that it includes ``transactions``.

    Transactions already in the table are ignored. Features are computed on a narrow projection of the affected
    cards' histories only, starting at each card's earliest new transaction. An existing row is rewritten, with all
    its columns, only if a new transaction precedes it.
    """
    new_df = with_card_id(
        stage(
            exclude_existing_keys(
                transactions.select(*MESSAGE_FIELDS), features, ["transaction_id"]
            )
        )
    )
    fields = [name for name in MESSAGE_FIELDS if name in features.columns]
    existing_df = features.selectExpr(
        *fields, "card_id", "card_txn_count_prior as _stored_prior"
    )
    start_times = stage(
        new_df.groupBy("card_id").agg(F.min("transaction_dt").alias("_since"))
    )
    card_histories = lookup_join(
        existing_df.unionByName(new_df, allowMissingColumns=True),
        start_times,
        ["card_id"],
        "inner",
    )
    recomputed_df = features_since(card_histories, F.col("_since"))
    changed_df = stage(
        recomputed_df.filter("_stored_prior is distinct from card_txn_count_prior")
    )

    updates = changed_df.filter("_stored_prior is not null")
    inserts = changed_df.filter("_stored_prior is null").withColumn(
        "is_new", F.lit(True)
    )
    min_dt, max_dt = updates.selectExpr(
        "min(transaction_dt)", "max(transaction_dt)"
    ).first()
    stale_df = (
        features.limit(0)
        if min_dt is None
        else filter_time_range(features, min_dt - 1, max_dt)
    ).drop(*VELOCITY_FEATURES)
    updated_df = stale_df.join(
        updates.select("transaction_id", *VELOCITY_FEATURES), "transaction_id"
    )
    return updated_df.unionByName(inserts, allowMissingColumns=True).to(features.schema)
