"""Join transactions to their optional identity rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.skew import prevent_broadcast_if_large


def join_identities(transactions: DataFrame, identities: DataFrame | None) -> DataFrame:
    """Left join the identity columns and add ``has_identity``, which is 1 for any match, even an all-null one."""
    if identities is None:
        return transactions.withColumn("has_identity", F.lit(0))
    flagged_identities = prevent_broadcast_if_large(
        identities.withColumn("has_identity", F.lit(1))
    )
    joined_df = transactions.join(flagged_identities, "transaction_id", "left")
    return joined_df.withColumn("has_identity", F.coalesce("has_identity", F.lit(0)))
