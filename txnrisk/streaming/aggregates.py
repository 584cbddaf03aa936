"""Streaming aggregations whose results are independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordered import latest_per_key
from txnrisk.sources.messages import decode_messages
from txnrisk.sources.workspace import Workspace
from txnrisk.streaming.consumer import Consumer


class Upserter(Consumer):
    """Upserts the output of a streaming aggregation into a table, keeping the latest row per key."""

    output_mode = "update"

    def __init__(self, workspace: Workspace, keys: Sequence[str]):
        super().__init__(workspace)
        self._table = workspace.table(
            "rows", fold=lambda df: latest_per_key(df, keys, ["batch_no"])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")


def join_messages_with_labels(
    messages_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join each transaction's first message with its latest label, regardless of arrival order.

    A stream-stream join only supports append mode and would need a bound on the label delay. Aggregating the union
    of both streams by transaction lets corrections replace labels and keeps one small state row per transaction.
    """
    valid_df = decode_messages(messages_df).filter("is_valid")
    combined_df = valid_df.select(
        "transaction_id", "message_id", "transaction_dt", "transaction_amt"
    ).unionByName(labels_df.filter("is_fraud is not null"), allowMissingColumns=True)
    return (
        combined_df.groupBy("transaction_id")
        .agg(
            F.expr("min_by(transaction_dt, message_id) as transaction_dt"),
            F.expr("min_by(transaction_amt, message_id) as transaction_amt"),
            F.expr("max(label_available_dt) as label_available_dt"),
            F.expr("max(if(is_fraud = 1, label_available_dt, null)) as last_fraud_dt"),
        )
        .filter("transaction_dt is not null and label_available_dt is not null")
        .selectExpr(
            "transaction_id",
            "transaction_dt",
            "transaction_amt",
            "if(last_fraud_dt = label_available_dt, 1, 0) as is_fraud",
            "label_available_dt",
            "label_available_dt - transaction_dt as label_delay",
        )
    )
