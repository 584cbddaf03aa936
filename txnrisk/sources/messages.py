"""JSON formats for transaction topic messages and scoring service requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import to_column_exprs, nan_to_null, with_card_id
from txnrisk.functions.json_fields import with_json_fields
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import lookup_join, stage_if_large
from txnrisk.schema import MESSAGE_FIELDS, TIME_ORDER

TOPIC_PARTITIONS = 6


def encode_messages(
    transactions: DataFrame, n_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode each transaction as a JSON message keyed by card, excluding the label.

    Each key maps to one ``topic_partition``, and ``key_position`` is the 1-based sequence number within the key.
    ``message_id`` increases with transaction time across all keys, and the output is sorted in that order.
    """
    keyed_df = with_card_id(nan_to_null(transactions.select(*MESSAGE_FIELDS)))
    numbered_df = stage_if_large(
        with_running_aggregates(
            keyed_df, ["card_id"], TIME_ORDER, sums={"key_position": "1L"}
        )
    )
    return (
        numbered_df.repartitionByRange(*TIME_ORDER)
        .sortWithinPartitions(*TIME_ORDER)
        .select(
            F.monotonically_increasing_id().alias("message_id"),
            F.pmod(F.hash("card_id"), F.lit(n_partitions)).alias("topic_partition"),
            F.col("card_id").alias("msg_key"),
            "key_position",
            F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias(
                "payload"
            ),
        )
    )


def offset_message_numbers(
    messages: DataFrame, previous_messages: DataFrame
) -> DataFrame:
    """Offset ``message_id`` and each key's ``key_position`` to continue from ``previous_messages``."""
    key_offsets = stage_if_large(
        previous_messages.groupBy("msg_key").agg(
            F.count("*").alias("sent"), F.max("message_id").alias("last")
        )
    )
    [next_id] = key_offsets.selectExpr("coalesce(max(last) + 1, 0)").first()
    offset_exprs = {
        "message_id": f"message_id + {next_id}",
        "key_position": "key_position + coalesce(sent, 0)",
    }
    return (
        lookup_join(messages, key_offsets, ["msg_key"])
        .withColumns(to_column_exprs(offset_exprs))
        .select(messages.columns)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the payload into columns and add ``is_valid``, which requires a non-null id, timestamp and amount."""
    return with_json_fields(messages, "payload", MESSAGE_FIELDS).selectExpr(
        "*",
        "transaction_id is not null and transaction_dt is not null and transaction_amt is not null as is_valid",
    )


def deduplicate_messages(decoded: DataFrame, **aggregates: Column) -> DataFrame:
    """Return ``message_id`` and the fields of each transaction's first valid message.

    Any ``aggregates`` are computed over all of the transaction's valid messages.
    """
    first_message = F.min_by(
        F.struct("message_id", *MESSAGE_FIELDS), "message_id"
    ).alias("first")
    value_cols = (
        f"first.{name}"
        for name in ("message_id", *MESSAGE_FIELDS)
        if name != "transaction_id"
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = (
        decoded.filter("is_valid")
        .groupBy("transaction_id")
        .agg(first_message, *agg_exprs)
    )
    return grouped.select("transaction_id", *value_cols, *aggregates)


def decode_requests(
    requests: DataFrame, fields: Mapping[str, str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse ``fields`` from the request body and add ``is_valid``, which requires a non-null timestamp and amount."""
    return with_json_fields(requests, "request_body", fields).selectExpr(
        "*", "transaction_dt is not null and transaction_amt is not null as is_valid"
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and the message fields of each valid request, dropping duplicate rows."""
    decoded = decode_requests(requests.select("request_id", "request_body"))
    return decoded.filter("is_valid").select("request_id", *MESSAGE_FIELDS).distinct()
