"""Kafka alternative to the file-based transaction topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession

MAX_TOPIC_PARTITIONS = 65_536


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to consumer messages. ``message_id`` is unique and preserves per-partition order.

    This preserves per-card order, which is all that velocity features need. Kafka does not order records across
    partitions, so sharing counts and ring sizes process different cards' messages in batch arrival order.
    """
    return records.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition as message_id",
        "string(value) as payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to Kafka records. Kafka orders only per producer, so one task writes each key."""
    sorted_messages = messages.repartition("msg_key").sortWithinPartitions("message_id")
    return sorted_messages.selectExpr(
        "topic_partition as partition", "msg_key as key", "payload as value"
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = messages_per_batch
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded messages with at-least-once delivery. Consumers detect duplicates caused by retries."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    to_kafka_records(messages).write.format("kafka").options(**options).save()
