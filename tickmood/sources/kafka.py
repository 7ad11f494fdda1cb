"""Read and write the feeds' Kafka topics. Requires Spark's Kafka connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tickmood.functions.clock import from_epoch_micros
from tickmood.schemas import FEEDS

# Approximate message size, needed because the connector limits micro-batches by message count.
_MESSAGE_BYTES = 256


def from_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the message table schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_epoch_micros(unix_micros("timestamp")).alias("broker_time"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Map encoded messages to the Kafka sink schema."""
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def subscription_options(
    brokers: str, batch_bytes: int, starting_offsets: str = "latest"
) -> dict[str, str]:
    """Build Kafka source options for both feeds, with micro-batches of about ``batch_bytes``."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(FEEDS),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max(1, batch_bytes // _MESSAGE_BYTES)),
    }


def subscribe(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read the topics configured by :func:`subscription_options` as a single message stream."""
    return from_records(spark.readStream.format("kafka").options(**options).load())


def produce(messages: DataFrame, brokers: str) -> None:
    """Write encoded messages to their topics with at-least-once delivery."""
    to_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).save()
