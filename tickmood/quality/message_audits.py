"""Audit the broker log for ingestion outcomes, missing or duplicate offsets and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tickmood.functions.columns import evaluate_once
from tickmood.functions.parsing import field_types, parse_json_shape, decode_utf8
from tickmood.operators.series import Series
from tickmood.operators.totals import count_of, max_of
from tickmood.schemas import FEED_MESSAGES, MESSAGE_ID
from tickmood.scratch import materialize
from tickmood.sources.messages import decode_messages, read_messages
from tickmood.sources.tables import read_table

UNKNOWN_KEY = "UNKNOWN"


def count_outcomes(messages: DataFrame) -> DataFrame:
    """Count ``stored`` and ``skipped`` feed messages by topic and key."""
    key = make_valid_utf8(col("msg_key").cast("string"))
    return (
        decode_messages(messages)
        .groupBy(
            "topic",
            when(key != "", key).otherwise(UNKNOWN_KEY).alias("message_key"),
            when(col("reason").isNull(), "stored").otherwise("skipped").alias("status"),
        )
        .agg(count("*").alias("messages"))
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Find the maximal contiguous ranges of ``missing`` and ``repeated`` offsets per partition."""
    offset = col("msg_offset")
    previous_offset = col("previous")
    is_duplicate = col("deliveries") > 1
    series = Series.plan(messages, ("topic", "partition_no"), ("msg_offset",))
    delivery_counts = messages.groupBy(*MESSAGE_ID).agg(count("*").alias("deliveries"))
    running_aggregates = {"previous": max_of(offset), "repeats": count_of(is_duplicate)}

    missing_range = struct(
        lit("missing").alias("kind"),
        offset.alias("run"),
        (previous_offset + 1).alias("first"),
        (offset - 1).alias("last"),
        (offset - previous_offset - 1).alias("messages"),
    )
    # Gaps and islands: offset minus running duplicate count is constant for consecutive duplicates.
    duplicate_range = struct(
        lit("repeated").alias("kind"),
        (offset - coalesce("repeats", lit(0))).alias("run"),
        offset.alias("first"),
        offset.alias("last"),
        (col("deliveries") - 1).alias("messages"),
    )
    follows_gap = offset > previous_offset + 1
    issues = array(
        when(follows_gap, missing_range), when(is_duplicate, duplicate_range)
    )
    return (
        series.running(
            series.split(delivery_counts), running_aggregates, inclusive=False
        )
        .where(follows_gap | is_duplicate)
        .select("topic", "partition_no", inline(array_compact(issues)))
        .groupBy("topic", "partition_no", "kind", "run")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("messages").alias("messages"),
        )
        .drop("run")
    )


def count_payload_fields(messages: DataFrame) -> DataFrame:
    """Count distinct messages by topic, top-level payload field and JSON type."""
    with_shape = evaluate_once(
        messages, shape=parse_json_shape(decode_utf8(col("msg_value")))
    )
    shape_stats = materialize(
        with_shape.where(col("shape").isNotNull())
        .select(*MESSAGE_ID, "broker_time", "shape")
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    share = (col("messages") / col("total")).alias("share")
    return (
        shape_stats.select("*", inline(field_types(col("shape"))))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(
            shape_stats.groupBy("topic").agg(F.sum("messages").alias("total")), "topic"
        )
        .select(
            "topic",
            "field_name",
            "json_type",
            "messages",
            share,
            "first_seen",
            "last_seen",
        )
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and skipped broker message counts by topic and key."""
    return count_outcomes(read_messages(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate broker offsets."""
    return audit_offsets(read_table(spark, data_dir, FEED_MESSAGES))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields and JSON types to detect schema drift."""
    return count_payload_fields(read_messages(spark, data_dir))
