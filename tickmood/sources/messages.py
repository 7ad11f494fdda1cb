"""Encode and decode the wire format of both feeds: UTF-8 JSON objects, keyed by ticker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from tickmood.functions.columns import evaluate_once, finite_or_null
from tickmood.functions.parsing import (
    parse_json_fields,
    parse_json_number,
    parse_utc_time,
    decode_utf8,
)
from tickmood.schemas import (
    FEED_FIELDS,
    FEED_MESSAGES,
    FEEDS,
    LANDED,
    PRICE_FEED,
    SENTIMENT_FEED,
    SEQ,
)
from tickmood.sources.tables import ensure_min_partitions, read_table

REPLAY_SOURCE = "landing_replay"

_PAYLOAD_FIELDS = tuple({**FEED_FIELDS[PRICE_FEED], **FEED_FIELDS[SENTIMENT_FEED]})
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker log in ``data_dir``, repartitioning if needed for parallel decoding."""
    return ensure_min_partitions(read_table(spark, data_dir, FEED_MESSAGES))


def resolve_ticker(ticker: Column, asset_tag: Column) -> Column:
    """Return ``ticker``, falling back to ``asset_tag`` if it is null or empty."""
    return when(ticker != "", ticker).otherwise(asset_tag)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages from both feed topics into typed columns, in batch or streaming mode.

    Missing fields and fields of the other feed are null; values are not range-checked. ``reason``
    is null for valid messages. Otherwise it is the first applicable error of ``bad_json``,
    ``no_ticker``, ``bad_timestamp`` and ``bad_number``.
    """
    payload = col("_payload")
    is_tick = col("topic") == PRICE_FEED
    json_text = decode_utf8(col("msg_value"))
    numeric_fields = {
        "price": when(is_tick, payload["price"]),
        "volume": when(is_tick, payload["volume"]),
        "sentiment_score": when(~is_tick, payload["sentiment_score"]),
    }
    parsed = evaluate_once(
        messages.where(col("topic").isin(*FEEDS)),
        _payload=parse_json_fields(json_text, _PAYLOAD_FIELDS),
    )
    typed = evaluate_once(
        parsed,
        timestamp=parse_utc_time(payload["timestamp"]),
        asset=resolve_ticker(when(is_tick, payload["ticker"]), payload["asset_tag"]),
        text_payload=when(~is_tick, payload["text_payload"]),
        source=when(~is_tick, payload["source"]),
        **{
            name: parse_json_number(text, json_text, name)
            for name, text in numeric_fields.items()
        },
    )
    reason = (
        when(payload.isNull(), "bad_json")
        .when(is_tick & col("asset").isNull(), "no_ticker")
        .when(
            payload["timestamp"].isNotNull() & col("timestamp").isNull(),
            "bad_timestamp",
        )
    )
    for name, text in numeric_fields.items():
        reason = reason.when(text.isNotNull() & col(name).isNull(), "bad_number")
    return typed.withColumn("reason", reason).drop("_payload")


def accepted_rows(decoded: DataFrame, feed: str, *extra_cols: str) -> DataFrame:
    """Return a feed's valid messages with its landing table's column names, plus ``extra_cols``."""
    fields = [
        col("asset").alias(name) if name in ("ticker", "asset_tag") else col(name)
        for name in FEED_FIELDS[feed]
    ]
    is_accepted = (col("topic") == feed) & col("reason").isNull()
    return decoded.where(is_accepted).select(*extra_cols, *fields)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their original bytes and rejection reason."""
    return decoded.where(col("reason").isNotNull()).select(
        "topic",
        "partition_no",
        "msg_offset",
        "reason",
        "msg_key",
        "msg_value",
        "broker_time",
    )


def encode_messages(raw: DataFrame, feed: str) -> DataFrame:
    """Serialize landing table rows to the message table schema, using ``seq`` as the offset.

    Null and non-finite values are omitted from the payload.
    """
    if feed == PRICE_FEED:
        fields = {
            "timestamp": col("timestamp"),
            "asset_tag": col("ticker"),
            "price": finite_or_null("price"),
            "volume": finite_or_null("volume"),
            "source": lit(REPLAY_SOURCE),
        }
    else:
        fields = {name: col(name) for name in FEED_FIELDS[feed]}
        fields["sentiment_score"] = finite_or_null("sentiment_score")
    payload = struct(*[value.alias(name) for name, value in fields.items()])
    return raw.select(
        lit(feed).alias("topic"),
        lit(0).cast("bigint").alias("partition_no"),
        col(SEQ).alias("msg_offset"),
        fields["asset_tag"].cast("binary").alias("msg_key"),
        to_json(payload, _WRITE_OPTIONS).cast("binary").alias("msg_value"),
        col(LANDED).alias("broker_time"),
    )
