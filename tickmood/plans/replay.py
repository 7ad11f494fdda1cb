"""Replay rows between the broker log and the landing tables, separately from live ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    FEED_FIELDS,
    FEED_MESSAGES,
    LANDING_TABLES,
    MESSAGE_ID,
    PRICE_FEED,
    RAW_PRICES,
    SENTIMENT_FEED,
    SEQ,
)
from tickmood.scratch import cached, materialize
from tickmood.sources.landing import add_landing_metadata
from tickmood.sources.messages import (
    accepted_rows,
    decode_messages,
    encode_messages,
    read_messages,
    rejected_messages,
)
from tickmood.sources.tables import read_table, table_folders, table_schema
from tickmood.sources.warehouse import Warehouse, Write

DEAD_LETTERS = "dead_letters"


def store_dead_letters(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert deduplicated rejected messages, retaining those no longer in the broker log."""
    rejected = rejected_messages(decode_messages(messages))
    dead_letters = rejected.groupBy(*rejected.columns).agg(
        count("*").alias("deliveries")
    )
    with warehouse.drafting() as draft:
        merged = (
            draft.plus(DEAD_LETTERS, dead_letters)
            .groupBy(*rejected.columns)
            .agg(F.max("deliveries").alias("deliveries"))
        )
        draft.write({DEAD_LETTERS: Write(merged)})


def find_missing_ticks(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Return distinct price topic ticks missing from the landing table (null-safe comparison)."""
    broker_ticks = accepted_rows(decode_messages(messages), PRICE_FEED, "broker_time")
    # Aggregate instead of anti-joining so duplicates on both sides are combined before the shuffle.
    return (
        union_by_name(broker_ticks, landed)
        .groupBy(*FEED_FIELDS[PRICE_FEED])
        .agg(
            count("broker_time").alias("messages"),
            F.min("broker_time").alias("first_broker_time"),
            count(SEQ).alias("landings"),
        )
        .where("landings = 0")
        .drop("landings")
    )


def replay_ticks(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append the missing ticks to the warehouse's price landing table, and return them."""
    with warehouse.drafting() as draft:
        landed = draft.read(RAW_PRICES)
        missing = materialize(find_missing_ticks(messages, landed))
        if not missing.isEmpty():
            with cached(missing):
                new_rows = add_landing_metadata(draft, missing).to(landed.schema)
                draft.write({RAW_PRICES: Write(new_rows, "append")})
    return missing


def landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every row of both landing tables as a broker message."""
    landed = {
        feed: read_table(spark, data_dir, table)
        for feed, table in LANDING_TABLES.items()
    }
    return union_by_name(*[encode_messages(df, feed) for feed, df in landed.items()])


def decode_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted price messages into ticks without writing to the landing table."""
    decoded = decode_messages(read_messages(spark, data_dir))
    return accepted_rows(decoded, PRICE_FEED, *MESSAGE_ID)


def decode_sentiment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted sentiment messages into posts without writing to the landing table."""
    decoded = decode_messages(read_messages(spark, data_dir))
    return accepted_rows(decoded, SENTIMENT_FEED, *MESSAGE_ID)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store rejected messages in the dead-letter table for repair, with raw bytes and a reason."""
    warehouse = Warehouse.at(spark, target)
    store_dead_letters(warehouse, read_messages(spark, data_dir))
    return warehouse.read(DEAD_LETTERS).select(
        *MESSAGE_ID, "reason", "deliveries", "msg_key", "msg_value", "broker_time"
    )


def replay_missing_ticks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recover lost writes by replaying and returning the ticks missing from the landing table."""
    warehouse = Warehouse.at(spark, target)
    folders = table_folders(spark, data_dir, RAW_PRICES)
    with warehouse.drafting() as draft:
        draft.create(RAW_PRICES, table_schema(RAW_PRICES), folders)
    return replay_ticks(warehouse, read_messages(spark, data_dir))


def publish_feed_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay both landing tables as JSON messages keyed by ticker and partitioned by topic.

    The target simulates the broker: ingestion can read it as its data directory.
    """
    write = Write(landed_messages(spark, data_dir), partition=col("topic"))
    messages = (
        Warehouse.at(spark, target).publish({FEED_MESSAGES: write}).read(FEED_MESSAGES)
    )
    string_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return messages.select("topic", col("msg_offset").alias(SEQ), *string_cols)
