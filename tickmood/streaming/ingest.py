"""Ingestion of broker messages into the landing tables and a deduplicated message log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.clock import to_utc_date, to_epoch_micros
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    FEED_MESSAGES,
    LANDED,
    LANDING_TABLES,
    MESSAGE_ID,
    RAW_PRICES,
    RAW_SENTIMENT,
    SEQ,
)
from tickmood.scratch import cached
from tickmood.sources.landing import add_landing_metadata
from tickmood.sources.messages import accepted_rows, decode_messages, rejected_messages
from tickmood.sources.tables import ensure_min_partitions, stream_table, table_schema
from tickmood.sources.warehouse import Draft, Warehouse, Write
from tickmood.streaming.jobs import StreamJob

REJECTED_MESSAGES = "rejected_messages"

# Each task writes one file per date, so a batch spanning more dates is rebalanced by date first.
_MAX_DATES_PER_TASK = 2


class MessageJob(StreamJob):
    """Base class for jobs that consume broker messages from a message table or Kafka."""

    needs_landing_order = False

    @property
    def input_tables(self) -> list[str]:
        return [FEED_MESSAGES]

    def read_input(self, data_dir: str) -> DataFrame:
        return stream_table(
            self.warehouse.spark, data_dir, FEED_MESSAGES, self.batch_bytes
        )


class Ingestion(MessageJob):
    """Appends accepted messages to their feed's landing table and the rest to a dead-letter table.

    Redelivered messages are not deduplicated.
    """

    name = "ingestion"

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        with self.warehouse.drafting() as draft:
            for table in LANDING_TABLES.values():
                schema = table_schema(table)
                for column in MESSAGE_ID:
                    schema.add(stream.schema[column])
                draft.create(table, schema)
        return super().start(stream, every)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        decoded = decode_messages(
            ensure_min_partitions(add_landing_metadata(draft, batch))
        )
        rejected_payload = when(col("reason").isNotNull(), col("msg_value"))
        with cached(decoded.withColumn("msg_value", rejected_payload)) as df:
            writes = {REJECTED_MESSAGES: Write(rejected_messages(df), "append")}
            for feed, table in LANDING_TABLES.items():
                writes[table] = Write(
                    accepted_rows(df, feed, SEQ, LANDED, *MESSAGE_ID), "append"
                )
            draft.write(writes)


class Deduplication(MessageJob):
    """Appends new messages to a log, dropping duplicates no matter how late they arrive.

    The log is the only state. Duplicates share a broker timestamp, so a batch is checked only
    against the log partitions for its own dates, from its earliest timestamp onward.
    """

    name = "deduplication"

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        # Spark can skip Parquet row groups on a numeric column, but not on TIMESTAMP_NTZ.
        batch = batch.withColumn("broker_micros", to_epoch_micros("broker_time"))
        date = to_utc_date("broker_time")
        dates, min_micros = batch.agg(collect_set(date), F.min("broker_micros")).first()
        existing = draft.read(FEED_MESSAGES, dates, like=batch)
        existing = existing.where(col("broker_micros") >= lit(min_micros))
        new = batch.dropDuplicates(list(MESSAGE_ID)).join(
            existing, list(MESSAGE_ID), "left_anti"
        )
        needs_rebalance = len(dates) > _MAX_DATES_PER_TASK
        draft.write(
            {FEED_MESSAGES: Write(new, "append", date, rebalance=needs_rebalance)}
        )


def ingest_feeds_to_landing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Decode both topics into their landing tables and return the union of those tables."""
    release = Ingestion(Warehouse.at(spark, target), checkpoint).run_to_end(data_dir)
    ticks = release.read(RAW_PRICES).withColumnRenamed("ticker", "asset")
    posts = release.read(RAW_SENTIMENT).withColumnRenamed("asset_tag", "asset")
    columns = (
        "timestamp",
        "asset",
        "price",
        "volume",
        "text_payload",
        "sentiment_score",
        "source",
    )
    return union_by_name(ticks, posts).select(*MESSAGE_ID, *columns)


def stream_deduplicate_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once stream into a log with exactly one row per broker message."""
    release = Deduplication(Warehouse.at(spark, target)).run_to_end(data_dir)
    return release.read(FEED_MESSAGES).drop("broker_micros")
