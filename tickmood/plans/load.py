"""Load CSV history into typed raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tickmood.functions.clock import EPOCH, time_literal
from tickmood.schemas import (
    FEED_FIELDS,
    FEEDS,
    LANDED,
    LANDING_TABLES,
    PRICE_FEED,
    RAW_PRICES,
    RAW_SENTIMENT,
    SENTIMENT_FEED,
    SEQ,
)
from tickmood.scratch import materialize
from tickmood.sources.csv_history import (
    read_csv_history,
    rejected_lines,
    clear_accepted_line_text,
)
from tickmood.sources.warehouse import Release, Warehouse, Write
from tickmood.threads import run_concurrently

REJECTED_LINES = {
    PRICE_FEED: "rejected_price_lines",
    SENTIMENT_FEED: "rejected_sentiment_lines",
}


def load_csv(
    warehouse: Warehouse, data_dir: str, feeds: Sequence[str] = FEEDS
) -> Release:
    """Overwrite each feed's raw table with its parsed records and store rejected lines separately.

    CSV history has no landing times, so ``landed_at`` is the event time, or the Unix epoch if null.
    """
    tasks = [partial(_feed_writes, warehouse.spark, data_dir, feed) for feed in feeds]
    results = run_concurrently(warehouse.spark, *tasks)
    return warehouse.publish(
        {name: write for writes in results for name, write in writes.items()}
    )


def _feed_writes(spark: SparkSession, data_dir: str, feed: str) -> dict[str, Write]:
    records = materialize(
        clear_accepted_line_text(read_csv_history(spark, data_dir, feed))
    )
    landed_at = coalesce("timestamp", time_literal(EPOCH)).alias(LANDED)
    accepted = records.where("reason IS NULL").select(
        SEQ, *FEED_FIELDS[feed], landed_at
    )
    rejected = rejected_lines(records)
    return {
        LANDING_TABLES[feed]: Write(accepted),
        REJECTED_LINES[feed]: Write(rejected),
    }


def load_price_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV price history into a typed raw table."""
    release = load_csv(Warehouse.at(spark, target), data_dir, [PRICE_FEED])
    return release.read(RAW_PRICES).drop(SEQ, LANDED)


def load_sentiment_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV history of scored posts into a typed raw table."""
    release = load_csv(Warehouse.at(spark, target), data_dir, [SENTIMENT_FEED])
    return release.read(RAW_SENTIMENT).drop(SEQ, LANDED)
