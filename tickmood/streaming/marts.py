"""Streaming versions of the marts and the asset scorecard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickmood.functions.clock import bucket_number, to_utc_date
from tickmood.models.marts import ANOMALY_COLUMNS, panic_index, tick_signals
from tickmood.models.rolling import rolling_prices
from tickmood.models.staging import split_feeds
from tickmood.operators.newest import latest_per_key
from tickmood.operators.series import Series
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ASSET,
    FEED,
    PANIC,
    PRICE,
    PRICE_FEED,
    SENTIMENT,
    SEQ,
    SOURCE,
    TEXT,
    TIME,
)
from tickmood.scratch import materialize
from tickmood.sources.warehouse import Draft, Warehouse, Write
from tickmood.streaming.holding import EventTimeJob
from tickmood.streaming.jobs import StreamJob, is_valid_row


class LiveAnomalies(EventTimeJob):
    """Appends each tick with its volatility and anomaly flag once the watermark passes it."""

    name = "live_anomalies"
    feeds = (PRICE_FEED,)

    def finish(self, df: DataFrame, is_ready: Column, txn: Draft) -> dict[str, Write]:
        anomalies = rolling_prices(df, self.settings).where(is_ready)
        return {self.name: Write(anomalies.select(*ANOMALY_COLUMNS), "append")}


class LivePanic(EventTimeJob):
    """Appends ticks with their panic index once both feeds' watermarks pass their minute."""

    name = "live_panic_index"

    def finish(self, df: DataFrame, is_ready: Column, txn: Draft) -> dict[str, Write]:
        panic_df = panic_index(*split_feeds(df), self.settings).where(is_ready)
        return {self.name: Write(panic_df, "append")}


class LiveScorecard(StreamJob):
    """Maintains the latest panic mart row per asset, regardless of arrival order.

    State holds each asset's last two ticks and the posts that determine the latest tick's
    sentiment. Posts after that tick's minute may affect a future tick, so they are buffered in an
    append-only table partitioned by date and read back when their asset receives new ticks.
    """

    name = "live_scorecard"
    needs_landing_order = False

    def read_input(self, data_dir: str) -> DataFrame:
        return (
            super()
            .read_input(data_dir)
            .where(is_valid_row(self.feeds))
            .drop(TEXT, SOURCE)
        )

    def apply(self, batch: DataFrame, txn: Draft) -> None:
        tick_state, post_state, post_buffer = (
            f"{self.name}_{suffix}" for suffix in ("ticks", "posts", "ahead")
        )
        frame_rows = self.settings.frame_rows
        bucket = bucket_number(TIME, self.settings.sentiment_bucket)
        bucketed = batch.withColumn("slot", when(col(FEED) != PRICE_FEED, bucket))
        latest_rows = latest_per_key(
            bucketed, max(2, frame_rows), (FEED, ASSET, "slot")
        ).drop("slot")
        new_ticks, new_posts = split_feeds(materialize(latest_rows))

        old_ticks = txn.read(tick_state, like=new_ticks)
        txn.write(
            {tick_state: Write(latest_per_key(union_by_name(old_ticks, new_ticks), 2))}
        )
        ticks = txn.read(tick_state)
        last_buckets = ticks.groupBy(ASSET).agg(F.max(bucket).alias("last_bucket"))
        is_eligible = coalesce(bucket <= col("last_bucket"), lit(False))

        def filter_posts(posts: DataFrame, condition: Column) -> DataFrame:
            return (
                posts.join(last_buckets, ASSET, "left")
                .where(condition)
                .select(posts.columns)
            )

        dates = _dates_to_scan(txn, post_buffer, old_ticks, new_ticks)
        buffered_posts = txn.read(post_buffer, dates, like=new_posts)
        eligible_posts = filter_posts(
            txn.plus(post_state, union_by_name(new_posts, buffered_posts)), is_eligible
        )
        txn.write(
            {
                post_state: Write(
                    latest_per_key(eligible_posts.distinct(), frame_rows)
                ),
                post_buffer: Write(
                    filter_posts(new_posts, ~is_eligible), "append", to_utc_date(TIME)
                ),
            }
        )
        signals = tick_signals(
            ticks, txn.read(post_state), self.settings, Series(), Series()
        )
        scorecard = latest_per_key(signals).select(
            ASSET, SEQ, TIME, PRICE, PANIC, SENTIMENT
        )
        txn.write({self.name: Write(scorecard)})


def _dates_to_scan(
    txn: Draft, table: str, old_ticks: DataFrame, new_ticks: DataFrame
) -> list[str]:
    """Return the date partitions, pruning those older than every updated asset's previous tick."""
    if not txn.has(table):
        return []
    last_dates = old_ticks.groupBy(ASSET).agg(
        to_utc_date(F.max(TIME)).cast("string").alias("date")
    )
    start_dates = new_ticks.join(last_dates, ASSET, "left").fillna({"date": ""})
    min_date = start_dates.agg(F.min("date")).first()[0]
    return [
        date
        for date in txn.partitions(table)
        if min_date is not None and date >= min_date
    ]


def stream_anomalies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the anomaly mart incrementally; matches the batch result for valid, on-time ticks."""
    return (
        LiveAnomalies(Warehouse.at(spark, target))
        .run_to_end(data_dir)
        .read(LiveAnomalies.name)
    )


def stream_panic_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the panic index from both streams, emitting each minute once it closes."""
    return (
        LivePanic(Warehouse.at(spark, target)).run_to_end(data_dir).read(LivePanic.name)
    )


def stream_asset_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each asset's scorecard row incrementally, without rebuilding the panic mart."""
    return (
        LiveScorecard(Warehouse.at(spark, target))
        .run_to_end(data_dir)
        .read(LiveScorecard.name)
    )
