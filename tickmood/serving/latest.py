"""Compute dashboard pages directly from the landing tables, without rebuilding a mart.

A mart's latest rows depend on only a few input rows, and the results match a full rebuild. Tables
partitioned by date through compaction or archiving are pruned to their most recent partitions. Any
other table is scanned once, and each task keeps only the rows that can affect the result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, every, expr, greatest, lag

from tickmood.functions.clock import bucket_number
from tickmood.functions.measures import panic_score
from tickmood.models.marts import bucket_sentiment, tick_signals
from tickmood.models.rolling import rolling_prices
from tickmood.models.staging import has_asset_and_time, read_posts, read_ticks, stage
from tickmood.operators.joins import interval_join
from tickmood.operators.newest import newest, latest_per_key
from tickmood.operators.series import Series
from tickmood.schemas import (
    ASSET,
    DROP,
    LANDING_TABLES,
    PANIC,
    PRICE,
    PRICE_FEED,
    SCORE,
    SENTIMENT,
    SENTIMENT_FEED,
    SEQ,
    TIME,
)
from tickmood.scratch import materialize
from tickmood.serving import pages
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import read_recent_partitions, read_table


def find_relevant_posts(
    posts: DataFrame, ticks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the post scores that can affect the sentiment of a small, materialized set of ticks.

    For each asset, keep the last ``frame_rows`` scores per bucket, starting at the bucket of its
    earliest tick. Also keep the last ``frame_rows`` before that bucket, flagged as ``leading``.
    """
    bucket = bucket_number(TIME, settings.sentiment_bucket)
    prior_buckets = ticks.groupBy(ASSET).agg((F.min(bucket) - 1).alias("earlier"))
    scores = (
        posts.where(has_asset_and_time())
        .select(SEQ, TIME, ASSET, SCORE)
        .join(prior_buckets, ASSET)
    )
    bucketed = scores.withColumn("slot", greatest(bucket, "earlier"))
    relevant = latest_per_key(bucketed, settings.frame_rows, (ASSET, "slot"))
    return relevant.select(
        SEQ, TIME, ASSET, SCORE, expr("slot = earlier").alias("leading")
    )


def _read_until_sufficient(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    is_sufficient: Callable[[DataFrame], bool],
) -> DataFrame:
    """Read enough of a feed's recent staged rows to satisfy ``is_sufficient``, or all of them."""
    name = LANDING_TABLES[feed]
    recent = read_recent_partitions(
        spark, data_dir, name, "timestamp", lambda raw: is_sufficient(stage(raw, feed))
    )
    return stage(recent or read_table(spark, data_dir, name), feed)


def _read_latest_ticks_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a superset of a page's ticks, with price measures that are exact for the page rows."""

    def has_full_page(ticks: DataFrame) -> bool:
        lookback_seq = lag(SEQ, DEFAULTS.lookback).over(Series().window())
        page = newest(
            _latest_ticks(ticks).withColumn("before", lookback_seq), pages.PAGE_TICKS
        )
        return page.dropna(subset="before").count() == pages.PAGE_TICKS

    ticks = _read_until_sufficient(spark, data_dir, PRICE_FEED, has_full_page)
    return rolling_prices(_latest_ticks(ticks), series=Series())


def _latest_ticks(ticks: DataFrame) -> DataFrame:
    return latest_per_key(
        ticks.where(has_asset_and_time()), pages.PAGE_TICKS + DEFAULTS.lookback
    )


def _has_sentiment_coverage(page: DataFrame, posts: DataFrame) -> bool:
    """Return whether the posts start before the page and all window frames it needs are full."""
    first_bucket = page.select(
        F.min(bucket_number(TIME, DEFAULTS.sentiment_bucket))
    ).scalar()
    earlier_posts = posts.where(
        bucket_number(TIME, DEFAULTS.sentiment_bucket) < first_bucket
    )
    is_truncated = ~every("leading") & (count_if("leading") < DEFAULTS.lookback)
    frames = (
        find_relevant_posts(posts, page)
        .groupBy(ASSET)
        .agg(is_truncated.alias("is_cut"))
    )
    return not earlier_posts.isEmpty() and frames.where("is_cut").isEmpty()


def asset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview page: each asset's latest price and panic index."""
    latest_ticks = materialize(
        latest_per_key(read_ticks(spark, data_dir).where(has_asset_and_time()), 2)
    )
    posts = find_relevant_posts(read_posts(spark, data_dir), latest_ticks)
    return pages.overview(
        tick_signals(latest_ticks, posts, DEFAULTS, Series(), Series())
    )


def recent_panic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panic page: the latest 200 ticks across all assets, with their panic index."""
    ticks = _read_latest_ticks_with_measures(spark, data_dir).select(
        SEQ, TIME, ASSET, PRICE, DROP
    )
    page = materialize(newest(ticks, pages.PAGE_TICKS))
    posts = _read_until_sufficient(
        spark, data_dir, SENTIMENT_FEED, partial(_has_sentiment_coverage, page)
    )
    sentiment = bucket_sentiment(find_relevant_posts(posts, page), series=Series())
    with_sentiment = interval_join(Series(), page, {SENTIMENT: sentiment}).fillna(
        {SENTIMENT: 0.0}
    )
    return pages.panic_page(
        with_sentiment.withColumn(PANIC, panic_score(DROP, SENTIMENT, DEFAULTS))
    )


def panic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's last ten rows on the panic page."""
    return pages.last_rows_per_asset(recent_panic(spark, data_dir))


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment page: the latest 100 posts across all assets."""

    def has_full_page(posts: DataFrame) -> bool:
        return posts.limit(pages.PAGE_POSTS).count() == pages.PAGE_POSTS

    return pages.sentiment_page(
        _read_until_sufficient(spark, data_dir, SENTIMENT_FEED, has_full_page)
    )


def recent_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each asset on the sentiment page as Bullish, Bearish or Neutral."""
    return pages.sentiment_headlines(recent_posts(spark, data_dir))


def recent_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volatility page: the latest 200 ticks overall, with volatility and anomaly flag."""
    return pages.volatility_page(_read_latest_ticks_with_measures(spark, data_dir))


def volatility_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest spot price and five-tick volatility on the volatility page."""
    return pages.volatility_metrics(recent_volatility(spark, data_dir))


def ranked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's anomalous ticks on the volatility page, most volatile first."""
    return pages.flagged_rows(recent_volatility(spark, data_dir))
