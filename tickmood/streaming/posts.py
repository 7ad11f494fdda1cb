"""Streaming jobs for posts: sentiment windows, model scoring and price reactions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, struct

from tickmood.functions.clock import (
    MICROSECOND,
    MINUTE,
    bucket_number,
    bucket_start,
    to_utc_date,
)
from tickmood.functions.columns import round_for_comparison
from tickmood.functions.measures import sentiment_label
from tickmood.learning.bigrams import score_texts
from tickmood.learning.transformer import Classifier
from tickmood.models.staging import split_feeds
from tickmood.operators.joins import with_trailing_totals
from tickmood.operators.totals import count_of, max_of, min_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, PRICE, SCORE, SENTIMENT_FEED, SEQ, TIME
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Draft, Release, Warehouse, Write
from tickmood.streaming.holding import EventTimeJob
from tickmood.streaming.jobs import StreamJob, rejection_reason


def price_reactions(
    ticks: DataFrame, posts: DataFrame, duration: timedelta
) -> DataFrame:
    """For each post, aggregate its asset's ticks in ``(post time, post time + duration]``."""
    tick = struct(TIME, SEQ, PRICE)
    aggregates = {"ticks": count_of(), "first": min_of(tick), "last": max_of(tick)}
    # Shift each post to its window end so the trailing window starts just after the post time.
    shifted_posts = posts.select(
        SEQ, ASSET, (col(TIME) + lit(duration)).alias(TIME), SCORE
    )
    timeline = union_by_name(ticks.select(SEQ, ASSET, TIME, PRICE), shifted_posts)
    is_post = col(SCORE).isNotNull()
    first_price = col("first")[PRICE]
    last_price = col("last")[PRICE]
    return with_trailing_totals(
        timeline,
        aggregates,
        duration - MICROSECOND,
        is_event=~is_post,
        is_probe=is_post,
    ).select(
        SEQ,
        ASSET,
        (col(TIME) - lit(duration)).alias(TIME),
        col(SCORE).alias("sentiment_score"),
        coalesce("ticks", lit(0)).alias("ticks"),
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        ((last_price - first_price) / first_price).alias("price_change"),
    )


class PostReactions(EventTimeJob):
    """Appends each post with the subsequent price change once its reaction window closes."""

    name = "post_reactions"

    @property
    def lookahead(self) -> timedelta:
        return self.settings.reaction_span

    def finish(self, df: DataFrame, is_ready: Column, txn: Draft) -> dict[str, Write]:
        ticks, posts = split_feeds(df)
        reactions = price_reactions(
            ticks, posts.where(is_ready), self.settings.reaction_span
        )
        return {self.name: Write(reactions, "append")}


class MoodWindows(StreamJob):
    """Appends each batch's partial aggregates of valid, on-time posts per asset and sliding window.

    The aggregates are additive, so nothing is rewritten and arrival order does not matter.
    :func:`read_sentiment_windows` merges them into complete windows.
    """

    name = "mood_windows"
    feeds = (SENTIMENT_FEED,)
    needs_landing_order = False

    def apply(self, batch: DataFrame, txn: Draft) -> None:
        validated = batch.withColumn(
            "reason", rejection_reason(self.feeds, self.settings.clock_tolerance)
        )
        first_bucket = bucket_number(col(TIME) - lit(self.settings.mood_window)) + 1
        partial_aggregates = (
            validated.where("reason IS NULL")
            .groupBy(
                ASSET, first_bucket.alias("first"), bucket_number(TIME).alias("last")
            )
            .agg(count("*").alias("posts"), F.sum(SCORE).alias("total"))
            .where("first <= last")
            .withColumn("minute", explode(sequence("first", "last")))
            .groupBy(ASSET, bucket_start("minute", MINUTE).alias("window_start"))
            .agg(F.sum("posts").alias("posts"), F.sum("total").alias("total"))
        )
        txn.write(
            {
                self.name: Write(
                    partial_aggregates, "append", to_utc_date("window_start")
                ),
                self.set_aside_table: Write(
                    validated.where("reason IS NOT NULL"), "append"
                ),
            }
        )


def read_sentiment_windows(
    snapshot: Release, settings: Settings = DEFAULTS, dates: list | None = None
) -> DataFrame:
    """Return each window's post count, mean score and label, optionally filtered by start date."""
    return (
        snapshot.read(MoodWindows.name, dates)
        .groupBy(ASSET, "window_start")
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("total") / F.sum("posts")).alias("mean_score"),
        )
        .withColumn(
            "label", sentiment_label(round_for_comparison("mean_score"), settings)
        )
    )


@dataclass
class LiveScoring(StreamJob):
    """Appends each incoming post with its language model score.

    Uses ``classifier`` if provided, otherwise the warehouse's bigram model.
    """

    name = "scored_posts"
    feeds = (SENTIMENT_FEED,)
    needs_landing_order = False

    classifier: Classifier | None = None

    def apply(self, batch: DataFrame, txn: Draft) -> None:
        scored = (
            self.classifier.score(batch) if self.classifier else score_texts(batch, txn)
        )
        txn.write({self.name: Write(scored, "append")})


def stream_post_price_reaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the asset's price change in the minute after each post, using both streams."""
    return (
        PostReactions(Warehouse.at(spark, target))
        .run_to_end(data_dir)
        .read(PostReactions.name)
    )


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Label assets Bullish, Bearish or Neutral over five-minute windows sliding every minute."""
    return read_sentiment_windows(
        MoodWindows(Warehouse.at(spark, target)).run_to_end(data_dir)
    )
