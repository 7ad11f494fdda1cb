"""Staging layer: type casting, column renaming and row validation for both feeds."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickmood.functions.clock import DAY, EPOCH, floor_time
from tickmood.functions.columns import finite_or_null
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ASSET,
    FEED,
    FEED_FIELDS,
    LANDED,
    PRICE,
    PRICE_FEED,
    RAW_PRICES,
    RAW_SENTIMENT,
    SCORE,
    SENTIMENT_FEED,
    SOURCE,
    TEXT,
    TIME,
    VOLUME,
)
from tickmood.sources.tables import ensure_min_partitions, read_table

STAGED_NAMES = {
    "timestamp": TIME,
    "ticker": ASSET,
    "price": PRICE,
    "volume": VOLUME,
    "asset_tag": ASSET,
    "text_payload": TEXT,
    "sentiment_score": SCORE,
    "source": SOURCE,
}


def stage(raw_df: DataFrame, feed: str) -> DataFrame:
    """Cast and rename a feed's fields. No row is dropped, and other columns pass through."""
    casts = {name: col(name).cast(dtype) for name, dtype in FEED_FIELDS[feed].items()}
    return raw_df.withColumns(casts).withColumnsRenamed(
        {name: STAGED_NAMES[name] for name in casts}
    )


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage all landed ticks."""
    return stage(read_table(spark, data_dir, RAW_PRICES), PRICE_FEED)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage all landed posts."""
    return stage(read_table(spark, data_dir, RAW_SENTIMENT), SENTIMENT_FEED)


def read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage all landed posts, with enough partitions for text processing."""
    return ensure_min_partitions(read_posts(spark, data_dir))


def has_asset_and_time() -> Column:
    """Check that a staged row has a non-null asset and timestamp."""
    return col(ASSET).isNotNull() & col(TIME).isNotNull()


def has_valid_price() -> Column:
    """Check that the price is finite and positive. Evaluates to null for a null price."""
    return (col(PRICE) > 0) & (col(PRICE) < math.inf)


def has_valid_score() -> Column:
    """Check that the score is in [-1, 1]. Evaluates to null for a null score."""
    return col(SCORE).between(-1, 1)


def valid_score() -> Column:
    """Return the score if it is in [-1, 1], otherwise null."""
    return when(has_valid_score(), col(SCORE))


def is_valid(feed: str) -> Column:
    """Check that a staged row has an asset, a timestamp and a valid price or score. Never null."""
    has_valid_value = has_valid_price() if feed == PRICE_FEED else has_valid_score()
    return coalesce(has_asset_and_time() & has_valid_value, lit(False))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with an asset, a timestamp and a valid price. Non-finite volumes become null."""
    return ticks.where(has_asset_and_time() & has_valid_price()).withColumn(
        VOLUME, finite_or_null(VOLUME)
    )


def valid_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with an asset, a timestamp and a valid score."""
    return posts.where(has_asset_and_time() & has_valid_score())


def read_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ticks that pass validation."""
    return valid_ticks(read_ticks(spark, data_dir))


def read_valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed posts that pass validation."""
    return valid_posts(read_posts(spark, data_dir))


def read_valid_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid ticks and the valid posts."""
    return read_valid_ticks(spark, data_dir), read_valid_posts(spark, data_dir)


def last_landing_midnight(df: DataFrame) -> datetime:
    """Return the start of the last landing date, the cutoff between history and the latest day."""
    return floor_time(df.agg(F.max(LANDED)).first()[0] or EPOCH, DAY)


def union_feeds(ticks: DataFrame, posts: DataFrame) -> DataFrame:
    """Union both feeds into one DataFrame with a ``feed`` discriminator column."""
    return union_by_name(
        ticks.select(lit(PRICE_FEED).alias(FEED), "*"),
        posts.select(lit(SENTIMENT_FEED).alias(FEED), "*"),
    )


def split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unioned feeds back into ticks and posts."""
    return (
        df.where(col(FEED) == PRICE_FEED).drop(FEED, TEXT, SCORE, SOURCE),
        df.where(col(FEED) == SENTIMENT_FEED).drop(FEED, PRICE, VOLUME),
    )
