"""Intermediate layer: rolling metrics over each asset's most recent ticks or posts.

Window frames are row-based, not time-based. Rows without a usable value still count towards them.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, lag, lead, least, lit, stddev_pop, struct

from tickmood.functions.clock import MICROSECOND, MINUTE, bucket_number, time_bucket
from tickmood.functions.columns import finite_or_null
from tickmood.functions.measures import anomaly_flag, price_drop_ratio, volatility_score
from tickmood.models.staging import has_asset_and_time, read_posts, read_ticks
from tickmood.operators.joins import interval_join
from tickmood.operators.newest import latest_value
from tickmood.operators.series import Series, with_window_columns
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    DEVIATION,
    DROP,
    MEAN_PRICE,
    PRICE,
    PRIOR_PRICE,
    ROLLING_SCORE,
    SCORE,
    SEQ,
    SOURCE,
    TEXT,
    TIME,
    VOLATILITY,
    VOLUME,
)
from tickmood.settings import DEFAULTS, Settings


def add_price_measures(
    ticks: DataFrame, window: WindowSpec, settings: Settings
) -> DataFrame:
    """Add the prior price, drop ratio, rolling mean and stddev, volatility score and anomaly flag.

    Non-finite prices and volumes become null. Spark prunes any measures that the caller does not
    select.
    """
    rolling_window = window.rowsBetween(1 - settings.frame_rows, 0)
    window_cols = {
        PRIOR_PRICE: lag(PRICE).over(window),
        MEAN_PRICE: avg(PRICE).over(rolling_window),
        DEVIATION: stddev_pop(PRICE).over(rolling_window),
    }
    derived_cols = {
        DROP: price_drop_ratio(PRICE, PRIOR_PRICE),
        VOLATILITY: volatility_score(DEVIATION),
        ANOMALY: anomaly_flag(DEVIATION, MEAN_PRICE, VOLUME, settings),
    }
    cleaned = ticks.withColumns(
        {PRICE: finite_or_null(PRICE), VOLUME: finite_or_null(VOLUME)}
    )
    return cleaned.withColumns(window_cols).withColumns(derived_cols)


def rolling_prices(
    ticks: DataFrame, settings: Settings = DEFAULTS, series: Series | None = None
) -> DataFrame:
    """Return every staged tick with the measures from :func:`add_price_measures`."""
    series = series or Series.plan(ticks, before=settings.lookback)
    return series.rejoin(
        add_price_measures(series.split(ticks), series.window(), settings)
    )


def rolling_prices_with_lookups(
    ticks: DataFrame, lookups: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute :func:`rolling_prices` and join each lookup as of the tick's time, in one shuffle."""
    series = Series.plan(ticks, before=settings.lookback)
    joined = interval_join(series, series.split(ticks), lookups)
    return series.rejoin(add_price_measures(joined, series.window(), settings))


def anomalous_ticks(ticks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ticks flagged as anomalies, with their measures."""
    return rolling_prices(ticks, settings).where(ANOMALY)


def rolling_sentiment(
    posts: DataFrame, settings: Settings = DEFAULTS, series: Series | None = None
) -> DataFrame:
    """Return every staged post with its rolling score and the time of its asset's next post."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            ROLLING_SCORE: avg(SCORE).over(
                window.rowsBetween(1 - settings.frame_rows, 0)
            ),
            "next_post_at": lead(TIME).over(window),
        }

    cleaned = posts.withColumn(SCORE, finite_or_null(SCORE))
    return with_window_columns(
        cleaned, build_columns, before=settings.lookback, after=1, series=series
    )


def latest_score_per_bucket(
    scored_posts: DataFrame, bucket_width: timedelta = MINUTE
) -> DataFrame:
    """Return the latest rolling score, as ``value``, for each asset and time bucket with posts."""
    return (
        scored_posts.where(has_asset_and_time())
        .groupBy(ASSET, time_bucket(TIME, bucket_width).alias("valid_from"))
        .agg(latest_value(ROLLING_SCORE).alias("value"))
        .withColumn("valid_until", col("valid_from") + lit(bucket_width))
    )


def sentiment_validity_intervals(
    scored_posts: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return the interval in which each post is its asset's latest and at most ``max_age`` old."""
    expiry = col(TIME) + lit(max_age + MICROSECOND)
    return scored_posts.select(
        ASSET,
        col(TIME).alias("valid_from"),
        least("next_post_at", expiry).alias("valid_until"),
        struct(SEQ, ROLLING_SCORE).alias("value"),
    ).where("valid_from < valid_until")


def price_layer(
    ticks: DataFrame, settings: Settings = DEFAULTS, series: Series | None = None
) -> DataFrame:
    """Build the intermediate price view."""
    return rolling_prices(ticks, settings, series).select(
        SEQ, TIME, ASSET, PRICE, VOLUME, MEAN_PRICE, DEVIATION, PRIOR_PRICE, DROP
    )


def sentiment_layer(
    posts: DataFrame, settings: Settings = DEFAULTS, series: Series | None = None
) -> DataFrame:
    """Build the intermediate sentiment view."""
    is_last = has_asset_and_time() & ~bucket_number("next_post_at").eqNullSafe(
        bucket_number(TIME)
    )
    return rolling_sentiment(posts, settings, series).select(
        SEQ,
        TIME,
        ASSET,
        TEXT,
        SCORE,
        SOURCE,
        ROLLING_SCORE,
        is_last.alias("is_last_in_minute"),
    )


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed tick with its five-tick mean and stddev, prior price and drop ratio."""
    return price_layer(read_ticks(spark, data_dir))


def rolling_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed post with its five-post mean score, flagging each minute's last post."""
    return sentiment_layer(read_posts(spark, data_dir))


def minute_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment score used by the panic index for each asset and minute with posts."""
    minute_scores = latest_score_per_bucket(
        rolling_sentiment(read_posts(spark, data_dir))
    )
    return minute_scores.select(
        ASSET,
        col("valid_from").alias("minute_start"),
        col("value").alias(ROLLING_SCORE),
    )
