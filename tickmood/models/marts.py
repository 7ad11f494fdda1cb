"""Data marts: the tick-level panic and anomaly fact tables, and the asset dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickmood.functions.measures import panic_score, surrogate_key
from tickmood.models.rolling import (
    add_price_measures,
    latest_score_per_bucket,
    rolling_prices,
    rolling_sentiment,
)
from tickmood.models.staging import has_asset_and_time, read_valid_feeds
from tickmood.operators.joins import interval_join
from tickmood.operators.series import Series
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    DROP,
    PANIC,
    PRICE,
    SENTIMENT,
    SEQ,
    TIME,
    VOLATILITY,
    VOLUME,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.threads import run_concurrently

# Asset dimension defaults: the name for untracked assets and the class shared by all assets.
UNKNOWN_ASSET_NAME = "Unknown Crypto Asset"
ASSET_CLASS = "Cryptocurrency"

PANIC_COLUMNS = (SEQ, TIME, ASSET, PRICE, PANIC, SENTIMENT)
ANOMALY_COLUMNS = (SEQ, TIME, ASSET, PRICE, VOLUME, VOLATILITY, ANOMALY)
ANOMALY_MART_COLUMNS = (SEQ, "anomaly_key", *ANOMALY_COLUMNS[1:])


def bucket_sentiment(
    posts: DataFrame, settings: Settings = DEFAULTS, series: Series | None = None
) -> DataFrame:
    """Return the latest rolling sentiment for each asset and time bucket that has posts."""
    scored = rolling_sentiment(posts.where(has_asset_and_time()), settings, series)
    return latest_score_per_bucket(scored, settings.sentiment_bucket)


def add_signals(
    series: Series,
    ticks: DataFrame,
    sentiment: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add price measures, sentiment and the panic score to ticks already split by ``series``."""
    with_sentiment = interval_join(series, ticks, {SENTIMENT: sentiment}).fillna(
        {SENTIMENT: 0.0}
    )
    with_measures = add_price_measures(with_sentiment, series.window(), settings)
    return with_measures.withColumn(PANIC, panic_score(DROP, SENTIMENT, settings))


def tick_signals(
    ticks: DataFrame,
    posts: DataFrame,
    settings: Settings = DEFAULTS,
    tick_series: Series | None = None,
    post_series: Series | None = None,
) -> DataFrame:
    """Compute all measures for every staged tick, shuffling and sorting the ticks only once.

    A tick's sentiment is the rolling score of the latest post in the same clock minute, even if
    that post is later than the tick. It is 0 for minutes without posts.
    """
    series, sentiment = run_concurrently(
        ticks.sparkSession,
        lambda: tick_series or Series.plan(ticks, before=settings.lookback),
        lambda: bucket_sentiment(posts, settings, post_series),
    )
    return series.rejoin(add_signals(series, series.split(ticks), sentiment, settings))


def read_valid_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid ticks and posts from the landing tables and compute :func:`tick_signals`."""
    return tick_signals(*read_valid_feeds(spark, data_dir))


def panic_index(
    ticks: DataFrame, posts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panic mart: one row per staged tick, including duplicates and invalid values."""
    return tick_signals(ticks, posts, settings).select(*PANIC_COLUMNS)


def anomaly_key() -> Column:
    """Return the anomaly mart's surrogate key, derived from the tick's asset and timestamp."""
    return surrogate_key(ASSET, TIME).alias("anomaly_key")


def anomaly_rows(ticks_with_measures: DataFrame) -> DataFrame:
    """Add the surrogate key to ticks with price measures and select the anomaly mart columns."""
    return ticks_with_measures.select("*", anomaly_key()).select(*ANOMALY_MART_COLUMNS)


def market_anomalies(ticks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the anomaly mart: one row per staged tick, whether or not it is flagged."""
    return anomaly_rows(rolling_prices(ticks, settings))


def with_asset_name(df: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Add ``asset_fullname``, the tracked asset's display name, using an exact ticker match."""
    asset_names = tracked_assets.select("ticker", "display_name").toDF(
        ASSET, "asset_fullname"
    )
    return df.join(asset_names, ASSET, "left").fillna(
        {"asset_fullname": UNKNOWN_ASSET_NAME}
    )


def distinct_assets(df: DataFrame) -> DataFrame:
    """Return the distinct tickers, including null and empty values."""
    return df.select(ASSET).distinct()


def asset_dimension(ticks: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Build the asset dimension: one row per traded ticker, excluding assets with only posts."""
    return with_asset_name(distinct_assets(ticks), tracked_assets).select(
        surrogate_key(ASSET).alias("asset_key"),
        ASSET,
        "asset_fullname",
        lit(ASSET_CLASS).alias("asset_class"),
    )
