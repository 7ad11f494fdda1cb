"""Reports on the panic index: bands, trend, daily summaries, episodes and market breadth.

``signals`` are valid ticks with the measures from :func:`tickmood.models.marts.tick_signals`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    row_number,
    sort_array,
    struct,
    when,
)

from tickmood.functions.clock import MINUTE, bucket_start, to_utc_date
from tickmood.functions.columns import round_for_comparison
from tickmood.functions.measures import panic_band
from tickmood.models.marts import (
    add_signals,
    bucket_sentiment,
    read_valid_signals,
    with_asset_name,
)
from tickmood.models.minutes import group_by_minute
from tickmood.models.staging import read_valid_feeds
from tickmood.operators.joins import with_trailing_totals
from tickmood.operators.series import Series
from tickmood.operators.totals import count_of, max_of, sum_of
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    EVENT_DATE,
    PANIC,
    SEQ,
    TIME,
    TRACKED_ASSETS,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import read_table


def count_daily_bands(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the count and share of ticks in each panic band, per asset and day."""
    daily_total = F.sum("ticks").over(Window.partitionBy(ASSET, EVENT_DATE))
    band = panic_band(PANIC, settings).alias("band")
    return (
        signals.groupBy(ASSET, to_utc_date(TIME).alias(EVENT_DATE), band)
        .agg(count("*").alias("ticks"))
        .withColumn("share", col("ticks") / daily_total)
    )


def compute_panic_trend(
    signals: DataFrame, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """For each tick, compute its asset's tick count, mean and max panic over ``lookback``."""
    aggregates = {
        "ticks": count_of(),
        "total": sum_of(PANIC),
        "max_panic": max_of(PANIC),
    }
    mean_panic = (col("total") / col("ticks")).alias("mean_panic")
    windowed = with_trailing_totals(
        signals.select(SEQ, ASSET, TIME, PANIC), aggregates, lookback
    )
    return windowed.select(SEQ, ASSET, TIME, "ticks", mean_panic, "max_panic")


def build_daily_summary(signals: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Return the name, tick count, mean and max panic, and anomaly count per asset and date."""
    daily_stats = signals.groupBy(ASSET, to_utc_date(TIME).alias(EVENT_DATE)).agg(
        count("*").alias("ticks"),
        avg(PANIC).alias("mean_panic"),
        F.max(PANIC).alias("max_panic"),
        count_if(ANOMALY).alias("anomalies"),
    )
    return with_asset_name(daily_stats, tracked_assets).select(
        ASSET,
        EVENT_DATE,
        "asset_fullname",
        "ticks",
        "mean_panic",
        "max_panic",
        "anomalies",
    )


def find_panic_episodes(
    ticks: DataFrame, posts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find episodes running from a panic-band tick to the next quiet-band tick (exclusive)."""
    band = col("band")
    sort_key = struct(TIME, SEQ)
    is_panic = band == "panic"
    is_quiet = band == "quiet"
    aggregates = {
        "last_panic": max_of(when(is_panic, sort_key)),
        "last_quiet": max_of(when(is_quiet, sort_key)),
    }
    series = Series.plan(ticks, before=1)
    signals = add_signals(
        series, series.split(ticks), bucket_sentiment(posts, settings), settings
    )
    banded = signals.withColumn("band", panic_band(PANIC, settings))

    # At most one episode lies between consecutive quiet ticks, so the earlier tick is its key.
    was_in_episode = coalesce(
        col("last_panic") > col("last_quiet"), col("last_panic").isNotNull()
    )
    return (
        series.running(banded, aggregates, inclusive=False)
        .where(is_panic | was_in_episode)
        .groupBy(ASSET, "last_quiet")
        .agg(
            F.min(sort_key)[SEQ].alias("start_seq"),
            F.min(TIME).alias("started_at"),
            F.max(when(is_quiet, col(TIME))).alias("ended_at"),
            count_if(~is_quiet).alias("ticks"),
            F.max(PANIC).alias("peak_panic"),
        )
        .drop("last_quiet")
    )


def compute_panic_breadth(
    signals: DataFrame, top_n: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count uneasy and panicking assets and list the top ``top_n``, by peak panic per minute."""
    level = col("level")
    rank = row_number().over(Window.partitionBy("minute").orderBy(level.desc(), ASSET))
    top_asset = when((col("rank") <= top_n) & (level > 0), struct("rank", ASSET))
    return (
        group_by_minute(signals)
        .agg(round_for_comparison(F.max(PANIC)).alias("level"))
        .withColumn("rank", rank)
        .groupBy("minute")
        .agg(
            bucket_start("minute").alias("minute_start"),
            count("*").alias("assets"),
            count_if(level >= settings.quiet_below).alias("uneasy_assets"),
            count_if(level > settings.panic_above).alias("panic_assets"),
            avg(level).alias("mean_level"),
            sort_array(collect_list(top_asset))[ASSET].alias("top_assets"),
        )
        .drop("minute")
    )


def panic_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each asset's daily ticks in the panic, middle and quiet bands."""
    return count_daily_bands(read_valid_signals(spark, data_dir))


def five_minute_panic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate panic per tick over a trailing five-minute window (time-based, not row-based)."""
    return compute_panic_trend(read_valid_signals(spark, data_dir))


def daily_asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per asset and day with its name, panic statistics and anomaly count."""
    tracked_assets = read_table(spark, data_dir, TRACKED_ASSETS)
    return build_daily_summary(read_valid_signals(spark, data_dir), tracked_assets)


def panic_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panic-selling episodes, from the index rising above 0.7 until it falls below 0.3."""
    return find_panic_episodes(*read_valid_feeds(spark, data_dir))


def market_panic_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how widespread panic is each minute and list the assets with the highest panic."""
    return compute_panic_breadth(read_valid_signals(spark, data_dir))
