"""Panic index backtests: point-in-time scoring, parameter sweeps and forward returns.

All functions expect validated ticks and posts.
"""

import itertools
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    struct,
)

from tickmood.functions.clock import MINUTE
from tickmood.functions.columns import round_for_comparison
from tickmood.functions.measures import panic_band, panic_score
from tickmood.models.marts import read_valid_signals
from tickmood.models.minutes import group_by_minute
from tickmood.models.rolling import (
    latest_score_per_bucket,
    rolling_prices_with_lookups,
    rolling_sentiment,
    sentiment_validity_intervals,
)
from tickmood.models.staging import read_valid_feeds
from tickmood.operators.minutes import value_at_minute_offset, with_minute_windows
from tickmood.operators.newest import latest_value
from tickmood.schemas import (
    ASSET,
    DROP,
    PANIC,
    PRICE,
    ROLLING_SCORE,
    SENTIMENT,
    SEQ,
    TIME,
)
from tickmood.settings import DEFAULTS, Settings


def point_in_time_panic(
    ticks: DataFrame,
    posts: DataFrame,
    max_post_age: timedelta = 5 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the panic index with an as-of join to the latest post within ``max_post_age``."""
    latest_posts = sentiment_validity_intervals(
        rolling_sentiment(posts, settings), max_post_age
    )
    sentiment = coalesce(col("post")[ROLLING_SCORE], lit(0.0))
    return rolling_prices_with_lookups(ticks, {"post": latest_posts}, settings).select(
        SEQ,
        ASSET,
        TIME,
        col("post")[SEQ].alias("post_seq"),
        sentiment.alias(SENTIMENT),
        panic_score(DROP, sentiment, settings).alias(PANIC),
    )


def sweep_panic_parameters(
    ticks: DataFrame,
    posts: DataFrame,
    bucket_minutes: Sequence[int] = (1, 5, 60),
    price_weight_percents: Sequence[int] = (20, 40, 60, 80),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute mean panic and ticks per band for each join bucket and weight, with a single sort."""
    scored = rolling_sentiment(posts, settings)
    lookups = {
        f"mood{width}": latest_score_per_bucket(scored, width * MINUTE)
        for width in bucket_minutes
    }
    enriched_ticks = rolling_prices_with_lookups(ticks, lookups, settings)

    def summarize(width: int, percent: int) -> Column:
        weighted = replace(
            settings, drop_weight=percent / 100, sentiment_weight=1 - percent / 100
        )
        panic = panic_score(DROP, f"mood{width}", weighted)
        panic_count = count_if(round_for_comparison(panic) > settings.panic_above)
        quiet_count = count_if(round_for_comparison(panic) < settings.quiet_below)
        return struct(
            lit(width).alias("bucket_minutes"),
            lit(percent).alias("price_weight_percent"),
            avg(panic).alias("mean_panic"),
            panic_count.alias("panic_ticks"),
            (count("*") - panic_count - quiet_count).alias("middle_ticks"),
            quiet_count.alias("quiet_ticks"),
        )

    metrics = itertools.starmap(
        summarize, itertools.product(bucket_minutes, price_weight_percents)
    )
    return enriched_ticks.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def compute_forward_returns_by_band(
    signals: DataFrame,
    horizons: Sequence[int] = (1, 5, 15),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate forward log returns by horizon in minutes and panic band at each minute's close."""
    closes = (
        group_by_minute(signals)
        .agg(latest_value(struct(PRICE, PANIC)).alias("last"))
        .select(ASSET, "minute", "last.*")
    )

    def get_forward_closes(window: WindowSpec) -> dict[str, Column]:
        forward_closes = [
            struct(
                lit(horizon).alias("horizon_minutes"),
                value_at_minute_offset(PRICE, horizon, window).alias("later_close"),
            )
            for horizon in horizons
        ]
        return {"later": array(*forward_closes)}

    log_return = log(col("later_close") / col(PRICE))
    return (
        with_minute_windows(closes, get_forward_closes, after=max(horizons))
        .select(PRICE, panic_band(PANIC, settings).alias("band"), inline("later"))
        .where(col("later_close").isNotNull())
        .groupBy("band", "horizon_minutes")
        .agg(
            count("*").alias("observations"),
            avg(log_return).alias("mean_return"),
            avg((log_return < 0).cast("double")).alias("share_down"),
        )
    )


def panic_index_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a backtest-safe panic index, without the mart's intra-minute look-ahead bias."""
    return point_in_time_panic(*read_valid_feeds(spark, data_dir))


def panic_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the panic index and its bands to weights and join bucket width."""
    return sweep_panic_parameters(*read_valid_feeds(spark, data_dir))


def panic_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 15-minute forward returns by the panic band at each minute's close."""
    return compute_forward_returns_by_band(read_valid_signals(spark, data_dir))
