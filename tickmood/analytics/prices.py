"""Price history: OHLCV bars, forward-filled minute series, drawdowns and EWMA volatility.

All functions expect validated ticks and posts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickmood.functions.clock import (
    DAY,
    HOUR,
    bucket_start,
    from_epoch_micros,
    to_epoch_micros,
    time_bucket,
)
from tickmood.models.minutes import group_by_minute, minute_closes
from tickmood.models.rolling import rolling_sentiment
from tickmood.models.staging import read_valid_feeds, read_valid_ticks
from tickmood.operators.decay import with_decayed_sum
from tickmood.operators.minutes import forward_fill
from tickmood.operators.newest import latest_value
from tickmood.operators.series import Series, with_running_totals
from tickmood.operators.totals import count_of, max_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, PRICE, ROLLING_SCORE, SEQ, TIME, VOLUME
from tickmood.scratch import materialize
from tickmood.settings import DEFAULTS, Settings

ROLLUP_INTERVALS = {"hour": HOUR, "day": DAY}


def build_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into minute bars, then roll those up into hourly and daily bars."""

    def merge_bars(partial_bars: DataFrame) -> DataFrame:
        return partial_bars.groupBy(ASSET, "resolution", "bar_start").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            *[
                F.sum(name).alias(name)
                for name in ("ticks", "total_volume", "turnover")
            ],
        )

    volume = greatest(VOLUME, lit(0.0))
    minute_bars = merge_bars(
        ticks.withColumns(
            {
                "resolution": lit("minute"),
                "bar_start": time_bucket(TIME),
                "first": struct(TIME, SEQ, PRICE),
                "last": struct(TIME, SEQ, PRICE),
                "high_price": col(PRICE),
                "low_price": col(PRICE),
                "ticks": lit(1),
                "total_volume": volume,
                "turnover": volume * col(PRICE),
            }
        )
    )
    rollups = [
        struct(
            lit(name).alias("resolution"),
            time_bucket("minute", width).alias("bar_start"),
        )
        for name, width in ROLLUP_INTERVALS.items()
    ]
    bars = minute_bars.drop("resolution").withColumnRenamed("bar_start", "minute")
    return union_by_name(
        minute_bars, merge_bars(bars.select("*", inline(array(*rollups))))
    ).select(
        ASSET,
        "resolution",
        "bar_start",
        col("first")[PRICE].alias("open_price"),
        "high_price",
        "low_price",
        col("last")[PRICE].alias("close_price"),
        "ticks",
        "total_volume",
        try_divide("turnover", "total_volume").alias("vwap"),
    )


def forward_fill_minutes(
    ticks: DataFrame, posts: DataFrame, max_age: int = 15, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill the per-minute close and rolling sentiment for up to ``max_age`` minutes.

    Each asset's series ends at the minute of its last tick.
    """
    closes = minute_closes(ticks)
    last_tick_times = ticks.groupBy(ASSET).agg(F.max(TIME).alias("last_tick_at"))
    sentiment = group_by_minute(rolling_sentiment(posts, settings)).agg(
        latest_value(ROLLING_SCORE).alias(ROLLING_SCORE)
    )
    return (
        forward_fill(closes, max_age)
        .join(last_tick_times, ASSET)
        .where(bucket_start("minute") <= col("last_tick_at"))
        .join(forward_fill(sentiment, max_age).drop("age"), [ASSET, "minute"], "left")
        .select(
            ASSET,
            bucket_start("minute").alias("minute_start"),
            col("close").alias("close_price"),
            col("age").alias("price_age_minutes"),
            ROLLING_SCORE,
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Find each asset's maximum drawdown and recovery time, breaking ties by earliest trough."""
    earliest_peak = struct(
        col(PRICE).alias("price"), (-to_epoch_micros(TIME)).alias("earliness")
    )
    drawdown = (col("peak.price") - col(PRICE)) / col("peak.price")
    trough = struct(
        drawdown.alias("max_drawdown"),
        from_epoch_micros(-col("peak.earliness")).alias("peak_at"),
        col("peak.price").alias("peak_price"),
        col(TIME).alias("trough_at"),
        col(PRICE).alias("trough_price"),
        col(SEQ).alias("trough_seq"),
    )
    troughs = materialize(
        with_running_totals(ticks, {"peak": max_of(earliest_peak)})
        .groupBy(ASSET)
        .agg(min_by(trough, struct(-drawdown, TIME, SEQ)).alias("trough"))
        .select(ASSET, "trough.*")
    )
    is_after_trough = (col(TIME) > col("trough_at")) | (
        (col(TIME) == col("trough_at")) & (col(SEQ) > col("trough_seq"))
    )
    recoveries = (
        ticks.join(troughs.where("max_drawdown > 0"), ASSET)
        .where(is_after_trough & (col(PRICE) >= col("peak_price")))
        .groupBy(ASSET)
        .agg(F.min(TIME).alias("recovered_at"))
    )
    return troughs.join(recoveries, ASSET, "left").drop("trough_seq")


def compute_ewma_volatility(ticks: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each tick's log return and the EWMA volatility of all returns up to that tick."""
    series = Series.plan(ticks, before=1)
    log_return = log(col(PRICE) / lag(PRICE).over(series.window()))
    returns = series.split(ticks).withColumn("log_return", log_return)
    numbered = series.running(returns, {"position": count_of()})
    # The first squared return seeds the variance, so it gets a weight of 1.
    weight = when(col("position") == 2, 1.0).otherwise(1 - decay)
    contribution = weight * col("log_return") * col("log_return")
    return with_decayed_sum(numbered, "variance", contribution, decay).select(
        SEQ, ASSET, TIME, "log_return", sqrt("variance").alias("ewma_volatility")
    )


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars with VWAP at minute, hour and day resolution."""
    return build_bars(read_valid_ticks(spark, data_dir))


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's price and sentiment by minute, forward-filling up to 15 minutes."""
    return forward_fill_minutes(*read_valid_feeds(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's largest peak-to-trough decline, which the per-tick drop ratio misses."""
    return compute_max_drawdowns(read_valid_ticks(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tick EWMA volatility over the full history, with a decay factor of 0.94."""
    return compute_ewma_volatility(read_valid_ticks(spark, data_dir))
