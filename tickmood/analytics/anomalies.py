"""Anomaly reports: episodes, their social context, and the anomaly rule's inputs.

All functions expect validated ticks and posts.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickmood.functions.clock import MINUTE, bucket_number
from tickmood.models.rolling import anomalous_ticks, rolling_prices
from tickmood.models.staging import read_valid_feeds, read_valid_ticks
from tickmood.operators.frames import with_frame_moments
from tickmood.operators.joins import with_trailing_totals
from tickmood.operators.series import Series
from tickmood.operators.totals import count_of, min_of, sum_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import (
    ASSET,
    DEVIATION,
    MEAN_PRICE,
    PRICE,
    SCORE,
    SEQ,
    TIME,
    VOLUME,
)
from tickmood.scratch import materialize
from tickmood.settings import DEFAULTS, Settings

# The rank error of percentile_approx is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def group_episodes(anomalies: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Sessionize each asset's anomalies into episodes, splitting on gaps longer than ``max_gap``.

    Ticks in the same ``max_gap``-wide time bucket always share an episode, so they are
    pre-aggregated and the window runs over one row per bucket, regardless of tick count.
    """

    def merge_intervals(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .groupBy(ASSET, "group")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("anomalies").alias("anomalies"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
                F.sum("total_volume").alias("total_volume"),
                F.max("peak_volatility").alias("peak_volatility"),
            )
            .drop("group")
        )

    tick_intervals = anomalies.withColumns(
        {
            "started_at": col(TIME),
            "ended_at": col(TIME),
            "anomalies": lit(1),
            "low_price": col(PRICE),
            "high_price": col(PRICE),
            "total_volume": col(VOLUME),
            "peak_volatility": col(DEVIATION),
        }
    )
    window = Window.partitionBy(ASSET).orderBy("started_at")
    is_start = col("started_at") > lag("ended_at").over(window) + lit(max_gap)
    buckets = merge_intervals(tick_intervals, bucket_number(TIME, max_gap)).withColumn(
        "opens", is_start
    )
    return merge_intervals(buckets, count_if("opens").over(window))


def add_social_context(
    anomalies: DataFrame,
    posts: DataFrame,
    lookback: timedelta = 5 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each anomaly, aggregate its asset's posts over the trailing ``lookback`` window."""
    is_post = col(SCORE).isNotNull()
    aggregates = {
        "posts": count_of(),
        "bearish_posts": count_of(col(SCORE) < -settings.neutral_band),
        "total_score": sum_of(SCORE),
        "worst": min_of(struct(SCORE, SEQ)),
    }
    timeline = union_by_name(
        materialize(anomalies.select(SEQ, ASSET, TIME)),
        posts.select(SEQ, ASSET, TIME, SCORE),
    )
    return (
        with_trailing_totals(
            timeline, aggregates, lookback, is_event=is_post, is_probe=~is_post
        )
        .withColumn("mean_score", col("total_score") / col("posts"))
        .withColumn("worst_post_seq", col("worst")[SEQ])
        .fillna(0, ["posts", "bearish_posts"])
        .drop(SCORE, "total_score", "worst")
    )


def sweep_thresholds(
    ticks: DataFrame,
    frame_sizes: Sequence[int] = (5, 20, 100),
    ratio_percents: Sequence[int] = (1, 2, 5, 10),
    min_volumes: Sequence[int] = (0, 2, 5),
) -> DataFrame:
    """Count flagged ticks and assets per frame size and threshold combination, with a single sort.

    Ticks are pre-aggregated by asset and the highest thresholds they exceed, so only the
    aggregated counts are exploded across the parameter grid.
    """

    def max_exceeded(
        thresholds: Sequence[int], exceeds: Callable[[int], Column]
    ) -> Column:
        return coalesce(
            *[when(exceeds(t), t) for t in sorted(thresholds, reverse=True)]
        )

    def max_exceeded_ratio(size: int) -> Column:
        stddev = sqrt(f"last{size}.variance")
        mean = col(f"last{size}.mean")
        return max_exceeded(
            ratio_percents, lambda percent: stddev > mean * (percent / 100)
        )

    series = Series.plan(ticks, before=max(frame_sizes) - 1)
    ratios = {f"ratio{size}": max_exceeded_ratio(size) for size in frame_sizes}
    tick_counts = (
        series.rejoin(
            with_frame_moments(series.split(ticks), PRICE, series.window(), frame_sizes)
        )
        .withColumns(
            {**ratios, "volume": max_exceeded(min_volumes, lambda t: col(VOLUME) > t)}
        )
        .groupBy(ASSET, "volume", *ratios)
        .agg(count("*").alias("ticks"))
    )
    # A zero-count row keeps every combination in the result when there are no ticks.
    zero_count_row = ticks.sparkSession.range(1).select(lit(0).alias("ticks"))
    frame_structs = [
        struct(lit(size).alias("frame_ticks"), col(f"ratio{size}").alias("ratio"))
        for size in frame_sizes
    ]
    is_flagged = expr("ratio >= ratio_percent AND volume >= min_volume")
    flagged_count = F.sum(when(is_flagged, col("ticks")).otherwise(0))
    return (
        union_by_name(tick_counts, zero_count_row)
        .select(ASSET, "volume", "ticks", inline(array(*frame_structs)))
        .withColumn("ratio_percent", explode(lit(list(ratio_percents))))
        .withColumn("min_volume", explode(lit(list(min_volumes))))
        .groupBy("frame_ticks", "ratio_percent", "min_volume")
        .agg(
            flagged_count.alias("flagged_ticks"),
            count_distinct(when(is_flagged, col(ASSET))).alias("flagged_assets"),
            try_divide(flagged_count, F.sum("ticks")).alias("flagged_share"),
        )
    )


def estimate_input_quantiles(
    ticks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate quantiles of relative volatility and volume; a null asset marks the overall rows."""
    measures = create_map(
        lit("relative_volatility"),
        col(DEVIATION) / col(MEAN_PRICE),
        lit("volume"),
        when(col(VOLUME) >= 0, col(VOLUME)),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", probabilities, _QUANTILE_ACCURACY)
    return (
        rolling_prices(ticks, settings)
        .select(ASSET, explode(measures).alias("measure", "value"))
        .where(col("value").isNotNull())
        .groupingSets([[ASSET, "measure"], ["measure"]], ASSET, "measure")
        .agg(
            count("*").alias("observations"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percent", "estimate"))
        .select(ASSET, "measure", "percent", "observations", "estimate")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalous ticks into episodes so that each sell-off is reported as a single row."""
    return group_episodes(anomalous_ticks(read_valid_ticks(spark, data_dir)))


def posts_before_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the posts about an asset in the five minutes before each of its anomalies."""
    ticks, posts = read_valid_feeds(spark, data_dir)
    return add_social_context(anomalous_ticks(ticks), posts)


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks the anomaly rule would flag under alternative frame sizes and thresholds."""
    return sweep_thresholds(read_valid_ticks(spark, data_dir))


def approx_anomaly_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the anomaly rule's inputs, per asset and overall."""
    return estimate_input_quantiles(read_valid_ticks(spark, data_dir))
