"""Audit the landed feeds for lateness, asset coverage and tick-to-post join coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    upper,
    when,
)

from tickmood.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_div,
    duration_to_micros,
    to_epoch_micros,
)
from tickmood.models.staging import (
    has_asset_and_time,
    union_feeds,
    read_posts,
    read_ticks,
)
from tickmood.operators.joins import broadcast_if_small
from tickmood.operators.quantiles import (
    histogram_bin,
    exact_quantiles,
    find_quantile_bins,
)
from tickmood.operators.series import Series
from tickmood.operators.totals import max_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, FEED, LANDED, PRICE_FEED, SEQ, TIME, TRACKED_ASSETS
from tickmood.scratch import materialize
from tickmood.sources.tables import read_table

DELAY_QUANTILES = {"median_delay_us": 50, "p99_delay_us": 99, "max_delay_us": 100}
JOIN_BUCKETS = {"exact": MICROSECOND, "second": SECOND, "minute": MINUTE, "hour": HOUR}


def profile_lateness(
    ticks: DataFrame, posts: DataFrame, late_after: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute exact delay quantiles and late, early and out-of-order counts per feed and asset.

    Takes two passes after sampling segment boundaries. The first computes the delay histogram and
    each segment's max event time. The second counts rows and selects candidate quantile values.
    """
    keys = [FEED, ASSET]
    delay = col("delay")
    events = union_feeds(ticks, posts).where(has_asset_and_time())
    events = events.withColumn("delay", to_epoch_micros(LANDED) - to_epoch_micros(TIME))
    series = Series.plan(events, keys, (LANDED, SEQ))
    segmented = series.split(
        events.select(*keys, LANDED, SEQ, TIME, delay, histogram_bin("delay"))
    )
    histogram = materialize(
        series.grouped(segmented, "bin").agg(
            count("*").alias("count"), F.max(TIME).alias(TIME)
        )
    )
    bins = find_quantile_bins(histogram, keys, list(DELAY_QUANTILES.values()))
    conditions = {
        "late_rows": delay > duration_to_micros(late_after),
        "early_rows": delay < 0,
        "out_of_order_rows": col(TIME) < col("newest"),
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    value_counts = materialize(
        series.running(segmented, {"newest": max_of(TIME)}, summary=histogram)
        .join(broadcast_if_small(bins, bins.count()), [*keys, "bin"], "left")
        .groupBy(*keys, when(col("wanted").isNotNull(), delay).alias("value"))
        .agg(count("*").alias("count"), *count_exprs)
    )
    counts = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        *[F.sum(name).alias(name) for name in conditions]
    )
    quantiles = exact_quantiles(value_counts, bins, keys)
    quantile_exprs = [
        F.max(when(col("percent") == percentile, col("value"))).alias(name)
        for name, percentile in DELAY_QUANTILES.items()
    ]
    return counts.join(quantiles.groupBy(*keys).agg(*quantile_exprs), keys)


def audit_asset_coverage(
    ticks: DataFrame,
    posts: DataFrame,
    tracked_assets: DataFrame,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Report activity and suggested spelling for each ticker in either feed or the allow-list."""
    is_tick = col(FEED) == PRICE_FEED
    allow_list = tracked_assets.select(
        col("ticker").alias(ASSET), lit(True).alias("listed")
    )
    asset_stats = materialize(
        union_by_name(union_feeds(ticks, posts), allow_list)
        .groupBy(ASSET)
        .agg(
            (count("listed") > 0).alias("is_tracked"),
            count_if(is_tick).alias("ticks"),
            count_if(~is_tick).alias("posts"),
            F.max(when(is_tick, col(TIME))).alias("last_tick_at"),
            F.max(when(~is_tick, col(TIME))).alias("last_post_at"),
            F.max(when(is_tick, col(LANDED))).alias(LANDED),
        )
    )
    stale_cutoff = asset_stats.select(F.max(LANDED)).scalar() - lit(stale_after)
    is_misspelled = ~col("is_tracked") & (upper(trim(ASSET)) == col("likely_ticker"))
    return (
        asset_stats.where(col(ASSET).isNotNull())
        .withColumn("is_stale", coalesce(col("last_tick_at") < stale_cutoff, lit(True)))
        .join(
            tracked_assets.select(col("ticker").alias("likely_ticker")),
            is_misspelled,
            "left",
        )
        .drop(LANDED)
    )


def compare_join_buckets(ticks: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute tick-to-post join cardinality per asset and bucket width without running the join."""
    buckets = [
        struct(
            lit(name).alias("bucket"),
            floor_div("at", duration_to_micros(width)).alias("number"),
        )
        for name, width in JOIN_BUCKETS.items()
    ]
    is_tick = col(FEED) == PRICE_FEED
    tick_count = col("ticks")
    post_count = col("posts")
    return (
        union_feeds(ticks, posts)
        .where(has_asset_and_time())
        .withColumn("at", to_epoch_micros(TIME))
        .select(FEED, ASSET, inline(array(*buckets)))
        .groupBy(ASSET, "bucket", "number")
        .agg(count_if(is_tick).alias("ticks"), count_if(~is_tick).alias("posts"))
        .groupBy(ASSET, "bucket")
        .agg(
            F.sum(tick_count).alias("ticks"),
            F.sum(when(post_count > 0, tick_count).otherwise(0)).alias("matched_ticks"),
            F.sum(when(post_count > 1, tick_count).otherwise(0)).alias("crowded_ticks"),
            F.sum(tick_count * post_count).alias("matching_pairs"),
            F.sum(when(tick_count == 0, post_count).otherwise(0)).alias("unused_posts"),
        )
        .where("ticks > 0")
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order data in each feed, to tune allowed lateness for streaming."""
    return profile_lateness(read_ticks(spark, data_dir), read_posts(spark, data_dir))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which assets are tracked but inactive or stale, untracked, or found only in posts."""
    tracked_assets = read_table(spark, data_dir, TRACKED_ASSETS)
    return audit_asset_coverage(
        read_ticks(spark, data_dir), read_posts(spark, data_dir), tracked_assets
    )


def sentiment_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that match a post on exact timestamp, second, minute or hour."""
    return compare_join_buckets(
        read_ticks(spark, data_dir), read_posts(spark, data_dir)
    )
