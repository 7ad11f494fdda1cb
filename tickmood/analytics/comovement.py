"""Co-movement of asset prices with their own sentiment and with other assets.

All functions expect validated ticks and posts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lit,
    percentile_approx,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tickmood.functions.columns import round_for_comparison
from tickmood.models.marts import distinct_assets
from tickmood.models.minutes import group_by_minute, minute_returns
from tickmood.models.rolling import anomalous_ticks
from tickmood.models.staging import read_valid_feeds, read_valid_ticks
from tickmood.operators.graphs import connected_components, page_rank
from tickmood.operators.minutes import with_minute_windows
from tickmood.operators.moments import pair_moments
from tickmood.schemas import ASSET, SCORE
from tickmood.scratch import materialize

# A variance below this fraction of the mean square is treated as rounding error in a constant series.
_NOISE_TOLERANCE = 1e-12


def compute_lead_lag(
    ticks: DataFrame, posts: DataFrame, max_lag: int = 5, min_pairs: int = 10
) -> DataFrame:
    """Cross-correlate minute sentiment and returns per asset; sentiment leads at positive lags."""
    lagged_sentiment = (
        group_by_minute(posts)
        .agg(round_for_comparison(avg(SCORE)).alias("mood"))
        .withColumn("lag_minutes", explode(sequence(lit(-max_lag), lit(max_lag))))
        .withColumn("minute", col("minute") + col("lag_minutes"))
    )
    both_vary = (F.min("mood") < F.max("mood")) & (
        F.min("log_return") < F.max("log_return")
    )
    stddev_product = stddev_pop("mood") * stddev_pop("log_return")
    correlation = when(
        both_vary, try_divide(covar_pop("mood", "log_return"), stddev_product)
    )
    return (
        lagged_sentiment.join(minute_returns(ticks), [ASSET, "minute"])
        .groupBy(ASSET, "lag_minutes")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .where(col("pairs") >= min_pairs)
    )


def correlate_returns(ticks: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Compute return covariance and correlation for each asset pair over their common minutes."""
    returns = materialize(minute_returns(ticks).select(ASSET, "minute", "log_return"))
    # Both statistics are shift-invariant, so centre each series to avoid catastrophic cancellation.
    # Materialize the approximate medians so that a retried task uses the same offset.
    medians = materialize(
        returns.groupBy(ASSET)
        .agg(
            count("*").alias("returns"),
            percentile_approx("log_return", 0.5).alias("centre"),
        )
        .where(col("returns") >= min_minutes)
    )
    centred = returns.join(medians, ASSET).withColumn(
        "x", col("log_return") - col("centre")
    )

    def mean(term: str) -> Column:
        return col(f"sum_{term}") / col("minutes")

    def stddev(side: str) -> Column:
        variance = mean(side + side) - mean(side) * mean(side)
        return when(variance > _NOISE_TOLERANCE * mean(side + side), sqrt(variance))

    covariance = mean("ab") - mean("a") * mean("b")
    return (
        pair_moments(centred, "x")
        .where(col("minutes") >= min_minutes)
        .select(
            "asset_a",
            "asset_b",
            col("minutes").alias("common_minutes"),
            covariance.alias("covariance"),
            (covariance / (stddev("a") * stddev("b"))).alias("correlation"),
        )
    )


def cluster_assets(
    ticks: DataFrame, min_minutes: int = 30, min_percent: int = 70
) -> DataFrame:
    """Cluster assets into the connected components of their co-movement graph.

    Two assets share an edge if both move in at least ``min_minutes`` common minutes, and in the
    same direction in at least ``min_percent`` percent of those minutes.
    """
    direction = signum(col("close") - col("prior_close")).alias("move")
    moves = materialize(
        minute_returns(ticks).select(ASSET, "minute", direction).where("move <> 0")
    )
    same_direction_minutes = (col("minutes") + col("sum_ab")) / 2
    edges = materialize(
        pair_moments(moves, "move")
        .where(col("minutes") >= min_minutes)
        .where(same_direction_minutes * 100 >= col("minutes") * min_percent)
        .select(col("asset_a").alias("source"), col("asset_b").alias("target"))
    )
    degrees = edges.select(explode(array("source", "target")).alias(ASSET)).groupBy(
        ASSET
    )
    components = connected_components(edges).toDF(ASSET, "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        distinct_assets(ticks)
        .join(degrees.agg(count("*").alias("links")), ASSET, "left")
        .join(components, ASSET, "left")
        .withColumn("cluster_id", coalesce("cluster_id", ASSET))
        .join(cluster_sizes, "cluster_id", "left")
        .fillna({"cluster_size": 1, "links": 0})
        .select(ASSET, "cluster_id", "cluster_size", "links")
    )


def rank_contagion(anomalies: DataFrame, lookback: int = 5) -> DataFrame:
    """Rank assets by PageRank over a graph linking each anomaly onset to recent earlier onsets.

    An onset is a minute with an anomalous tick and none in the previous ``lookback`` minutes.
    Each onset has an edge to the other assets' onsets in the previous ``lookback`` minutes.
    """

    def count_recent(window: WindowSpec) -> dict[str, Column]:
        return {"recent": count("*").over(window.rangeBetween(-lookback, -1))}

    minutes = with_minute_windows(
        group_by_minute(anomalies).count(), count_recent, before=lookback
    )
    onsets = materialize(minutes.where("recent = 0").select(ASSET, "minute"))
    lag = col("since")
    lagged = onsets.withColumn(
        "since", explode(sequence(lit(0), lit(lookback)))
    ).withColumns(
        {
            "minute": col("minute") + lag,
            "starts": when(lag == 0, 1),
            "has_started": when(lag > 0, 1),
        }
    )
    edges = pair_moments(lagged, "starts", "has_started").select(
        "asset_a", "asset_b", "minutes"
    )
    counts = onsets.groupBy(ASSET).agg(count("*").alias("onsets"))
    scores = page_rank(
        counts.select(ASSET).toDF("node"), edges.toDF("source", "target", "weight")
    )
    return counts.join(scores.toDF(ASSET, "score"), ASSET)


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each asset's sentiment leads or lags its returns, by up to five minutes."""
    return compute_lead_lag(*read_valid_feeds(spark, data_dir))


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate minute returns for each asset pair with at least 30 minutes in common."""
    return correlate_returns(read_valid_ticks(spark, data_dir))


def comoving_asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets whose prices move together, directly or transitively."""
    return cluster_assets(read_valid_ticks(spark, data_dir))


def anomaly_contagion_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by how strongly their anomalies lead those of other assets."""
    return rank_contagion(anomalous_ticks(read_valid_ticks(spark, data_dir)))
