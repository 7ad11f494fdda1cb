"""Market regime detection with k-means on hourly price range, activity and sentiment per asset."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from tickmood.functions.clock import HOUR, time_bucket
from tickmood.models.staging import read_valid_feeds
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, PRICE, SCORE, TIME
from tickmood.scratch import materialize
from tickmood.threads import run_concurrently

FEATURES = ("price_range", "activity", "mood")


def build_hourly_features(ticks: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute log price range, log tick count and mean post score per asset and hour.

    Hours without valid ticks are dropped.
    """
    return (
        union_by_name(ticks, posts)
        .groupBy(ASSET, time_bucket(TIME, HOUR).alias("hour_start"))
        .agg(
            log(F.max(PRICE) / F.min(PRICE)).alias("price_range"),
            log(count(PRICE)).alias("activity"),
            coalesce(avg(SCORE), lit(0.0)).alias("mood"),
        )
        .where(col("price_range").isNotNull())
    )


def assign_regimes(
    hourly_features: DataFrame, num_regimes: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each hour's ``regime``, numbered from 0 in ascending order of price range.

    Features are scaled to unit variance. The lowest-cost of ``num_runs`` k-means runs is used.
    """
    hourly_features = materialize(hourly_features)
    num_clusters = (
        hourly_features.select(*FEATURES).distinct().limit(num_regimes).count()
    )
    if num_clusters < 2:
        return hourly_features.withColumn("regime", lit(0))
    stddevs = hourly_features.agg(*[stddev_pop(name) for name in FEATURES]).first()
    scaled = [col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs)]
    points = hourly_features.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=seed)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        hourly_features.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    by_price_range = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    regime = array_position(lit(by_price_range), col("prediction")) - 1
    return best_model.transform(points).select(
        *hourly_features.columns, regime.cast("int").alias("regime")
    )


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each asset's hours into four regimes, ordered by ascending price range."""
    return assign_regimes(build_hourly_features(*read_valid_feeds(spark, data_dir)))
