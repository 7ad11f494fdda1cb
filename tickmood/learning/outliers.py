"""Unsupervised outlier scoring for ticks, with no manually tuned threshold.

Price move, volume and sentiment are each standardized by their per-asset median and spread. The
score is the Mahalanobis distance of the three, so rare combinations score higher than common
ones.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickmood.functions.columns import clip_symmetric
from tickmood.models.marts import read_valid_signals
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    PRICE,
    PRIOR_PRICE,
    SENTIMENT,
    SEQ,
    TIME,
    VOLUME,
)
from tickmood.scratch import materialize

FEATURES = ("move", "volume", "sentiment")

# The middle 80% of a normal distribution spans this many standard deviations.
_DECILE_SPAN = 2.563
_QUANTILE_ACCURACY = 1000

# Z-scores are clipped to this when estimating their covariance, so outliers do not distort it.
_INLIER_LIMIT = 3.0
_VARIANCE_FLOOR = 0.01


def compute_robust_z_scores(signals: DataFrame) -> DataFrame:
    """Convert each valid tick's features to per-asset robust z-scores; missing values become 0."""
    features = materialize(
        signals.select(
            SEQ,
            ASSET,
            TIME,
            ANOMALY,
            (log(PRICE) - log(PRIOR_PRICE)).alias("move"),
            when(col(VOLUME) >= 0, log1p(VOLUME)).alias("volume"),
            col(SENTIMENT).alias("sentiment"),
        )
    )
    asset_stats = materialize(
        features.groupBy(ASSET).agg(*[_norm(name) for name in FEATURES])
    )

    def standardize(name: str) -> Column:
        stats = col(f"{name}_norm")
        z_score = try_divide(col(name) - stats["centre"], stats["spread"])
        return coalesce(z_score, lit(0.0)).alias(f"{name}_surprise")

    return features.join(asset_stats, ASSET).select(
        SEQ, ASSET, TIME, ANOMALY, *map(standardize, FEATURES)
    )


def _norm(name: str) -> Column:
    """Compute a feature's median and spread, using the stddev if the interdecile range is 0."""
    quantiles = percentile_approx(name, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    interdecile_range = quantiles[2] - quantiles[0]
    spread = when(interdecile_range > 0, interdecile_range / _DECILE_SPAN).otherwise(
        stddev_pop(name)
    )
    return struct(quantiles[1].alias("centre"), spread.alias("spread")).alias(
        f"{name}_norm"
    )


def score_outliers(z_scores: DataFrame, outlier_fraction: float = 0.01) -> DataFrame:
    """Add ``outlier_score`` and flag roughly the top ``outlier_fraction`` as ``is_outlier``."""
    values = [col(f"{name}_surprise") for name in FEATURES]
    clipped = [clip_symmetric(value, _INLIER_LIMIT) for value in values]
    moments = z_scores.agg(*[avg(a * b) for a in clipped for b in clipped]).first()
    covariance = np.array([moment or 0.0 for moment in moments]).reshape(
        len(values), -1
    )
    whitening_matrix = np.linalg.inv(
        np.linalg.cholesky(covariance + _VARIANCE_FLOOR * np.eye(len(values)))
    )
    whitened = [
        sum(value * weight for value, weight in zip(values, row))
        for row in whitening_matrix.tolist()
    ]
    scored = z_scores.withColumn("outlier_score", sqrt(sum(x * x for x in whitened)))
    threshold = scored.agg(
        percentile_approx("outlier_score", 1 - outlier_fraction)
    ).first()[0]
    return scored.withColumn("is_outlier", col("outlier_score") > (threshold or 0.0))


def learned_tick_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid tick's outlier score, feature z-scores and rule-based anomaly flag."""
    return score_outliers(compute_robust_z_scores(read_valid_signals(spark, data_dir)))
