"""Data tests for the built models: column checks and panic mart invariants.

These are stricter than the quality gate, which allows null volumes, null text and unknown tags.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from tickmood.models.layers import STAGED_PRICES, STAGED_SENTIMENT, Layers
from tickmood.operators.unions import union_by_name
from tickmood.quality.rules import duplicate_grain
from tickmood.schemas import (
    ANOMALY,
    ANOMALY_MART,
    ASSET,
    ASSET_DIMENSION,
    MARTS,
    PANIC,
    PANIC_MART,
    PRICE,
    SCORE,
    SENTIMENT,
    TEXT,
    TIME,
    VOLUME,
)
from tickmood.sources.warehouse import Release

# Not-null and uniqueness constraints for each model.
NOT_NULL = {
    STAGED_PRICES: (TIME, ASSET, PRICE, VOLUME),
    STAGED_SENTIMENT: (TIME, ASSET, TEXT, SCORE),
    ASSET_DIMENSION: ("asset_key", ASSET),
    PANIC_MART: (ASSET, TIME, PANIC),
    ANOMALY_MART: ("anomaly_key", ASSET, ANOMALY),
}
UNIQUE = {ASSET_DIMENSION: ("asset_key", ASSET), ANOMALY_MART: ("anomaly_key",)}

# Models that must contain only tracked tickers.
TRACKED_ONLY = (STAGED_PRICES, STAGED_SENTIMENT, ASSET_DIMENSION, PANIC_MART)


def out_of_bounds(panic_mart: DataFrame) -> DataFrame:
    """Return the rows whose panic index is outside [0, 1]."""
    return panic_mart.where(~col(PANIC).between(0, 1))


def find_violations(panic_mart: DataFrame) -> DataFrame:
    """Return violations of the panic mart's invariants. A non-empty result fails the test."""
    out_of_range = out_of_bounds(panic_mart).withColumns(
        {"failure_reason": lit("out_of_bounds"), "copies": lit(1).cast("bigint")}
    )
    duplicates = duplicate_grain(panic_mart, (ASSET, TIME))
    return union_by_name(
        out_of_range, duplicates.withColumn("failure_reason", lit("duplicate_grain"))
    ).select(ASSET, TIME, PANIC, "failure_reason", "copies")


def score_range(panic_mart: DataFrame) -> DataFrame:
    """Return the panic mart's row count and its min and max panic and sentiment scores."""
    return panic_mart.agg(
        F.count("*").alias("ticks"),
        F.min(PANIC).alias("min_panic"),
        F.max(PANIC).alias("max_panic"),
        F.min(SENTIMENT).alias("min_sentiment"),
        F.max(SENTIMENT).alias("max_sentiment"),
    )


def check_models(
    models: Mapping[str, DataFrame], tracked_assets: DataFrame
) -> DataFrame:
    """Run all column checks, even if some fail, and return one row per model, column and rule.

    ``failures`` counts null rows, distinct duplicated values or distinct untracked tickers. Each
    model is scanned once to aggregate by ticker, plus once per uniqueness check.
    """
    allow_list = tracked_assets.select(
        col("ticker").alias(ASSET), lit(True).alias("listed")
    ).distinct()
    results = []
    for model, columns in NOT_NULL.items():
        null_counts = struct(
            *[count_if(col(name).isNull()).alias(name) for name in columns]
        )
        ticker_stats = models[model].groupBy(ASSET).agg(null_counts.alias("nulls"))
        failure_counts = {
            (name, "not_null"): F.sum(col("nulls")[name]) for name in columns
        }
        if model in TRACKED_ONLY:
            ticker_stats = ticker_stats.join(allow_list, ASSET, "left")
            failure_counts[ASSET, "accepted_values"] = F.count(ASSET) - F.count(
                "listed"
            )
        results.append(_aggregate_check_results(ticker_stats, model, failure_counts))
    for model, columns in UNIQUE.items():
        for name in columns:
            duplicates = duplicate_grain(models[model], [name])
            results.append(
                _aggregate_check_results(
                    duplicates, model, {(name, "unique"): F.count(name)}
                )
            )
    return union_by_name(*results).withColumn("passed", col("failures") == 0)


def check_release(
    layers: Layers, release: Release, tracked_assets: DataFrame
) -> DataFrame:
    """Run :func:`check_models` on the staging layer and the release's marts."""
    staged = {STAGED_PRICES: layers.ticks, STAGED_SENTIMENT: layers.posts}
    return check_models(
        {**staged, **{name: release.read(name) for name in MARTS}}, tracked_assets
    )


def _aggregate_check_results(
    df: DataFrame, model: str, failure_counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    checks = [
        struct(
            lit(model).alias("model"),
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            coalesce(count, lit(0)).alias("failures"),
        )
        for (name, rule), count in failure_counts.items()
    ]
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))
