"""Exact quantiles per key, without a full sort.

A histogram identifies the narrow bin containing each target rank, and only the values in those
bins are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
)

from tickmood.functions.clock import floor_div
from tickmood.operators.series import with_running_totals
from tickmood.operators.totals import sum_of
from tickmood.scratch import materialize

# Bins are logarithmic and about 5% wide, so fewer than 2,000 cover the 64-bit integer range.
_BINS_PER_LOG = 20


def histogram_bin(value_col: str) -> Column:
    """Return the logarithmic histogram ``bin`` for a numeric column."""
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG).alias(
        "bin"
    )


def find_quantile_bins(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Find the bins containing each key's quantiles, given rows with a ``bin`` and a ``count``."""
    count = col("count")
    key_window = Window.partitionBy(*keys)
    target_rank = floor_div(col("total") * col("percent") + 99, 100)
    return materialize(
        histogram.groupBy(*keys, "bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("below", F.sum(count).over(key_window.orderBy("bin")) - count)
        .withColumn("total", F.sum(count).over(key_window))
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank_in_bin", target_rank - col("below"))
        .where(col("rank_in_bin").between(1, count))
        .groupBy(*keys, "bin")
        .agg(collect_list(struct("percent", "rank_in_bin")).alias("wanted"))
    )


def exact_quantiles(
    value_counts: DataFrame, bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the smallest ``value`` per key whose cumulative frequency reaches each ``percent``.

    ``value_counts`` must be materialized and hold the ``count`` of each distinct ``value``,
    covering at least the bins from :func:`find_quantile_bins`. Keys must not be null.
    """
    candidates = value_counts.select(
        *keys, "value", "count", histogram_bin("value")
    ).join(bins, [*keys, "bin"])
    candidates = candidates.select(*keys, "value", "count", inline("wanted"))
    return (
        with_running_totals(
            candidates, {"reached": sum_of("count")}, (*keys, "percent"), ("value",)
        )
        .where("reached >= rank_in_bin")
        .groupBy(*keys, "percent")
        .agg(F.min("value").alias("value"))
    )
