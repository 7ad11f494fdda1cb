"""Temporal joins that return one row per input row and avoid a per-asset cross join.

Each join unions both sides into one timeline and propagates values with window functions.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, explode, last, lit, struct, when

from tickmood.functions.clock import floor_div, duration_to_micros, to_epoch_micros
from tickmood.operators.series import Series
from tickmood.operators.totals import MergeableAggregate
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, SEQ, TIME
from tickmood.settings import max_broadcast_rows

_EVENT, _PROBE, _ECHO = range(3)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= max_broadcast_rows(df.sparkSession) else df


def interval_join(
    series: Series, df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add to each segmented row the ``value`` of every lookup's interval containing its timestamp.

    A lookup holds half-open ``[valid_from, valid_until)`` intervals that are disjoint per asset.
    Intervals are replicated to the segments they overlap, so ``df`` keeps the partitioning and
    sort order that its other windows need.
    """
    intervals = union_by_name(
        *[
            lookup.select(
                ASSET,
                col("valid_from").alias(TIME),
                lit(None).cast(df.schema[SEQ].dataType).alias(SEQ),
                "valid_until",
                struct("valid_until", "value").alias(name),
            )
            for name, lookup in lookups.items()
        ]
    )
    running_window = series.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_intervals = {
        name: last(name, ignorenulls=True).over(running_window) for name in lookups
    }
    unexpired_values = {
        name: when(col(TIME) < col(name)["valid_until"], col(name)["value"])
        for name in lookups
    }
    return (
        union_by_name(df, series.cover(intervals, "valid_until"))
        .withColumns(latest_intervals)
        .where(col("valid_until").isNull())
        .withColumns(unexpired_values)
        .drop("valid_until")
    )


def with_trailing_totals(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    lookback: timedelta,
    *,
    is_event: Column | bool = True,
    is_probe: Column | bool = True,
) -> DataFrame:
    """For each probe row, aggregate its asset's event rows over the trailing ``lookback`` window.

    Both window bounds are inclusive, and an aggregate over no events is null. Time is divided into
    buckets of length ``lookback``, so every window is a prefix of one bucket plus a suffix of the
    previous one. Each event is copied one bucket later (``_ECHO``); a probe then merges a running
    aggregate over the preceding events with one over the following copies. This costs two sorts,
    regardless of how many events a window contains.
    """
    bucket_micros = duration_to_micros(lookback)
    event_filter = lit(is_event)
    probe_filter = lit(is_probe)
    role = col("_role")
    shifted_micros = col("_micros") + when(role == _ECHO, bucket_micros).otherwise(0)
    timeline = (
        df.withColumn("_micros", to_epoch_micros(TIME))
        .withColumn("_role", explode(lit([_EVENT, _PROBE, _ECHO])))
        .where(when(role == _PROBE, probe_filter).otherwise(event_filter))
        .withColumns(
            {"_at": shifted_micros, "_bucket": floor_div(shifted_micros, bucket_micros)}
        )
    )
    partial_aggs = {}
    for name, agg in aggregates.items():
        partial_aggs[f"_start_{name}"] = agg.where(role == _EVENT)
        partial_aggs[f"_end_{name}"] = agg.where(role == _ECHO).from_the_end()

    series = Series.plan(timeline, (ASSET, "_bucket"), ("_at", "_role", SEQ))
    timeline = series.running(series.split(timeline), partial_aggs)
    merged_cols = [
        agg.merge(col(f"_end_{name}"), col(f"_start_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return timeline.where(role == _PROBE).select(*df.columns, *merged_cols)
