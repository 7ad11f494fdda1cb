"""Rolling mean and variance over window frames of several lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    struct,
    var_pop,
)


def with_frame_moments(
    df: DataFrame, value_col: str, window: WindowSpec, lengths: Sequence[int]
) -> DataFrame:
    """Add a ``last<n>`` struct of ``count``, ``mean`` and ``variance`` for each frame length ``n``.

    Spark recomputes a sliding frame for every row, so a frame whose length is a multiple of a
    shorter one is built by merging those subframes instead. ``value_col`` must not contain nulls.
    """
    for length in sorted(lengths):
        sub_length = max(
            (n for n in lengths if n < length and length % n == 0), default=None
        )
        if sub_length is None:
            frame = window.rowsBetween(1 - length, 0)
            moments = _moments_struct(
                *[agg(value_col).over(frame) for agg in (F.count, avg, var_pop)]
            )
        else:
            lagged = [
                lag(f"last{sub_length}", n).over(window)
                for n in range(sub_length, length, sub_length)
            ]
            df = df.withColumn("_parts", array(f"last{sub_length}", *lagged))
            moments = _merge_moments(
                [col("_parts")[index] for index in range(length // sub_length)]
            )
        df = df.withColumn(f"last{length}", moments)
    return df.drop("_parts")


def _moments_struct(count: Column, mean: Column, variance: Column) -> Column:
    return struct(count.alias("count"), mean.alias("mean"), variance.alias("variance"))


def _merge_moments(parts: Sequence[Column]) -> Column:
    """Merge the moments of disjoint frames. All but the first may be null."""
    count = sum(coalesce(part["count"], lit(0)) for part in parts)
    deltas = [part["mean"] - parts[0]["mean"] for part in parts]

    def weighted_average(values: Sequence[Column]) -> Column:
        weighted = [part["count"] * value for part, value in zip(parts, values)]
        return sum(coalesce(value, lit(0.0)) for value in weighted) / count

    shift = weighted_average(deltas)
    mean_square = weighted_average(
        [part["variance"] + delta * delta for part, delta in zip(parts, deltas)]
    )
    return _moments_struct(
        count, parts[0]["mean"] + shift, greatest(mean_square - shift * shift, lit(0.0))
    )
