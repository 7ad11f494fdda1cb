"""Window functions for series with at most one row per asset and ``minute`` (an integer index)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, first, lit, sequence

from tickmood.functions.clock import floor_div
from tickmood.schemas import ASSET

_BLOCK_MINUTES = 7 * 24 * 60


def with_minute_windows(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` minutes back and ``after`` minutes ahead.

    Each window partition holds one week of one asset, plus the overlap that its frames need.
    """
    minute = col("minute")
    target_blocks = sequence(
        floor_div(minute - after, _BLOCK_MINUTES),
        floor_div(minute + before, _BLOCK_MINUTES),
    )
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumns(
            dict(build_columns(Window.partitionBy(ASSET, "_block").orderBy(minute)))
        )
        .where(col("_block") == floor_div(minute, _BLOCK_MINUTES))
        .drop("_block")
    )


def value_at_minute_offset(value_col: str, offset: int, window: WindowSpec) -> Column:
    """Return the value exactly ``offset`` minutes later, or null if that minute has no row."""
    return first(value_col).over(window.rangeBetween(offset, offset))


def forward_fill(df: DataFrame, limit: int) -> DataFrame:
    """Forward-fill up to ``limit`` missing minutes; ``age`` is the minutes since the source row."""

    def build_gap_column(window: WindowSpec) -> dict[str, Column]:
        next_minute = F.min("minute").over(window.rangeBetween(1, limit))
        return {
            "_gap": coalesce(next_minute - col("minute") - 1, lit(limit)).cast("int")
        }

    return (
        with_minute_windows(df, build_gap_column, after=limit)
        .withColumn("age", explode(sequence(lit(0), "_gap")))
        .withColumn("minute", col("minute") + col("age"))
        .drop("_gap")
    )
