"""Aggregate valid ticks and posts to one row per asset and ``minute`` (a bucket number)."""

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql.functions import col, log

from tickmood.functions.clock import bucket_number
from tickmood.operators.minutes import value_at_minute_offset, with_minute_windows
from tickmood.operators.newest import latest_value
from tickmood.schemas import ASSET, PRICE, TIME


def group_by_minute(df: DataFrame) -> GroupedData:
    """Group rows by asset and one-minute bucket."""
    return df.groupBy(ASSET, bucket_number(TIME).alias("minute"))


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the latest tick price for each asset and minute as ``close``."""
    return group_by_minute(ticks).agg(latest_value(PRICE).alias("close"))


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``close``, ``prior_close`` and ``log_return`` where the previous minute has data."""

    def lag_close(window: WindowSpec) -> dict[str, Column]:
        return {"prior_close": value_at_minute_offset("close", -1, window)}

    return (
        with_minute_windows(minute_closes(ticks), lag_close, before=1)
        .where(col("prior_close").isNotNull())
        .withColumn("log_return", log(col("close") / col("prior_close")))
    )
