"""Select the latest rows, overall or per key. Each task applies the limit before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, max_by, row_number, struct

from tickmood.functions.columns import ColumnOrName
from tickmood.schemas import ASSET, SEQ, TIME


def _latest_first() -> list[Column]:
    return [desc_nulls_last(TIME), desc(SEQ)]


def newest(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows, most recent first, with a 1-based ``position``."""
    latest_rows = df.orderBy(_latest_first()).limit(limit)
    position = row_number().over(Window.orderBy(_latest_first()))
    return latest_rows.select(position.alias("position"), "*").orderBy("position")


def latest_per_key(
    df: DataFrame, limit: int = 1, keys: Sequence[str] = (ASSET,)
) -> DataFrame:
    """Return the latest ``limit`` rows for each key."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(_latest_first()))
    return df.withColumn("_rank", rank).where(col("_rank") <= limit).drop("_rank")


def latest_value(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the value in the group's latest row."""
    return max_by(value, struct(TIME, SEQ))
