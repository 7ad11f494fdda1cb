"""Exponentially decayed sums, computed without row-by-row iteration."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence

from tickmood.functions.clock import floor_div
from tickmood.schemas import ASSET

_SMALLEST_WEIGHT_IN_BLOCK = 1e-200
_MAX_BLOCK_ROWS = 65_536


def with_decayed_sum(
    df: DataFrame, output_col: str, value: Column, decay: float
) -> DataFrame:
    """Add ``sum[i] = decay * sum[i - 1] + value[i]`` over each asset's gapless ``position``.

    Within a block of rows, this uses a running sum of ``value / decay**offset``; blocks are small
    enough to avoid overflow. Each block's final sum is carried forward to all later blocks until
    its weight underflows to zero in double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_size = min(
        _MAX_BLOCK_ROWS, math.ceil(math.log(_SMALLEST_WEIGHT_IN_BLOCK, decay))
    )
    max_distance = math.ceil(math.log(math.ulp(0.0), decay) / block_size)
    weight = F.pow(lit(decay), pmod("position", lit(block_size)))
    blocks = df.withColumns(
        {"_block": floor_div("position", block_size), "_scaled": value / weight}
    )

    distance = col("_distance")
    carryover = (
        blocks.groupBy(ASSET, "_block")
        .agg(F.sum("_scaled").alias("_scaled"))
        .withColumn("_distance", explode(sequence(lit(1), lit(max_distance))))
        .withColumn("_final", col("_scaled") * decay**block_size)
        .groupBy(ASSET, (col("_block") + distance).alias("_block"))
        .agg(
            F.sum(col("_final") * F.pow(lit(decay**block_size), distance - 1)).alias(
                "_inherited"
            )
        )
    )
    running_window = (
        Window.partitionBy(ASSET, "_block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_sum = col("_own_sum")
    carry = col("_inherited")
    return (
        blocks.withColumn("_own_sum", F.sum("_scaled").over(running_window))
        .join(carryover, [ASSET, "_block"], "left")
        .select(
            *df.columns,
            (coalesce(block_sum + carry, block_sum, carry) * weight).alias(output_col),
        )
    )
