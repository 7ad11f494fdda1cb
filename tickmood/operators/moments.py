"""Pairwise sums over the minutes that two assets share, using block matrix multiplication.

A self-join on minute would emit one row per asset pair and minute. Instead, each task reduces one
day of two asset tiles with a few matrix products, so its memory use is bounded and only one row
per pair and day is shuffled.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from tickmood.functions.clock import floor_div
from tickmood.schemas import ASSET

_BLOCK_MINUTES = 24 * 60
_SUMS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_SCHEMA = "asset_a string, asset_b string, minutes bigint, " + ", ".join(
    f"{name} double" for name in _SUMS
)


def pair_moments(
    df: DataFrame, col_a: str, col_b: str | None = None, *, tile_assets: int = 512
) -> DataFrame:
    """Compute the count (``minutes``), sums, and sums of squares and products per asset pair.

    ``df`` must have at most one row per asset and ``minute``, and is read twice. ``asset_a``
    contributes ``col_a`` and ``asset_b`` contributes ``col_b``; only minutes where both are
    non-null count. If ``col_b`` is omitted, both use ``col_a`` and each pair appears once, in
    ticker order. Pairs with no minute in common are omitted.
    """
    symmetric = col_b is None
    num_tiles = max(1, math.ceil(df.select(ASSET).distinct().count() / tile_assets))
    tile = col("tile")
    other_tile = col("other_tile")
    tile_pairs = array_distinct(
        array(
            struct(tile.alias("tile_a"), other_tile.alias("tile_b")),
            struct(other_tile.alias("tile_a"), tile.alias("tile_b")),
        )
    )
    tiled = df.select(
        col(ASSET).alias("asset"),
        floor_div("minute", _BLOCK_MINUTES).alias("block"),
        pmod("minute", lit(_BLOCK_MINUTES)).alias("offset"),
        col(col_a).cast("double").alias("a"),
        col(col_b or col_a).cast("double").alias("b"),
        pmod(F.hash(ASSET), lit(num_tiles)).alias("tile"),
        explode(sequence(lit(0), lit(num_tiles - 1))).alias("other_tile"),
    ).select("asset", "block", "offset", "a", "b", tile, inline(tile_pairs))

    def reduce_block(block: pd.DataFrame) -> pd.DataFrame:
        return _block_moments(block, symmetric)

    return (
        tiled.groupBy("block", "tile_a", "tile_b")
        .applyInPandas(reduce_block, _SCHEMA)
        .groupBy("asset_a", "asset_b")
        .agg(*[F.sum(name).alias(name) for name in ("minutes", *_SUMS)])
    )


def _block_moments(block: pd.DataFrame, symmetric: bool) -> pd.DataFrame:
    assets_a, mask_a, a = _matrix(block, "a")
    assets_b, mask_b, b = _matrix(block, "b")
    minute_counts = mask_a @ mask_b.T
    is_pair = (np.less if symmetric else np.not_equal).outer(assets_a, assets_b)
    idx_a, idx_b = np.nonzero(is_pair & (minute_counts > 0))
    sums = (a @ mask_b.T, mask_a @ b.T, a**2 @ mask_b.T, mask_a @ (b**2).T, a @ b.T)
    return pd.DataFrame(
        {
            "asset_a": assets_a[idx_a],
            "asset_b": assets_b[idx_b],
            "minutes": minute_counts[idx_a, idx_b].astype(np.int64),
            **{name: matrix[idx_a, idx_b] for name, matrix in zip(_SUMS, sums)},
        }
    )


def _matrix(
    block: pd.DataFrame, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one side's assets, asset-by-minute presence mask and zero-filled value matrix."""
    rows = block[(block["tile"] == block[f"tile_{side}"]) & block[side].notna()]
    codes, assets = pd.factorize(rows["asset"].to_numpy())
    mask, values = np.zeros((2, len(assets), _BLOCK_MINUTES))
    mask[codes, rows["offset"]] = 1.0
    values[codes, rows["offset"]] = rows[side]
    return assets, mask, values
