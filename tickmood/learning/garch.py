"""One GARCH(1,1) volatility model per asset, with variance targeting.

The variance is the target plus alpha times the accumulated *shock*: the sum of past squared
returns in excess of the target, exponentially decayed by beta. Each asset's returns are split into
time blocks, and each block is given its initial shock for every beta. Losses are then computed
independently per block, so no task needs to hold more than one block at a time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lit,
    log,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
)

from tickmood.functions.clock import floor_div
from tickmood.models.minutes import minute_closes
from tickmood.models.staging import read_valid_ticks
from tickmood.operators.series import Series, with_window_columns
from tickmood.schemas import ASSET
from tickmood.scratch import materialize

BLOCK_MINUTES = 7 * 24 * 60

# Grid search alpha and beta in units of 1/200: every tenth value, then all values near the best.
_SCALE = 200
_STEPS_AND_RADII = ((10, _SCALE), (1, 10))
_DECAYS = np.arange(_SCALE) / _SCALE


def fit_garch(
    closes: DataFrame, min_returns: int = 50, block_minutes: int = BLOCK_MINUTES
) -> DataFrame:
    """Return the fitted parameters, loss and volatility forecast for each asset.

    Assets with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """
    blocks = materialize(_build_return_blocks(materialize(closes), block_minutes))
    return_count = F.sum(size("squares"))
    target_variances = (
        blocks.groupBy(ASSET)
        .agg(
            return_count.alias("observations"),
            (F.sum("total") / return_count).alias("target"),
        )
        .where((col("observations") >= min_returns) & (col("target") > 0))
    )
    blocks = blocks.join(materialize(target_variances), ASSET)
    blocks = materialize(blocks.join(_compute_initial_shocks(blocks), [ASSET, "block"]))
    best_fit = blocks.select(
        ASSET, lit(0).alias("alpha"), lit(0).alias("beta")
    ).distinct()
    for step, radius in _STEPS_AND_RADII:
        best_fit = _local_grid_search(
            blocks.join(best_fit.select(ASSET, "alpha", "beta"), ASSET), step, radius
        )
    return best_fit.select(
        ASSET,
        "observations",
        *[(col(name) / _SCALE).alias(name) for name in ("alpha", "beta")],
        "loss",
        sqrt("variance").alias("next_volatility"),
    )


def _build_return_blocks(closes: DataFrame, block_minutes: int) -> DataFrame:
    """Collect the time-ordered squared log returns and their sum for each asset and block."""

    def compute_squared_return(window: WindowSpec) -> dict[str, Column]:
        return {"square": log(col("close") / lag("close").over(window)) ** 2}

    series = Series.plan(closes, order=("minute",), before=1)
    sorted_returns = sort_array(collect_list(struct("minute", "square")))
    return (
        with_window_columns(closes, compute_squared_return, before=1, series=series)
        .dropna(subset="square")
        .groupBy(ASSET, floor_div("minute", block_minutes).alias("block"))
        .agg(sorted_returns["square"].alias("squares"), F.sum("square").alias("total"))
    )


def _compute_initial_shocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial shock for every beta, with a prefix scan of per-block shocks."""

    def compute_block_shocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shocks = [
                np.polyval(row.squares - row.target, _DECAYS)
                for row in batch.itertuples()
            ]
            yield batch[[ASSET, "block"]].assign(
                length=batch["squares"].map(len), own=shocks
            )

    def accumulate_shocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_asset = running_shock = None
        for batch in batches:
            initial_shocks = []
            for asset, length, block_shock in zip(
                batch[ASSET], batch["length"], batch["own"]
            ):
                initial_shocks.append(
                    running_shock if asset == current_asset else np.zeros(_SCALE)
                )
                current_asset = asset
                running_shock = initial_shocks[-1] * _DECAYS**length + block_shock
            yield batch[[ASSET, "block"]].assign(entering=initial_shocks)

    key_schema = f"{ASSET} string, block bigint"
    block_shocks = blocks.mapInPandas(
        compute_block_shocks, f"{key_schema}, length bigint, own array<double>"
    )
    sorted_shocks = block_shocks.repartition(ASSET).sortWithinPartitions(ASSET, "block")
    return sorted_shocks.mapInPandas(
        accumulate_shocks, f"{key_schema}, entering array<double>"
    )


def _local_grid_search(blocks: DataFrame, step: int, radius: int) -> DataFrame:
    """Find each asset's lowest-loss parameters near the current ones, with the final variance."""

    def evaluate_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                candidates = pd.DataFrame(
                    _evaluate_candidates(block, step, radius),
                    columns=list(candidate_fields),
                )
                yield candidates.assign(**block[[ASSET, "observations", "block"]])

    candidate_fields = {
        "loss": "double",
        "alpha": "bigint",
        "beta": "bigint",
        "variance": "double",
    }
    output_fields = candidate_fields | {
        ASSET: "string",
        "observations": "bigint",
        "block": "bigint",
    }
    return (
        blocks.mapInPandas(
            evaluate_blocks, ", ".join(map(" ".join, output_fields.items()))
        )
        .groupBy(ASSET, "observations", "alpha", "beta")
        .agg(F.sum("loss").alias("loss"), max_by("variance", "block").alias("variance"))
        .groupBy(ASSET, "observations")
        .agg(F.min(struct(*candidate_fields)).alias("best"))
        .select(ASSET, "observations", "best.*")
    )


def _evaluate_candidates(block: pd.Series, step: int, radius: int) -> Iterator[tuple]:
    """Yield a block's share of the mean loss and its final variance per feasible (alpha, beta)."""

    def build_grid(centre: int) -> np.ndarray:
        return np.arange(
            max(0, centre - radius), min(_SCALE, centre + radius + 1), step
        )

    for beta in build_grid(block.beta):
        alphas = build_grid(block.alpha)[build_grid(block.alpha) + beta < _SCALE]
        shocks = _decayed_cumsum(
            block.entering[beta], block.squares - block.target, beta / _SCALE
        )
        variances = block.target + np.outer(alphas / _SCALE, shocks)
        losses = (np.log(variances[:, :-1]) + block.squares / variances[:, :-1]).sum(
            axis=1
        )
        yield from zip(
            losses / block.observations, alphas, [beta] * len(alphas), variances[:, -1]
        )


def _decayed_cumsum(initial: float, values: np.ndarray, decay: float) -> np.ndarray:
    """Compute an exponentially decayed cumulative sum by recursive doubling.

    ``sums[0] = initial`` and ``sums[i + 1] = decay * sums[i] + values[i]``.
    """
    sums = np.concatenate([[initial], values])
    stride = 1
    while stride < len(sums) and decay**stride > 0:
        sums[stride:] += decay**stride * sums[:-stride]
        stride *= 2
    return sums


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each asset's minute returns and forecast the next minute's volatility."""
    return fit_garch(minute_closes(read_valid_ticks(spark, data_dir)))
