"""Transformations that build each dashboard page from a mart or from the staged posts.

Pages first select the latest rows across all assets, so an asset with no recent activity may be
missing. Rows are returned in display order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from tickmood.functions.columns import finite_or_null, round_for_comparison
from tickmood.functions.measures import sentiment_label, price_label
from tickmood.models.staging import has_asset_and_time
from tickmood.operators.newest import newest, latest_per_key
from tickmood.operators.series import with_row_number
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    PANIC,
    PRICE,
    SCORE,
    SENTIMENT,
    SEQ,
    SOURCE,
    TEXT,
    TIME,
    VOLATILITY,
    VOLUME,
)
from tickmood.scratch import materialize
from tickmood.settings import DEFAULTS, Settings

PAGE_TICKS = 200
PAGE_POSTS = 100
TAIL_TICKS = 10

VOLATILITY_NAMES = {
    PRICE: "spot_price",
    VOLUME: "trading_volume",
    VOLATILITY: "rolling_volatility",
}


def overview(panic: DataFrame) -> DataFrame:
    """Return each asset's latest panic mart row, numbered in ticker order, with a price label."""
    latest = materialize(latest_per_key(panic.where(has_asset_and_time())))
    numbered = with_row_number(latest, keys=(), order=(ASSET,))
    return numbered.orderBy("position").select(
        col("position").cast("int"),
        ASSET,
        SEQ,
        TIME,
        PRICE,
        PANIC,
        SENTIMENT,
        price_label(PRICE).alias("price_label"),
    )


def panic_page(panic: DataFrame, rows: int = PAGE_TICKS) -> DataFrame:
    """Return the latest rows of the panic mart."""
    return newest(
        panic.where(has_asset_and_time()).select(SEQ, TIME, ASSET, PRICE, PANIC), rows
    )


def last_rows_per_asset(page: DataFrame, rows: int = TAIL_TICKS) -> DataFrame:
    """Return each asset's latest rows on the panic page, numbered in chronological order."""
    position = row_number().over(Window.partitionBy(ASSET).orderBy(TIME, SEQ))
    latest = latest_per_key(page, rows).withColumn("position", position)
    return latest.select(ASSET, "position", SEQ, TIME, PRICE, PANIC).orderBy(
        ASSET, "position"
    )


def sentiment_page(posts: DataFrame, rows: int = PAGE_POSTS) -> DataFrame:
    """Return the latest staged posts, unfiltered."""
    return newest(posts.select(SEQ, TIME, ASSET, TEXT, SCORE, SOURCE), rows)


def sentiment_headlines(page: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Average each asset's raw scores on the sentiment page, labelling before display rounding."""
    return (
        page.where(col(ASSET).isNotNull())
        .groupBy(ASSET)
        .agg(count("*").alias("posts"), avg(finite_or_null(SCORE)).alias("mean_score"))
        .withColumn(
            "label", sentiment_label(round_for_comparison("mean_score"), settings)
        )
        .withColumn("shown_score", F.round(round_for_comparison("mean_score"), 2))
        .orderBy(ASSET)
    )


def volatility_page(anomalies: DataFrame, rows: int = PAGE_TICKS) -> DataFrame:
    """Return the latest rows of the anomaly mart, with columns renamed for display."""
    valid = anomalies.where(has_asset_and_time()).select(
        SEQ, TIME, ASSET, *VOLATILITY_NAMES, ANOMALY
    )
    return newest(valid, rows).withColumnsRenamed(VOLATILITY_NAMES)


def volatility_metrics(page: DataFrame) -> DataFrame:
    """Return each asset's latest price and volatility on the volatility page."""
    label = price_label("spot_price", decimals=4).alias("price_label")
    latest = latest_per_key(page).orderBy(ASSET)
    return latest.select(ASSET, SEQ, TIME, "spot_price", "rolling_volatility", label)


def flagged_rows(page: DataFrame) -> DataFrame:
    """Return each asset's anomalies on the volatility page, ranked by descending volatility."""
    by_volatility = Window.partitionBy(ASSET).orderBy(desc("rolling_volatility"), SEQ)
    position = row_number().over(by_volatility).alias("position")
    display_cols = (SEQ, TIME, "spot_price", "rolling_volatility", "trading_volume")
    return (
        page.where(ANOMALY)
        .select(ASSET, position, *display_cols)
        .orderBy(ASSET, "position")
    )
