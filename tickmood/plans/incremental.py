"""Refresh the panic mart incrementally, recomputing only what newly landed rows affect."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickmood.functions.clock import time_literal
from tickmood.models.marts import PANIC_COLUMNS, tick_signals
from tickmood.models.staging import (
    last_landing_midnight,
    union_feeds,
    read_posts,
    read_ticks,
    split_feeds,
    valid_posts,
    valid_ticks,
)
from tickmood.operators.unions import union_by_name
from tickmood.plans.progress import Backlog
from tickmood.plans.stale import StaleParts, find_stale_parts
from tickmood.schemas import (
    ASSET,
    FEED,
    LANDED,
    PANIC,
    PANIC_MART,
    PRICE,
    SCORE,
    SENTIMENT,
    SEQ,
    TIME,
    VOLUME,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Draft, Release, Warehouse
from tickmood.threads import run_concurrently

MART_POSTS = "mart_posts"

_TOLERANCE = 1e-9


def compute_incremental_update(
    draft: Draft, new_rows: DataFrame, fact_table: str, settings: Settings = DEFAULTS
) -> tuple[StaleParts, DataFrame]:
    """Return the parts of a fact table invalidated by ``new_rows`` and their recomputed ticks.

    ``new_rows`` holds rows of the unioned feeds that have an asset and a timestamp. The returned
    ticks include all measures and match a full rebuild. Earlier ticks are read from the fact table
    itself; post scores are stored in a separate table.
    """
    inputs = new_rows.select(FEED, SEQ, TIME, ASSET, PRICE, VOLUME, SCORE)
    stale = find_stale_parts(draft, fact_table, inputs, settings, (FEED, ASSET))
    new_ticks, new_posts = split_feeds(inputs)
    tick_context, post_context = split_feeds(stale.context)
    ticks = union_by_name(stale.with_stored(draft, fact_table, new_ticks), tick_context)
    posts = union_by_name(stale.with_stored(draft, MART_POSTS, new_posts), post_context)
    draft.write({MART_POSTS: stale.write(new_posts, "append")})
    return stale, stale.inside(tick_signals(ticks, posts, settings))


def refresh_panic_mart(
    warehouse: Warehouse,
    ticks: DataFrame,
    posts: DataFrame,
    until: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> Sequence:
    """Merge valid, unprocessed rows into the panic mart and return the rewritten periods.

    If ``until`` is set, only rows landed before it are processed. Either feed may lag the other.
    """
    if until is not None:
        ticks, posts = (
            df.where(col(LANDED) < time_literal(until)) for df in (ticks, posts)
        )
    with warehouse.drafting() as draft:
        new_ticks, new_posts = run_concurrently(
            warehouse.spark,
            lambda: Backlog.of(draft, f"{PANIC_MART}_applied_ticks", ticks),
            lambda: Backlog.of(draft, f"{PANIC_MART}_applied_posts", posts),
        )
        if draft.has(PANIC_MART) and not (new_ticks.dates or new_posts.dates):
            return []
        new_rows = union_feeds(valid_ticks(new_ticks.rows), valid_posts(new_posts.rows))
        stale, signals = compute_incremental_update(
            draft, new_rows, PANIC_MART, settings
        )
        mart_write = stale.patch(draft, PANIC_MART, signals.select(*PANIC_COLUMNS))
        draft.write(
            {
                PANIC_MART: mart_write,
                **new_ticks.settle(draft),
                **new_posts.settle(draft),
            }
        )
    return stale.periods


def panic_changes(before: Release, after: Release, periods: Sequence) -> DataFrame:
    """Return the ticks in ``periods`` that are new or whose panic index or sentiment changed."""
    current = after.read(PANIC_MART, periods)
    previous = before.read(PANIC_MART, periods, like=current).select(
        SEQ, PANIC, SENTIMENT
    )

    def has_changed(new_col: str, old_col: str) -> Column:
        return F.abs(col(new_col) - col(old_col)) > _TOLERANCE

    is_new = col("old_panic").isNull()
    return (
        current.join(previous.toDF(SEQ, "old_panic", "old_sentiment"), SEQ, "left")
        .where(
            is_new
            | has_changed(PANIC, "old_panic")
            | has_changed(SENTIMENT, "old_sentiment")
        )
        .select(
            SEQ,
            ASSET,
            TIME,
            when(is_new, "insert").otherwise("update").alias("change"),
            "old_panic",
            col(PANIC).alias("new_panic"),
            col(SENTIMENT).alias("new_sentiment"),
        )
    )


def incremental_panic_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the panic mart from earlier landing dates, merge the latest and return the changes."""
    warehouse = Warehouse.at(spark, target)
    ticks = read_ticks(spark, data_dir)
    posts = read_posts(spark, data_dir)
    refresh_panic_mart(
        warehouse, ticks, posts, last_landing_midnight(union_feeds(ticks, posts))
    )
    before = warehouse.current()
    periods = refresh_panic_mart(warehouse, ticks, posts)
    return panic_changes(before, warehouse.current(), periods)
