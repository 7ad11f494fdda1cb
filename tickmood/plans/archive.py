"""Archive old rows to keep the landing tables small and full rebuilds cheap.

A warehouse stores each feed's live table under the landing table's name, so other jobs can use it
as their data directory. An append-only archive table is stored alongside each live table.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tickmood.functions.clock import DAY, to_utc_date, time_literal
from tickmood.models.staging import (
    last_landing_midnight,
    union_feeds,
    read_posts,
    read_ticks,
    stage,
)
from tickmood.operators.joins import broadcast_if_small
from tickmood.operators.newest import latest_per_key
from tickmood.operators.unions import union_by_name
from tickmood.plans.progress import Backlog
from tickmood.schemas import ASSET, FEED, FEEDS, LANDING_TABLES, SEQ, TIME
from tickmood.scratch import materialize_with_metrics
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Draft, Release, Warehouse, Write
from tickmood.threads import run_concurrently

ARCHIVES = {feed: f"{name}_archive" for feed, name in LANDING_TABLES.items()}

_CUTOFF_KEY = "archived_before"


def archive_history(
    warehouse: Warehouse, data_dir: str, cut: datetime, settings: Settings = DEFAULTS
) -> Release:
    """Archive rows with an event time before ``cut``, except each asset's lookback rows.

    The data directory may be the warehouse itself. Otherwise, each run ingests only the rows that
    previous runs have not. All tables are updated atomically, and the cutoff never moves backward.
    """
    qualify_path = warehouse.files.qualified
    source = (
        None if qualify_path(data_dir) == qualify_path(warehouse.root) else data_dir
    )
    with warehouse.drafting() as draft:
        draft.advance_time(_CUTOFF_KEY, cut)
        tasks = [partial(_feed_writes, draft, source, feed, settings) for feed in FEEDS]
        tick_writes, post_writes = run_concurrently(draft.spark, *tasks)
        draft.write(tick_writes | post_writes)
    return warehouse.current()


def classify_storage_tiers(release: Release) -> DataFrame:
    """Label each stored row as ``recent`` or ``context`` if live, or as ``archived`` otherwise."""

    def classify_feed(feed: str) -> DataFrame:
        live_tier = when(_is_before_cutoff(release), "context").otherwise("recent")
        live = release.read(LANDING_TABLES[feed]).withColumn("placement", live_tier)
        archived = release.read(ARCHIVES[feed]).withColumn("placement", lit("archived"))
        return stage(union_by_name(live, archived), feed)

    return union_feeds(*map(classify_feed, FEEDS)).select(
        FEED, SEQ, ASSET, TIME, "placement"
    )


def _feed_writes(
    draft: Draft, source: str | None, feed: str, settings: Settings
) -> dict[str, Write]:
    spark, table = draft.spark, LANDING_TABLES[feed]
    if source is None:
        df, writes = draft.read(table), {}
    else:
        release = Warehouse(spark, source).current()
        landed = (
            release.read(table)
            if release.has(table)
            else read_table(spark, source, table)
        )
        backlog = Backlog.of(draft, f"{table}_taken_over", landed)
        df, writes = draft.plus(table, backlog.rows), backlog.settle(draft)
    is_old = _is_before_cutoff(draft)
    context = latest_per_key(stage(df.where(is_old), feed), settings.lookback).select(
        SEQ
    )
    context, (row_count,) = materialize_with_metrics(context, count("*"))
    context = broadcast_if_small(context.withColumn("_leads_in", lit(True)), row_count)
    flagged = df.join(context, SEQ, "left")
    should_archive = is_old & col("_leads_in").isNull()
    live, archived = (
        flagged.where(cond).select(df.columns)
        for cond in (~should_archive, should_archive)
    )
    return writes | {
        table: Write(live, "replace", to_utc_date("timestamp")),
        ARCHIVES[feed]: Write(archived, "append", to_utc_date("timestamp")),
    }


def _is_before_cutoff(release: Release) -> Column:
    return (
        col("timestamp") < time_literal(release.progress_time(_CUTOFF_KEY))
    ).eqNullSafe(True)


def archive_landing_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut: str | None = None,
) -> DataFrame:
    """Archive old landed rows, retain the marts' lookback rows, and return each row's storage tier.

    ``cut`` is an ISO timestamp and defaults to the start of the day before the last landing date.
    """
    landed = union_feeds(read_ticks(spark, data_dir), read_posts(spark, data_dir))
    cutoff = datetime.fromisoformat(cut) if cut else last_landing_midnight(landed) - DAY
    return classify_storage_tiers(
        archive_history(Warehouse.at(spark, target), data_dir, cutoff)
    )
