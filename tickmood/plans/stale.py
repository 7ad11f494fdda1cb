"""Find the parts of a mart invalidated by newly landed rows, without scanning its history.

The mart is partitioned by event-time period, daily by default. A row's measures depend on a few
preceding rows, regardless of their age, so the last few rows per asset and period are stored in a
small *tails* table. It identifies the later periods affected by a late-arriving row and supplies
the lookback rows for any recomputed period. The table is append-only and is read only from the
date of the earliest new row onward; earlier dates use a table of each day's last rows instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from tickmood.functions.clock import DAY, to_utc_date, duration_to_micros, period_label
from tickmood.operators.joins import broadcast_if_small
from tickmood.operators.newest import latest_per_key
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, SEQ, TIME
from tickmood.scratch import materialize
from tickmood.settings import Settings
from tickmood.sources.warehouse import Draft, Release, Write
from tickmood.threads import run_concurrently

# Column holding the sequence number of the batch that appended a row to the tails table.
BATCH_ORDER = "turn"

_MAX_PERIODS_PER_TASK = 8


@dataclass(frozen=True)
class StaleParts:
    """The (asset, period) pairs that must be recomputed, and their distinct periods."""

    tails: DataFrame
    period: Column
    periods: Sequence
    stale_tails: int

    @property
    def context(self) -> DataFrame:
        """The lookback rows preceding the stale parts; no other history is needed for them."""
        return self.tails.where(~col("is_stale")).drop("period", "is_stale")

    def inside(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that belong to a stale (asset, period) pair."""
        return self._match(df, "left_semi")

    def with_stored(
        self, release: Release, table: str, new_rows: DataFrame
    ) -> DataFrame:
        """Union ``new_rows`` with a table's stale rows, reading only the affected partitions."""
        if not release.has(table):
            return new_rows
        stored = self.inside(release.read(table, self.periods))
        return union_by_name(new_rows, stored).select(new_rows.columns)

    def patch(self, draft: Draft, table: str, updates: DataFrame) -> Write:
        """Return a write that replaces stale rows with ``updates`` in affected partitions only."""
        if draft.has(table):
            updates = union_by_name(
                updates, self._match(draft.read(table, self.periods), "left_anti")
            )
        return self.write(updates, "replace_partitions")

    def write(self, df: DataFrame, mode: str) -> Write:
        """Return a write partitioned by period.

        Rebalances first when there are many periods, so each task does not open files for them all.
        """
        return Write(
            df, mode, self.period, rebalance=len(self.periods) > _MAX_PERIODS_PER_TASK
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        stale_keys = (
            self.tails.where("is_stale")
            .select(ASSET, "period")
            .toDF("_asset", "_period")
        )
        join_condition = (col(ASSET) == col("_asset")) & (self.period == col("_period"))
        return df.join(
            broadcast_if_small(stale_keys, self.stale_tails), join_condition, how
        )


def find_stale_parts(
    draft: Draft,
    mart: str,
    new_rows: DataFrame,
    settings: Settings,
    keys: Sequence[str] = (ASSET,),
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StaleParts:
    """Update a mart's tails with ``new_rows`` and return the parts they invalidate.

    ``keys`` identify a time series. New rows must have an asset and a timestamp. They may supersede
    stored rows, but not each other; ``resolve`` then deduplicates, giving each retained row the
    highest ``turn`` among its duplicates. The mart must be patched in the same draft.
    """
    period_duration = settings.mart_period
    lookback = settings.lookback
    tails_table = f"{mart}_tails"
    day_tails_table = f"{mart}_day_tails"
    layout = [duration_to_micros(period_duration), lookback]
    if draft.written_in(mart) != draft.written_in(tails_table):
        raise ValueError(
            f"another job has written {mart}; give this one its own warehouse"
        )
    if period_duration % settings.sentiment_bucket or DAY % period_duration:
        raise ValueError(
            "a mart period must divide a day and hold whole sentiment buckets"
        )
    if draft.progress.setdefault(f"{tails_table}.layout", layout) != layout:
        raise ValueError(
            "the period and frame of a stored mart cannot change; build a new one"
        )
    period = period_label(TIME, period_duration)
    event_date = to_utc_date(TIME)

    def select_tails(df: DataFrame, bucket: Column) -> DataFrame:
        return latest_per_key(
            df.withColumn("_in", bucket), lookback, (*keys, "_in")
        ).drop("_in")

    batch_id = draft.progress[f"{tails_table}.turn"] = (
        draft.progress.get(f"{tails_table}.turn", 0) + 1
    )
    new_tails = select_tails(new_rows, period).withColumn(BATCH_ORDER, lit(batch_id))
    written_dates = draft.write({tails_table: Write(new_tails, "append", event_date)})[
        tails_table
    ]
    partitions = draft.partitions(tails_table)
    start_idx = partitions.index(written_dates[0]) if written_dates else len(partitions)
    is_new = when(col(BATCH_ORDER) == batch_id, True)
    recent = draft.read(tails_table, partitions[start_idx:])
    tails = union_by_name(
        recent, draft.read(day_tails_table, partitions[:start_idx], like=recent)
    )

    window = Window.partitionBy(*keys).orderBy(TIME, SEQ)
    required_tails = (
        resolve(tails.repartition(ASSET))
        .withColumn("period", period)
        .withColumn(
            "is_reached", count(is_new).over(window.rowsBetween(-lookback, 0)) > 0
        )
        .withColumn(
            "is_stale", F.max("is_reached").over(Window.partitionBy(ASSET, "period"))
        )
        .withColumn(
            "is_needed", F.max("is_stale").over(window.rowsBetween(0, lookback))
        )
        .where("is_needed")
        .drop(BATCH_ORDER, "is_reached", "is_needed")
    )
    day_tails = select_tails(
        resolve(draft.read(tails_table, written_dates)), event_date
    )
    required_tails, _ = run_concurrently(
        draft.spark,
        lambda: materialize(required_tails),
        lambda: draft.write(
            {day_tails_table: Write(day_tails, "replace_partitions", event_date)}
        ),
    )
    periods, stale_count = (
        required_tails.where("is_stale").agg(collect_set("period"), count("*")).first()
    )
    return StaleParts(required_tails, period, sorted(periods), stale_count)
