"""Streaming jobs that buffer rows until later arrivals can no longer change their results."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tickmood.functions.clock import (
    MIN_TIMESTAMP,
    to_utc_date,
    floor_time,
    time_literal,
)
from tickmood.operators.newest import latest_per_key
from tickmood.schemas import ASSET, FEED, LANDED, SOURCE, TEXT, TIME
from tickmood.sources.warehouse import Draft, Release, Write
from tickmood.streaming.jobs import OUT_OF_ORDER, StreamJob, rejection_reason
from tickmood.threads import run_concurrently


class _BufferedPartition(NamedTuple):
    """Metadata for the buffered rows of one micro-batch and landing date."""

    first_landing: datetime
    last_landing: datetime
    rows: int
    label: str


@dataclass
class BufferedStreamJob(StreamJob):
    """Buffers rows behind a landing-time watermark that follows the slowest feed.

    Each feed's batches must arrive in landing order. A micro-batch is read once, into a buffer
    table. Buffered rows are never rewritten: they are read when the watermark reaches their landing
    time and evicted once their results are final. A backlog larger than ``step_rows`` is published
    in several steps, in landing order.
    """

    step_rows: int = 2_000_000_000

    @property
    def held_table(self) -> str:
        """The name of the table that buffers rows later batches may still need."""
        return f"{self.name}_held"

    @property
    @abstractmethod
    def longest_hold(self) -> timedelta:
        """The maximum delay between a row's landing time and its results becoming final."""

    @abstractmethod
    def why_set_aside(self, watermark: datetime) -> Column:
        """Return a new row's rejection reason at the given watermark, or null if it is accepted."""

    @abstractmethod
    def advance(
        self, buffered: DataFrame, draft: Draft, since: datetime, until: datetime
    ) -> None:
        """Write the results finalized as the watermark advances from ``since`` to ``until``."""

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        self._hold(batch, draft)
        self._step(draft)

    def close(self) -> None:
        """Publish provisional results for all buffered rows; the next micro-batch replaces them."""
        release = self.warehouse.current()
        if self._parcels(release) and not release.is_provisional:
            with self.warehouse.drafting(provisional=True) as draft:
                self._advance_to(
                    draft, max(self._last_landings(draft)) + self.longest_hold
                )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        super()._apply_once(batch, batch_id)
        has_backlog = True
        while has_backlog:
            with self.warehouse.drafting() as draft:
                has_backlog = self._step(draft)

    def _hold(self, batch: DataFrame, draft: Draft) -> None:
        label = concat(to_utc_date(LANDED).cast("string"), lit(f".{draft.number}"))
        checked = batch.withColumn("reason", self.why_set_aside(self._known(draft)))
        labels = draft.write({self.held_table: Write(checked, "append", label)})[
            self.held_table
        ]
        buffered = draft.read(self.held_table, labels)
        stats_df = buffered.groupBy(label).agg(
            F.min(LANDED),
            F.count("*"),
            *[F.max(when(col(FEED) == feed, col(LANDED))) for feed in self.feeds],
        )
        rejects = {
            self.set_aside_table: Write(buffered.where("reason IS NOT NULL"), "append")
        }
        stats, _ = run_concurrently(
            draft.spark, stats_df.collect, lambda: draft.write(rejects)
        )
        partitions = draft.progress.setdefault(self.held_table, {})
        for name, start, count, *feed_ends in stats:
            if name is None:
                raise ValueError(f"rows without {LANDED} cannot be streamed in order")
            partitions[name] = [
                start.isoformat(),
                max(filter(None, feed_ends)).isoformat(),
                count,
            ]
            for feed, end in zip(self.feeds, feed_ends):
                draft.advance_time(f"{self.name}.{feed}", end or MIN_TIMESTAMP)

    def _step(self, draft: Draft) -> bool:
        """Advance the watermark towards the slowest feed and return whether a backlog remains."""
        watermark = self._known(draft)
        latest = self._last_landings(draft)
        target = max(latest) - min(
            max(latest) - min(latest), self.settings.max_feed_lag
        )
        until, row_count = target, 0
        for partition in (
            p for p in self._parcels(draft) if p.last_landing > watermark
        ):
            row_count += partition.rows
            if row_count >= self.step_rows:
                until = min(until, partition.last_landing)
        if until > watermark or f"{self.name}.known" not in draft.progress:
            self._advance_to(draft, until)
        return until < target

    def _advance_to(self, draft: Draft, until: datetime) -> None:
        eligible_partitions = [
            p for p in self._parcels(draft) if p.first_landing <= until
        ]
        df = draft.read(self.held_table, [p.label for p in eligible_partitions])
        self.advance(
            df.where("reason IS NULL").drop("reason"), draft, self._known(draft), until
        )
        draft.advance_time(f"{self.name}.known", until)
        for partition in eligible_partitions:
            if partition.last_landing + self.longest_hold <= until:
                draft.drop_partitions(self.held_table, [partition.label])
                del draft.progress[self.held_table][partition.label]

    def _parcels(self, release: Release) -> list[_BufferedPartition]:
        return sorted(
            _BufferedPartition(
                datetime.fromisoformat(start), datetime.fromisoformat(end), count, label
            )
            for label, (start, end, count) in release.progress.get(
                self.held_table, {}
            ).items()
        )

    def _known(self, release: Release) -> datetime:
        return release.progress_time(f"{self.name}.known")

    def _last_landings(self, release: Release) -> list[datetime]:
        return [release.progress_time(f"{self.name}.{feed}") for feed in self.feeds]


class EventTimeJob(BufferedStreamJob):
    """Processes valid rows in event-time order, assuming bounded clock skew.

    A future row's event time is at most ``clock_tolerance`` before the watermark, so all earlier
    event times are complete. Rows that are invalid or violate this bound are rejected with a
    reason and retained for a batch rebuild.
    """

    @property
    def lookahead(self) -> timedelta:
        """How far past the end of a row's minute the input for its result extends."""
        return timedelta(0)

    @property
    def history_table(self) -> str:
        """The name of the table of each asset's latest finalized rows, used for lookback."""
        return f"{self.name}_history"

    @property
    def longest_hold(self) -> timedelta:
        return (
            2 * self.settings.clock_tolerance
            + self.lookahead
            + self.settings.sentiment_bucket
        )

    @abstractmethod
    def finish(self, df: DataFrame, is_due: Column, draft: Draft) -> dict[str, Write]:
        """Return the writes for rows matching ``is_due``. The other rows only provide context."""

    def why_set_aside(self, watermark: datetime) -> Column:
        tolerance = self.settings.clock_tolerance
        is_late = col(TIME) < time_literal(watermark - tolerance)
        return rejection_reason(self.feeds, tolerance).when(is_late, OUT_OF_ORDER)

    def advance(
        self, buffered: DataFrame, draft: Draft, since: datetime, until: datetime
    ) -> None:
        was_pending = col(TIME) >= self._finished_before(since)
        is_final = col(TIME) < self._finished_before(until)
        df = draft.plus(
            self.history_table, buffered.where(was_pending).drop(TEXT, SOURCE)
        )
        history = latest_per_key(
            df.where(is_final), self.settings.lookback, (FEED, ASSET)
        )
        writes = self.finish(df, was_pending & is_final, draft)
        draft.write({self.history_table: Write(history), **writes})

    def _finished_before(self, watermark: datetime) -> Column:
        cutoff = watermark - self.settings.clock_tolerance - self.lookahead
        return time_literal(floor_time(cutoff, self.settings.sentiment_bucket))
