"""Base class for streaming jobs, which commit each micro-batch as one warehouse release.

The release contains the batch output, the job state and the batch ID. A batch that Spark replays
after a failure is therefore either skipped or applied from scratch, never applied twice.

State is kept in small tables rather than in a state store keyed by asset. This lets the batch
operators spread a hot key across many tasks, and keeps streaming and batch results identical.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.clock import duration_to_micros
from tickmood.models.staging import is_valid, stage
from tickmood.operators.unions import union_by_name
from tickmood.schemas import FEED, FEEDS, LANDED, LANDING_TABLES, TIME
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.tables import stream_table
from tickmood.sources.warehouse import Draft, Release, Warehouse

OUT_OF_ORDER = "out_of_landing_order"

_BACKLOG_BATCH_BYTES = 2**38


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = FEEDS,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stage the landing tables and union them into one stream with a ``feed`` column."""
    streams = []
    for feed in feeds:
        raw = stream_table(spark, data_dir, LANDING_TABLES[feed], batch_bytes)
        streams.append(stage(raw, feed).select(lit(feed).alias(FEED), "*"))
    return union_by_name(*streams)


def is_valid_row(feeds: Sequence[str]) -> Column:
    """Return a predicate that validates each row against the rules of its own feed."""
    return coalesce(*[when(col(FEED) == feed, is_valid(feed)) for feed in feeds])


def rejection_reason(feeds: Sequence[str], tolerance: timedelta) -> Column:
    """Return a row's rejection reason, or null if it is accepted.

    The reason is ``invalid`` if validation fails, or ``off_clock`` if the event time and landing
    time differ by more than ``tolerance``.
    """
    exceeds_tolerance = F.abs(col(TIME) - col(LANDED)) > lit(tolerance)
    return when(~is_valid_row(feeds), "invalid").when(exceeds_tolerance, "off_clock")


@dataclass
class StreamJob(ABC):
    """Applies each micro-batch of a stream to a warehouse exactly once.

    ``checkpoint`` is Spark's checkpoint location, by default inside the warehouse. ``batch_bytes``
    limits the micro-batch size. Without it, a job that needs landing order reads all available
    data in one batch; set a limit for such a job only if older files have earlier landing times.

    A job fails if one of its input tables is overwritten, for example by compaction, because it
    would otherwise process the rewritten rows as new ones.
    """

    name: ClassVar[str]
    feeds: ClassVar[Sequence[str]] = FEEDS
    needs_landing_order: ClassVar[bool] = True

    warehouse: Warehouse
    checkpoint: str | None = None
    settings: Settings = DEFAULTS
    batch_bytes: int | None = None

    def __post_init__(self):
        self.checkpoint = (
            self.checkpoint or f"{self.warehouse.root}/checkpoints/{self.name}"
        )
        if not self.needs_landing_order:
            self.batch_bytes = self.batch_bytes or _BACKLOG_BATCH_BYTES
        self._source: Warehouse | None = None
        self._opened_editions: list[int] = []

    @property
    def input_tables(self) -> list[str]:
        """The names of the tables that the job streams from."""
        return [LANDING_TABLES[feed] for feed in self.feeds]

    @property
    def set_aside_table(self) -> str:
        """The name of the table of rejected rows, each with a ``reason``."""
        return f"{self.name}_set_aside"

    def open(self, data_dir: str) -> DataFrame:
        """Record the input table versions and return the input stream for ``data_dir``."""
        self._source = Warehouse(self.warehouse.spark, data_dir)
        self._opened_editions = self._input_editions()
        return self.read_input(data_dir)

    def read_input(self, data_dir: str) -> DataFrame:
        """Return the stream whose micro-batches are passed to :meth:`apply`."""
        return stream_feeds(
            self.warehouse.spark, data_dir, self.feeds, self.batch_bytes
        )

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Draft) -> None:
        """Process one micro-batch and write its results to the draft."""

    def close(self) -> None:
        """Publish provisional results for any rows that are still buffered."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger interval it stops once it has caught up."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        writer = writer.foreachBatch(self._apply_once)
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{duration_to_micros(every)} microseconds"
        ).start()

    def run_to_end(self, data_dir: str) -> Release:
        """Process all data in ``data_dir``, close the job and return the latest release."""
        self.start(self.open(data_dir)).awaitTermination()
        self.close()
        return self.warehouse.current()

    def _input_editions(self) -> list[int]:
        if self._source is None:
            return []
        return list(map(self._source.current().replaced_in, self.input_tables))

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        initial_progress = {
            "stream": query_id,
            "batch": 0,
            "inputs": self._opened_editions,
        }
        with self.warehouse.drafting() as draft:
            progress = draft.progress.setdefault(self.name, initial_progress)
            if progress["stream"] != query_id or batch_id > progress["batch"]:
                raise RuntimeError(
                    f"{self.name} began with another checkpoint or warehouse"
                )
            if progress["inputs"] != self._input_editions():
                raise RuntimeError(
                    f"an input of {self.name} was replaced; use a new warehouse"
                )
            if batch_id == progress["batch"]:
                self.apply(batch, draft)
                progress["batch"] += 1
