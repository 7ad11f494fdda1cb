"""Measure parameters and the Spark configs that limit the work per task."""

import tomllib
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_SPLIT_ROWS = "spark.tickmood.minSplitRows"
MAX_BROADCAST_ROWS = "spark.tickmood.maxBroadcastRows"


@dataclass(frozen=True)
class Settings:
    """Measure parameters and timing settings for the streaming jobs."""

    frame_rows: int = 5
    sentiment_bucket: timedelta = timedelta(minutes=1)
    drop_weight: float = 0.6
    sentiment_weight: float = 0.4
    volatility_ratio: float = 0.02
    min_volume: float = 2.0
    panic_above: float = 0.7
    quiet_below: float = 0.3
    neutral_band: float = 0.2

    # Event-time range overwritten as a unit by batch jobs and by the live gate, respectively.
    mart_period: timedelta = timedelta(days=1)
    live_mart_period: timedelta = timedelta(minutes=15)

    # Streams quarantine a row if its event time and landing time differ by more than this.
    clock_tolerance: timedelta = timedelta(minutes=5)
    # Maximum lag between the feeds in a stream that reads both. Beyond this, the stream advances
    # with the faster feed and quarantines the slower feed's late rows when they arrive.
    max_feed_lag: timedelta = timedelta.max

    gate_interval: timedelta = timedelta(minutes=5)
    mood_window: timedelta = timedelta(minutes=5)
    reaction_span: timedelta = timedelta(minutes=1)
    alert_cooldown: timedelta = timedelta(minutes=15)
    silence_after: timedelta = timedelta(minutes=5)

    def __post_init__(self):
        if self.frame_rows < 1:
            raise ValueError("a frame holds at least one row")

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Parse settings from TOML, using defaults for omitted fields. Durations are in seconds."""
        overrides = tomllib.loads(text)
        for name, value in overrides.items():
            if isinstance(getattr(cls, name, None), timedelta):
                overrides[name] = timedelta(seconds=value)
        return cls(**overrides)

    @property
    def lookback(self) -> int:
        """The number of preceding rows needed to compute a row's measures."""
        return max(1, self.frame_rows - 1)


DEFAULTS = Settings()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def min_split_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a series is never split into segments."""
    return int(spark.conf.get(MIN_SPLIT_ROWS, "32768"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast join hint, assuming narrow rows."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1048576"))
