"""Streaming alerts for anomalous ticks (with a cooldown) and stalled price feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, min_by, when

from tickmood.functions.clock import bucket_number, duration_to_micros, to_epoch_micros
from tickmood.models.rolling import anomalous_ticks
from tickmood.operators.hops import traverse_skip_pointers
from tickmood.operators.newest import latest_per_key
from tickmood.operators.series import with_running_totals
from tickmood.operators.totals import sum_of
from tickmood.operators.unions import union_by_name
from tickmood.schemas import ASSET, LANDED, PRICE, PRICE_FEED, SEQ, TIME
from tickmood.scratch import materialize
from tickmood.sources.warehouse import Draft, Release, Warehouse, Write
from tickmood.streaming.holding import EventTimeJob
from tickmood.streaming.jobs import OUT_OF_ORDER, StreamJob

LAST_SEEN = "last_signs_of_life"
OPEN_FEED_GAPS = "open_silences"
CLOSED_FEED_GAPS = "ended_silences"


def apply_cooldown(candidates: DataFrame, cooldown: timedelta) -> DataFrame:
    """Select alerts: each asset's first candidate, then the first after each cooldown.

    The input ``ticks`` column is the number of flagged ticks a candidate represents. In the output,
    ``ticks`` counts flagged ticks from the alert onward, and ``suppressed_before`` counts those
    suppressed since the previous alert.
    """
    tick_counts = materialize(
        candidates.groupBy(ASSET, TIME)
        .agg(
            F.min(SEQ).alias(SEQ),
            min_by(PRICE, SEQ).alias(PRICE),
            F.sum("ticks").alias("here"),
        )
        .withColumn("place", to_epoch_micros(TIME))
    )
    alerts = traverse_skip_pointers(
        tick_counts.withColumn("skip_to", col("place") + duration_to_micros(cooldown))
    )
    ticks_since_previous = lag("ticks").over(Window.partitionBy(ASSET).orderBy("hop"))
    suppressed_count = coalesce(ticks_since_previous - col("ticks") - 1, lit(0))
    return (
        with_running_totals(tick_counts, {"ticks": sum_of("here").from_the_end()})
        .join(alerts, [ASSET, "place"])
        .select(
            SEQ,
            ASSET,
            TIME,
            PRICE,
            suppressed_count.alias("suppressed_before"),
            "ticks",
        )
    )


class AnomalyAlerts(EventTimeJob):
    """Appends an alert for each flagged tick at least one cooldown after the previous alert.

    The state is each asset's latest alert, with a count covering it and all ticks suppressed since.
    """

    name = "anomaly_alerts"
    feeds = (PRICE_FEED,)

    def finish(self, df: DataFrame, is_due: Column, draft: Draft) -> dict[str, Write]:
        state_table = f"{self.name}_last"
        flagged = (
            anomalous_ticks(df, self.settings)
            .where(is_due)
            .select(SEQ, ASSET, TIME, PRICE, lit(1).cast("bigint").alias("ticks"))
        )
        alerts = apply_cooldown(
            draft.plus(state_table, flagged), self.settings.alert_cooldown
        )
        return {
            self.name: Write(alerts.where(is_due).drop("ticks"), "append"),
            state_table: Write(latest_per_key(alerts).drop("suppressed_before")),
        }


class FeedSilences(StreamJob):
    """Tracks open and closed gaps between each ticker's landing times.

    A tick with a landing time before its ticker's last seen one is rejected as out of order,
    because that period has already been evaluated.
    """

    name = "feed_silences"
    feeds = (PRICE_FEED,)

    def read_input(self, data_dir: str) -> DataFrame:
        ticks = super().read_input(data_dir)
        return ticks.where(col(ASSET).isNotNull()).select(SEQ, ASSET, LANDED)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        gap_threshold = self.settings.silence_after
        overdue_at = col("silent_since") + lit(gap_threshold)
        asset_window = Window.partitionBy(ASSET).orderBy(LANDED)
        state = draft.read(LAST_SEEN, like=batch.drop(SEQ))
        joined = batch.join(
            state.withColumnRenamed(LANDED, "known_until"), ASSET, "left"
        )
        reason = when(col(LANDED) < col("known_until"), OUT_OF_ORDER).alias("reason")
        checked = joined.select(*batch.columns, reason)
        arrivals = union_by_name(
            state, checked.where("reason IS NULL").select(ASSET, LANDED)
        )

        # A gap longer than the threshold cannot fit in one bucket, so only its min and max matter.
        closed_gaps = (
            arrivals.groupBy(ASSET, bucket_number(LANDED, gap_threshold))
            .agg(F.min(LANDED).alias("resumed_at"), F.max(LANDED).alias(LANDED))
            .withColumn("silent_since", lag(LANDED).over(asset_window))
            .where(col("resumed_at") > overdue_at)
            .select(ASSET, "silent_since", "resumed_at")
        )
        last_seen = arrivals.groupBy(ASSET).agg(F.max(LANDED).alias(LANDED))
        draft.write(
            {
                CLOSED_FEED_GAPS: Write(closed_gaps, "append"),
                LAST_SEEN: Write(last_seen),
                self.set_aside_table: Write(
                    checked.where("reason IS NOT NULL"), "append"
                ),
            }
        )

        last_seen = draft.read(LAST_SEEN)
        now = last_seen.select(F.max(LANDED)).scalar()
        open_gaps = last_seen.withColumnRenamed(LANDED, "silent_since").where(
            now > overdue_at
        )
        draft.write({OPEN_FEED_GAPS: Write(open_gaps)})


def read_feed_gaps(release: Release) -> DataFrame:
    """Read all recorded feed gaps; ``resumed_at`` is null for those still open."""
    return union_by_name(release.read(CLOSED_FEED_GAPS), release.read(OPEN_FEED_GAPS))


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream alerts for anomalous ticks, at most one per asset every 15 minutes."""
    return (
        AnomalyAlerts(Warehouse.at(spark, target))
        .run_to_end(data_dir)
        .read(AnomalyAlerts.name)
    )


def stream_feed_silences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect gaps of more than five minutes in which no tick landed for an asset."""
    return read_feed_gaps(
        FeedSilences(Warehouse.at(spark, target)).run_to_end(data_dir)
    )
