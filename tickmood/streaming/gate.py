"""Streaming data quality gate that validates each landing interval independently."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickmood.functions.clock import floor_time, time_bucket, time_literal
from tickmood.models.marts import PANIC_COLUMNS, anomaly_rows, asset_dimension
from tickmood.models.staging import split_feeds
from tickmood.plans.build import FACT_COLUMNS
from tickmood.plans.incremental import compute_incremental_update
from tickmood.quality.contracts import to_staged_rules, price_rules, sentiment_rules
from tickmood.quality.gate import PUBLISH, QUARANTINE
from tickmood.quality.rules import count_failures
from tickmood.schemas import (
    ANOMALY_MART,
    ASSET,
    ASSET_DIMENSION,
    LANDED,
    PANIC_MART,
    TRACKED_ASSETS,
)
from tickmood.scratch import materialize
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Draft, Warehouse, Write
from tickmood.streaming.holding import BufferedStreamJob
from tickmood.streaming.jobs import OUT_OF_ORDER

BATCH_REPORTS = "batch_reports"
QUARANTINED_BATCHES = "quarantined_batches"


def evaluate_batch_quality(df: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Return per-feed row and passed-rule counts, and the gate decision, per ``batch_start``."""
    ticks, posts = split_feeds(df)
    tick_rules = to_staged_rules(price_rules(tracked_assets))
    post_rules = to_staged_rules(sentiment_rules())
    market_stats = count_failures(ticks, tick_rules, "batch_start").withColumnsRenamed(
        {"row_count": "market_rows", "passed": "market_passed"}
    )
    sentiment_stats = count_failures(
        posts, post_rules, "batch_start"
    ).withColumnsRenamed({"row_count": "sentiment_rows", "passed": "sentiment_passed"})
    empty_feed_defaults = {
        "market_rows": 0,
        "sentiment_rows": 0,
        "market_passed": len(tick_rules),
        "sentiment_passed": len(post_rules),
    }
    all_passed = col("market_passed") + col("sentiment_passed") == len(
        tick_rules + post_rules
    )
    return (
        market_stats.join(sentiment_stats, "batch_start", "full")
        .select("batch_start", *empty_feed_defaults)
        .fillna(empty_feed_defaults)
        .withColumn("decision", when(all_passed, PUBLISH).otherwise(QUARANTINE))
    )


@dataclass(kw_only=True)
class GatedRefresh(BufferedStreamJob):
    """Merges each complete landing interval into the marts, or quarantines all of its rows.

    The marts are partitioned by ``live_mart_period``, and a batch rewrites only the affected
    partitions. Rows that arrive after their interval has been finalized are rejected.
    """

    name = "gated_refresh"

    tracked: DataFrame

    @property
    def longest_hold(self) -> timedelta:
        return self.settings.gate_interval

    def why_set_aside(self, watermark: datetime) -> Column:
        return when(col(LANDED) < self._judged_before(watermark), OUT_OF_ORDER)

    def advance(
        self, buffered: DataFrame, draft: Draft, since: datetime, until: datetime
    ) -> None:
        landed = col(LANDED)
        is_due = (landed >= self._judged_before(since)) & (
            landed < self._judged_before(until)
        )
        batch_start = time_bucket(LANDED, self.settings.gate_interval)
        due_rows = buffered.where(is_due).withColumn("batch_start", batch_start)
        reports = materialize(evaluate_batch_quality(due_rows, self.tracked))
        passed_batches = reports.where(col("decision") == PUBLISH)
        failed = due_rows.join(passed_batches, "batch_start", "left_anti")
        draft.write(
            {
                BATCH_REPORTS: Write(reports, "append"),
                QUARANTINED_BATCHES: Write(failed, "append"),
            }
        )
        if not draft.has(PANIC_MART) or not passed_batches.isEmpty():
            self._merge_into_marts(
                due_rows.join(passed_batches, "batch_start", "left_semi"), draft
            )

    def _judged_before(self, watermark: datetime) -> Column:
        return time_literal(floor_time(watermark, self.settings.gate_interval))

    def _merge_into_marts(self, accepted: DataFrame, draft: Draft) -> None:
        settings = replace(self.settings, mart_period=self.settings.live_mart_period)
        stale, signals = compute_incremental_update(
            draft, accepted, ANOMALY_MART, settings
        )
        facts = materialize(signals.select(*FACT_COLUMNS))
        traded_assets = draft.plus(ASSET_DIMENSION, facts.select(ASSET))
        draft.write(
            {
                ASSET_DIMENSION: Write(asset_dimension(traded_assets, self.tracked)),
                PANIC_MART: stale.patch(
                    draft, PANIC_MART, facts.select(*PANIC_COLUMNS)
                ),
                ANOMALY_MART: stale.patch(draft, ANOMALY_MART, anomaly_rows(facts)),
            }
        )


def stream_gated_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each five-minute landing batch, publish or quarantine it, and return the reports."""
    tracked_assets = read_table(spark, data_dir, TRACKED_ASSETS)
    job = GatedRefresh(Warehouse.at(spark, target), tracked=tracked_assets)
    return job.run_to_end(data_dir).read(BATCH_REPORTS)
