"""Scheduled refresh: validate the landing tables, then publish the marts or quarantine the run.

A run's report, quarantined rows and marts are published atomically. Rerunning the same ``run_id``
overwrites its report, and no row is quarantined twice.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickmood.functions.columns import finite_or_null
from tickmood.models.layers import Layers
from tickmood.models.staging import union_feeds, read_posts, read_ticks
from tickmood.plans.build import read_asset_names, write_marts
from tickmood.quality.contracts import staged_rules
from tickmood.quality.gate import PUBLISH, CheckedFeed, gate_decision, gate_report
from tickmood.quality.mart_checks import out_of_bounds
from tickmood.quality.rules import FAILED_RULES, Rule, failing_rows, passing_rows
from tickmood.schemas import (
    ASSET,
    FEED,
    FEEDS,
    LANDED,
    PANIC_MART,
    PRICE,
    PRICE_FEED,
    SENTIMENT_FEED,
    SEQ,
    TIME,
)
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources.warehouse import Draft, Warehouse, Write
from tickmood.threads import run_concurrently

logger = logging.getLogger(__name__)

QUALITY_REPORTS = "quality_reports"
QUARANTINED_ROWS = "quarantined_rows"

# The data contract allows infinite prices, but they would become null in the marts.
FINITE_PRICE = Rule(
    "price_finite",
    PRICE,
    lambda price: price.isNull() | finite_or_null(price).isNotNull(),
)


class PublishRefusedError(RuntimeError):
    """Raised when a pre-publish check fails, leaving the existing marts unchanged."""


def refresh_marts(
    warehouse: Warehouse,
    data_dir: str,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a quality-gated refresh and return its report. The marts use exactly the rows checked."""
    spark = warehouse.spark
    run_id = run_id or _new_run_id()
    checks = [partial(CheckedFeed.read, spark, data_dir, feed) for feed in FEEDS]
    ticks, posts = results = run_concurrently(spark, *checks)
    with warehouse.drafting() as draft:
        if gate_decision(results) == PUBLISH:
            draft.write(_report_writes(results, run_id))
            layers = Layers(ticks.rows, posts.rows, settings)
            _write_checked_marts(draft, layers, read_asset_names(spark, data_dir))
        else:
            _quarantine(draft, results, run_id)
    return warehouse.current().read(QUALITY_REPORTS, [run_id]).drop("run_id")


def republish_clean_rows(
    warehouse: Warehouse,
    data_dir: str,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Quarantine invalid rows, run the quality gate on the rest and publish marts from them."""
    spark = warehouse.spark
    staged = {
        PRICE_FEED: read_ticks(spark, data_dir),
        SENTIMENT_FEED: read_posts(spark, data_dir),
    }
    rules = {feed: staged_rules(spark, data_dir, feed) for feed in FEEDS}
    rules[PRICE_FEED].append(FINITE_PRICE)
    valid_by_feed = {feed: passing_rows(staged[feed], rules[feed]) for feed in FEEDS}
    ticks, posts = results = _check_feeds(spark, valid_by_feed, rules)
    if gate_decision(results) != PUBLISH:
        raise PublishRefusedError("the remaining rows do not pass the gate")
    invalid_rows = union_feeds(
        *[failing_rows(staged[feed], rules[feed]) for feed in FEEDS]
    )
    with warehouse.drafting() as draft:
        draft.write(
            {
                **_report_writes(results, run_id),
                **_quarantine_writes(draft, invalid_rows),
            }
        )
        layers = Layers(ticks.rows, posts.rows, settings)
        _write_checked_marts(draft, layers, read_asset_names(spark, data_dir))


def _check_feeds(
    spark: SparkSession,
    feed_dfs: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[Rule]],
) -> list[CheckedFeed]:
    checks = [
        partial(CheckedFeed.of, feed, feed_dfs[feed], rules[feed]) for feed in FEEDS
    ]
    return run_concurrently(spark, *checks)


def _write_checked_marts(draft: Draft, layers: Layers, assets: DataFrame) -> None:
    write_marts(draft, layers, assets)
    if not out_of_bounds(draft.read(PANIC_MART)).isEmpty():
        raise PublishRefusedError("the new panic mart has an index outside [0, 1]")


def _quarantine(
    draft: Draft, results: Sequence[CheckedFeed], run_id: str | None
) -> None:
    invalid_rows = union_feeds(
        *[failing_rows(result.rows, result.rules) for result in results]
    )
    draft.write(
        {**_report_writes(results, run_id), **_quarantine_writes(draft, invalid_rows)}
    )
    for result in results:
        if not result.success:
            logger.warning(
                "%s passed %d of %d rules",
                result.feed,
                result.passed,
                len(result.rules),
            )


def _new_run_id() -> str:
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def _report_writes(
    results: Sequence[CheckedFeed], run_id: str | None
) -> dict[str, Write]:
    run_id_col = lit(run_id or _new_run_id())
    report = gate_report(results).withColumn("run_id", run_id_col).coalesce(1)
    return {QUALITY_REPORTS: Write(report, "replace_partitions", col("run_id"))}


def _quarantine_writes(draft: Draft, invalid_rows: DataFrame) -> dict[str, Write]:
    return {QUARANTINED_ROWS: draft.unseen(QUARANTINED_ROWS, invalid_rows, [FEED, SEQ])}


def gated_mart_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check both landing tables, rebuild the marts or quarantine the run, and report per feed."""
    return refresh_marts(Warehouse.at(spark, target), data_dir).drop("error")


def quarantine_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every tick and post that violates its data contract, with the rules it failed."""
    warehouse = Warehouse.at(spark, target)
    staged = {
        PRICE_FEED: read_ticks(spark, data_dir),
        SENTIMENT_FEED: read_posts(spark, data_dir),
    }
    results = _check_feeds(
        spark, staged, {feed: staged_rules(spark, data_dir, feed) for feed in FEEDS}
    )
    with warehouse.drafting() as draft:
        _quarantine(draft, results, run_id=None)
    return warehouse.read(QUARANTINED_ROWS).select(
        FEED, SEQ, TIME, ASSET, LANDED, FAILED_RULES
    )


def republish_after_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unblock a failed refresh by quarantining invalid rows, and return the panic mart."""
    warehouse = Warehouse.at(spark, target)
    republish_clean_rows(warehouse, data_dir)
    return warehouse.read(PANIC_MART)
