"""Fail-closed data quality gate that decides whether a run may publish."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickmood.models.staging import stage
from tickmood.quality.contracts import (
    to_staged_rules,
    price_rules,
    sentiment_rules,
    staged_rules,
)
from tickmood.quality.rules import Rule, count_failures
from tickmood.schemas import LANDING_TABLES, PRICE_FEED, TABLE_SCHEMAS, TRACKED_ASSETS
from tickmood.sources.tables import literal_table, read_table

logger = logging.getLogger(__name__)

PUBLISH = "publish"
QUARANTINE = "quarantine"

_REPORT_SCHEMA = (
    "feed string, row_count bigint, total_checks int, passed int, success boolean, "
    "decision string, error string"
)


@dataclass(frozen=True)
class CheckedFeed:
    """A snapshot of a feed's staged rows and its validation results. Excludes later arrivals."""

    feed: str
    rows: DataFrame
    rules: Sequence[Rule]
    row_count: int | None
    passed: int
    error: str | None = None

    @classmethod
    def of(cls, feed: str, df: DataFrame, rules: Sequence[Rule]) -> CheckedFeed:
        """Eagerly validate staged rows against the rules."""
        counts = count_failures(df, rules).first()
        return cls(feed, df, rules, counts["row_count"], counts["passed"])

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, feed: str) -> CheckedFeed:
        """Stage and validate a landing table. Return an empty, failed result if it is unreadable."""
        table = LANDING_TABLES[feed]
        try:
            staged_df = stage(read_table(spark, data_dir, table), feed)
            return cls.of(feed, staged_df, staged_rules(spark, data_dir, feed))
        except (PySparkException, Py4JJavaError) as error:
            logger.exception("The %s feed cannot be checked", feed)
            empty_allow_list = literal_table(spark, [], TABLE_SCHEMAS[TRACKED_ASSETS])
            rules = (
                price_rules(empty_allow_list)
                if feed == PRICE_FEED
                else sentiment_rules()
            )
            empty_df = stage(literal_table(spark, [], TABLE_SCHEMAS[table]), feed)
            return cls(feed, empty_df, to_staged_rules(rules), None, 0, str(error))

    @property
    def success(self) -> bool:
        """Whether the feed was readable and passed every rule."""
        return self.error is None and self.passed == len(self.rules)


def gate_decision(feeds: Sequence[CheckedFeed]) -> str:
    """Return ``publish`` if every feed passed validation, otherwise ``quarantine``."""
    return PUBLISH if all(feed.success for feed in feeds) else QUARANTINE


def gate_report(feeds: Sequence[CheckedFeed]) -> DataFrame:
    """Return one row per feed with its validation results and the run's overall decision."""
    rows = [
        (
            feed.feed,
            feed.row_count,
            len(feed.rules),
            feed.passed,
            feed.success,
            gate_decision(feeds),
            feed.error,
        )
        for feed in feeds
    ]
    return literal_table(feeds[0].rows.sparkSession, rows, _REPORT_SCHEMA)
