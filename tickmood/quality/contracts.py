"""Data contracts for the price and sentiment feeds. Append to the returned lists to add rules."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickmood.models.staging import STAGED_NAMES, read_posts, read_ticks
from tickmood.quality.rules import (
    Rule,
    expect_between,
    expect_in_set,
    expect_length,
    expect_not_null,
    run_contract,
)
from tickmood.schemas import (
    PRICE_FEED,
    RAW_PRICES,
    RAW_SENTIMENT,
    SENTIMENT_FEED,
    TRACKED_ASSETS,
)
from tickmood.sources.tables import read_table


def price_rules(tracked_assets: DataFrame) -> list[Rule]:
    """Return the validation rules for raw ticks."""
    return [
        expect_not_null("timestamp_not_null", "timestamp"),
        expect_not_null("ticker_not_null", "ticker"),
        expect_not_null("price_not_null", "price"),
        expect_in_set("ticker_tracked", "ticker", tracked_assets.select("ticker")),
        expect_between("price_positive", "price", low=0, strict_low=True),
        expect_between("volume_not_negative", "volume", low=0),
    ]


def sentiment_rules() -> list[Rule]:
    """Return the validation rules for raw posts. Untracked asset tags are allowed."""
    return [
        expect_not_null("timestamp_not_null", "timestamp"),
        expect_not_null("asset_not_null", "asset_tag"),
        expect_not_null("score_not_null", "sentiment_score"),
        expect_length("text_length", "text_payload", minimum=3),
        expect_between("score_range", "sentiment_score", low=-1, high=1),
    ]


def to_staged_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules with raw column names mapped to their staged names."""
    return [
        replace(rule, column=STAGED_NAMES.get(rule.column, rule.column))
        for rule in rules
    ]


def staged_rules(spark: SparkSession, data_dir: str, feed: str) -> list[Rule]:
    """Return the rules for a feed's staged rows, using the allow-list in ``data_dir``."""
    if feed == PRICE_FEED:
        return to_staged_rules(price_rules(read_table(spark, data_dir, TRACKED_ASSETS)))
    return to_staged_rules(sentiment_rules())


def raw_price_contract(
    spark: SparkSession, data_dir: str, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Validate raw ticks against their contract and return one result per rule."""
    rules = [*price_rules(read_table(spark, data_dir, TRACKED_ASSETS)), *extra_rules]
    return run_contract(read_table(spark, data_dir, RAW_PRICES), rules)


def raw_sentiment_contract(
    spark: SparkSession, data_dir: str, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Validate raw posts against their contract and return one result per rule."""
    rules = [*sentiment_rules(), *extra_rules]
    return run_contract(read_table(spark, data_dir, RAW_SENTIMENT), rules)


def staged_price_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged ticks against the quality gate's rules and return one result per rule."""
    return run_contract(
        read_ticks(spark, data_dir), staged_rules(spark, data_dir, PRICE_FEED)
    )


def staged_sentiment_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged posts against the quality gate's rules and return one result per rule."""
    return run_contract(
        read_posts(spark, data_dir), staged_rules(spark, data_dir, SENTIMENT_FEED)
    )
