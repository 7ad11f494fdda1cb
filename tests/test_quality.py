"""Tests for data contracts, the quality gate and model checks. The invalid rows are synthetic."""

import math

import pytest

from tests.support import (
    TRACKED,
    at,
    to_dict_by_key,
    post,
    staged_posts,
    staged_ticks,
    tick,
    write_tables,
)
from tickmood.cli import EXIT_CHECK_FAILED, main
from tickmood.plans.refresh import (
    QUALITY_REPORTS,
    QUARANTINED_ROWS,
    PublishRefusedError,
    refresh_marts,
    republish_clean_rows,
)
from tickmood.quality.contracts import (
    to_staged_rules,
    price_rules,
    raw_price_contract,
    sentiment_rules,
)
from tickmood.quality.gate import CheckedFeed
from tickmood.quality.mart_checks import find_violations
from tickmood.quality.rules import (
    FAILED_RULES,
    expect_between,
    expect_in_set,
    expect_unique,
    failing_rows,
    with_failed_rules,
)
from tickmood.schemas import (
    ANOMALY_MART,
    MARTS,
    PRICE,
    PRICE_FEED,
    SENTIMENT_FEED,
    SEQ,
    TABLE_SCHEMAS,
    TIME,
    TRACKED_ASSETS,
)
from tickmood.settings import Settings
from tickmood.sources.tables import literal_table

VALID_TABLES = {
    "raw_market_prices": [tick(1, 0, 10.0), tick(2, 1, 9.0)],
    "raw_sentiment": [post(1, 0, -0.5)],
    "tracked_assets": TRACKED,
}


def failed_rules(df, rules):
    return to_dict_by_key(
        with_failed_rules(df, to_staged_rules(rules)), SEQ, FAILED_RULES
    )


def test_price_rules_flag_only_invalid_rows(spark):
    cases = [
        (tick(0, 0, 1.0, volume=0.0), []),
        (tick(1, 0, math.inf, volume=math.nan), []),
        (tick(2, None, 1.0, volume=None), ["timestamp_not_null"]),
        (tick(3, 0, 1.0, ticker=None), ["ticker_not_null"]),
        (tick(4, 0, 1.0, ticker="aaa"), ["ticker_tracked"]),
        (tick(5, 0, math.nan), ["price_not_null"]),
        (tick(6, 0, 0.0, volume=-1.0), ["price_positive", "volume_not_negative"]),
    ]
    rules = price_rules(
        literal_table(spark, TRACKED * 2, TABLE_SCHEMAS[TRACKED_ASSETS])
    )
    ticks_df = staged_ticks(spark, *[row for row, _ in cases])
    assert failed_rules(ticks_df, rules) == {
        row[0]: expected for row, expected in cases
    }


def test_sentiment_rules_flag_only_invalid_rows(spark):
    cases = [
        (post(0, 0, -1.0, tag="", text="   "), []),
        (post(1, 0, 1.0, text=None), []),
        (post(2, None, 0.0, tag=None), ["asset_not_null", "timestamp_not_null"]),
        (post(3, 0, math.nan), ["score_not_null"]),
        (post(4, 0, 5.0), ["score_range"]),
        (post(5, 0, 0.0, text="\U0001f600\U0001f600"), ["text_length"]),
    ]
    posts_df = staged_posts(spark, *[row for row, _ in cases])
    assert failed_rules(posts_df, sentiment_rules()) == {
        row[0]: expected for row, expected in cases
    }


def test_contract_accepts_custom_rules(spark, tmp_path):
    extra_rules = [
        expect_between("price_below_ten", "price", high=9.5),
        expect_in_set("ticker_is_a", "ticker", {"AAA"}),
    ]
    report = raw_price_contract(
        spark, write_tables(tmp_path, **VALID_TABLES), extra_rules
    ).toArrow()
    failure_counts = to_dict_by_key(report, "rule", "failing_rows")
    assert len(failure_counts) == 8
    assert {rule for rule, count in failure_counts.items() if count} == {
        "price_below_ten"
    }
    assert set(report["suite_passed"].to_pylist()) == {False}


def test_uniqueness_rule_flags_all_duplicates_and_ignores_nulls(spark):
    times = [0, 0, 1, None, None]
    ticks_df = staged_ticks(
        spark, *[tick(seq, time, 1.0) for seq, time in enumerate(times)]
    )
    duplicates_df = failing_rows(
        ticks_df, [expect_unique("time_unique", TIME, among=ticks_df)]
    )
    assert to_dict_by_key(duplicates_df, SEQ, FAILED_RULES) == {
        0: ["time_unique"],
        1: ["time_unique"],
    }


def test_find_violations_reports_out_of_bounds_and_duplicate_grain(spark):
    rows = [("A", at(0), 1.5), ("A", at(1), 1.0), (None, None, 0.0), (None, None, 0.5)]
    schema = (
        "asset_ticker string, fact_timestamp timestamp_ntz, market_panic_index double"
    )
    violations_df = find_violations(literal_table(spark, rows, schema))
    assert {tuple(row) for row in violations_df.collect()} == {
        ("A", at(0), 1.5, "out_of_bounds", 1),
        (None, None, None, "duplicate_grain", 2),
    }


def test_invalid_row_blocks_refresh_until_excluded(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, **VALID_TABLES)
    path_args = ["--data", data_dir, "--warehouse", warehouse.root]
    assert main(["refresh", *path_args, "--run-id", "10:00"]) == 0
    published_files = {name: warehouse.read(name).inputFiles() for name in MARTS}

    write_tables(
        tmp_path, raw_market_prices=[tick(3, 2, -500.0, "ZZZ"), tick(4, 3, 8.0)]
    )
    for _ in range(2):
        assert main(["refresh", *path_args, "--run-id", "10:05"]) == EXIT_CHECK_FAILED
    assert {
        name: warehouse.read(name).inputFiles() for name in MARTS
    } == published_files
    assert to_dict_by_key(warehouse.read(QUARANTINED_ROWS), SEQ, PRICE) == {3: -500.0}
    decisions = map(
        tuple, warehouse.read(QUALITY_REPORTS).select("run_id", "decision").collect()
    )
    assert (
        sorted(decisions) == [("10:00", "publish")] * 2 + [("10:05", "quarantine")] * 2
    )
    assert main(["check", *path_args]) == EXIT_CHECK_FAILED

    republish_clean_rows(warehouse, data_dir)
    assert sorted(to_dict_by_key(warehouse.read(ANOMALY_MART), SEQ, PRICE)) == [1, 2, 4]
    assert warehouse.read(QUARANTINED_ROWS).count() == 1


def test_duplicate_tick_passes_quality_gate_but_fails_model_checks(
    spark, tmp_path, capsys
):
    write_tables(tmp_path, **VALID_TABLES)
    data_dir = write_tables(tmp_path, raw_market_prices=[tick(3, 1, 9.0)])
    assert CheckedFeed.read(spark, data_dir, PRICE_FEED).success
    assert main(["check", "--data", data_dir]) == EXIT_CHECK_FAILED
    stdout = capsys.readouterr().out
    assert (stdout.count("true"), stdout.count("false")) == (22, 1)
    assert "1 violations" in stdout


@pytest.mark.parametrize("damage", ["missing", "corrupt"])
def test_unreadable_feed_quarantines_run(spark, tmp_path, warehouse, damage):
    data_dir = write_tables(
        tmp_path, raw_market_prices=[tick(1, 0, 1.0)], tracked_assets=TRACKED
    )
    if damage == "corrupt":
        (tmp_path / "raw_sentiment.parquet").write_text("this is no Parquet file")
    report_df = refresh_marts(warehouse, data_dir)
    assert to_dict_by_key(report_df, "feed", "success") == {
        PRICE_FEED: True,
        SENTIMENT_FEED: False,
    }
    assert report_df.first()["decision"] == "quarantine"
    assert warehouse.current().table_names == [QUALITY_REPORTS, QUARANTINED_ROWS]


def test_rows_arriving_after_validation_are_excluded_from_run(spark, tmp_path):
    checked_feed = CheckedFeed.read(
        spark, write_tables(tmp_path, **VALID_TABLES), PRICE_FEED
    )
    write_tables(tmp_path, raw_market_prices=[tick(3, 2, -500.0)])
    assert (checked_feed.success, checked_feed.rows.count()) == (True, 2)


def test_out_of_bounds_panic_index_is_not_published(tmp_path, warehouse):
    data_dir = write_tables(tmp_path, **VALID_TABLES)
    with pytest.raises(PublishRefusedError):
        republish_clean_rows(warehouse, data_dir, settings=Settings(drop_weight=-9.0))
    assert warehouse.current().table_names == []
