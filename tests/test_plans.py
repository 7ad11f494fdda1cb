"""Tests for warehouse tables after reruns, late-arriving rows and corrections."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    to_dict_by_key,
    message,
    post,
    records,
    run_sql,
    staged_posts,
    staged_ticks,
    tick,
    write_tables,
)
from tickmood.catalog import CATALOG
from tickmood.cli import main
from tickmood.functions.clock import HOUR
from tickmood.models.marts import panic_index
from tickmood.models.staging import read_posts, read_ticks, valid_posts, valid_ticks
from tickmood.plans.backfill import (
    MERGED_PRICES,
    SKIPPED_LINES,
    SKIPPED_TICKS,
    merge_price_backfill,
)
from tickmood.plans.build import build_marts, panic_index_mart
from tickmood.plans.compaction import compact
from tickmood.plans.incremental import (
    incremental_panic_refresh,
    panic_changes,
    refresh_panic_mart,
)
from tickmood.plans.load import REJECTED_LINES, load_price_csv
from tickmood.plans.replay import (
    dead_letter_messages,
    replay_missing_ticks,
    replay_ticks,
)
from tickmood.plans.upsert import CURRENT_ANOMALIES, upsert_landings
from tickmood.schemas import (
    ANOMALY,
    ASSET,
    FEED_MESSAGES,
    LANDED,
    LANDING_TABLES,
    MARTS,
    PANIC_MART,
    PRICE_CSV_LINES,
    PRICE_FEED,
    RAW_PRICES,
    SEQ,
    TABLE_SCHEMAS,
    VOLATILITY,
)
from tickmood.serving.explore import asset_series, query
from tickmood.serving.published import PAGES
from tickmood.settings import Settings
from tickmood.sources.tables import literal_table, read_table
from tickmood.sources.warehouse import Warehouse
from tickmood.sql import render_query_sql
from tickmood.streaming.end_to_end import INVALID_ROWS, messages_to_scorecard
from tickmood.streaming.ingest import REJECTED_MESSAGES, Ingestion

ONE_DAY = 86_400


def files_by_date(release, table_name):
    return {
        date: release.read(table_name, [date]).inputFiles()
        for date in release.partitions(table_name)
    }


def test_late_row_rewrites_only_affected_partitions(spark, warehouse):
    sparse_ticks = [tick(day, day * ONE_DAY, 100.0 - day) for day in (0, 2, 4)]
    dense_ticks = [
        tick(10 * day + n, day * ONE_DAY + n, 90.0 - n)
        for day in (5, 6)
        for n in range(6)
    ]
    posts = [post(1, 4 * ONE_DAY, -0.2), post(2, 5 * ONE_DAY, -0.4, tag="BBB")]
    other_asset_tick = tick(99, 5 * ONE_DAY, 1.0, "BBB")
    old_ticks = [*sparse_ticks, *dense_ticks, other_asset_tick]
    refresh_panic_mart(
        warehouse, staged_ticks(spark, *old_ticks), staged_posts(spark, *posts)
    )
    before = warehouse.current()

    all_ticks_df = staged_ticks(
        spark, *old_ticks, tick(1, ONE_DAY, 200.0, landed=7 * ONE_DAY)
    )
    all_posts_df = staged_posts(
        spark, *posts, post(3, ONE_DAY + 600, -1.0, landed=7 * ONE_DAY)
    )
    refreshed_dates = refresh_panic_mart(warehouse, all_ticks_df, all_posts_df)
    after = warehouse.current()

    assert_same_table(after.read(PANIC_MART), panic_index(all_ticks_df, all_posts_df))
    changes = to_dict_by_key(
        panic_changes(before, after, refreshed_dates), SEQ, "change"
    )
    assert changes == {1: "insert", 2: "update", 4: "update"}
    old_files = files_by_date(before, PANIC_MART)
    new_files = files_by_date(after, PANIC_MART)
    unchanged_dates = [date for date in old_files if old_files[date] == new_files[date]]
    assert unchanged_dates == ["2025-03-30", "2025-04-05"]
    assert refresh_panic_mart(warehouse, all_ticks_df, all_posts_df) == []
    assert warehouse.current().number == after.number


def test_hourly_mart_matches_full_rebuild_and_rejects_period_change(
    spark, awkward_dir, warehouse
):
    hourly_settings = Settings(mart_period=HOUR)
    ticks_df = read_ticks(spark, awkward_dir)
    posts_df = read_posts(spark, awkward_dir)
    refresh_panic_mart(
        warehouse, ticks_df, posts_df, datetime(2025, 3, 30, 2, 31), hourly_settings
    )
    with pytest.raises(ValueError, match="cannot change"):
        refresh_panic_mart(warehouse, ticks_df, posts_df)
    refresh_panic_mart(warehouse, ticks_df, posts_df, settings=hourly_settings)
    rebuilt_df = panic_index(valid_ticks(ticks_df), valid_posts(posts_df))
    assert_same_table(warehouse.read(PANIC_MART), rebuilt_df)


def test_incremental_refresh_rejects_mart_built_by_another_job(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path, raw_market_prices=[tick(1, 0, 1.0)], raw_sentiment=[]
    )
    panic_index_mart(spark, data_dir, warehouse.root)
    with pytest.raises(ValueError, match="another job"):
        incremental_panic_refresh(spark, data_dir, warehouse.root)


def test_upsert_replaces_resent_tick_and_recomputes_subsequent_rows(spark, warehouse):
    initial_ticks = [tick(1, 0, 10.0), tick(2, ONE_DAY, 10.0, volume=3.0, landed=0)]
    upsert_landings(warehouse, staged_ticks(spark, *initial_ticks))
    resent_df = staged_ticks(spark, *initial_ticks, tick(3, 0, 20.0, landed=60))
    for _ in range(2):
        upsert_landings(warehouse, resent_df)
        mart_df = warehouse.read(CURRENT_ANOMALIES).select(
            SEQ, "versions", VOLATILITY, ANOMALY
        )
        assert sorted(map(tuple, mart_df.collect())) == [
            (2, 1, 5.0, True),
            (3, 2, 0.0, False),
        ]


def test_csv_load_is_idempotent_and_accounts_for_every_line(
    spark, awkward_dir, warehouse
):
    loaded_df = load_price_csv(spark, awkward_dir, warehouse.root)
    assert_same_table(load_price_csv(spark, awkward_dir, warehouse.root), loaded_df)
    lines = [
        text
        for _, line_no, text in generate_edge_case_tables()[PRICE_CSV_LINES]
        if line_no > 1 and text
    ]
    assert loaded_df.count() + warehouse.read(
        REJECTED_LINES[PRICE_FEED]
    ).count() == len(lines)


def test_backfill_merge_is_idempotent(spark, awkward_dir, warehouse):
    merge_price_backfill(spark, awkward_dir, warehouse.root)
    first_release = warehouse.current()
    merge_price_backfill(spark, awkward_dir, warehouse.root)
    for name in (MERGED_PRICES, SKIPPED_LINES, SKIPPED_TICKS):
        assert not first_release.read(name).isEmpty()
        assert_same_table(warehouse.read(name), first_release.read(name))


def test_replay_is_idempotent(spark, awkward_dir, warehouse):
    replayed_count = replay_missing_ticks(spark, awkward_dir, warehouse.root).count()
    assert replay_missing_ticks(spark, awkward_dir, warehouse.root).isEmpty()
    landed_at_by_seq = to_dict_by_key(
        read_table(spark, warehouse.root, RAW_PRICES), SEQ, LANDED
    )
    assert (
        len(landed_at_by_seq)
        == len(generate_edge_case_tables()[RAW_PRICES]) + replayed_count
    )
    assert None not in landed_at_by_seq.values()


def test_replay_continues_sequence_numbers_of_ingested_tables(
    spark, tmp_path, warehouse
):
    first, missed, later = (
        message(n, {"ticker": "AAA", "price": n}) for n in (1, 2, 3)
    )
    Ingestion(warehouse).run_to_end(write_tables(tmp_path, feed_messages=[first]))
    replay_ticks(
        warehouse, literal_table(spark, [first, missed], TABLE_SCHEMAS[FEED_MESSAGES])
    )
    release = Ingestion(warehouse).run_to_end(
        write_tables(tmp_path, feed_messages=[later])
    )
    prices = to_dict_by_key(release.read(RAW_PRICES), SEQ, "price")
    assert [prices[seq] for seq in sorted(prices)] == [1, 2, 3]


def test_dead_letters_are_stored_once_and_survive_log_truncation(
    spark, awkward_dir, empty_dir, warehouse
):
    dead_letters_df = dead_letter_messages(spark, awkward_dir, warehouse.root)
    assert_same_table(
        dead_letter_messages(spark, awkward_dir, warehouse.root), dead_letters_df
    )
    assert_same_table(
        dead_letter_messages(spark, empty_dir, warehouse.root), dead_letters_df
    )


def test_compaction_is_idempotent(spark, awkward_dir, warehouse):
    compacted = compact(warehouse, awkward_dir)
    recompacted = compact(Warehouse.at(spark), warehouse.root)
    for name in LANDING_TABLES.values():
        assert {len(files) for files in files_by_date(compacted, name).values()} == {1}
        assert_same_table(
            recompacted.read(name).drop("copies"), compacted.read(name).drop("copies")
        )


def test_resumed_run_produces_same_scorecard(spark, awkward_dir, warehouse):
    Ingestion(warehouse).run_to_end(awkward_dir)
    scorecard_df = messages_to_scorecard(spark, awkward_dir, warehouse.root)
    assert_same_table(
        scorecard_df, run_sql(awkward_dir, render_query_sql(messages_to_scorecard))
    )
    for name in (*MARTS, REJECTED_MESSAGES, INVALID_ROWS):
        assert not warehouse.read(name).isEmpty()


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    assert {
        row[ASSET] for row in records(asset_series(spark, awkward_dir, "O'DD"))
    } == {"O'DD"}
    assert asset_series(spark, awkward_dir, "x' OR '1' = '1").isEmpty()


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW anything", "INSERT INTO t VALUES (1)", "SELECT 1); DROP VIEW v; (--"],
)
def test_query_rejects_write_statements(spark, statement):
    with pytest.raises(ParseException):
        query(spark, statement)


def test_published_pages_match_landing_table_results(
    spark, awkward_dir, tmp_path, warehouse
):
    with pytest.raises(SystemExit, match="has no table"):
        main(["page", "asset_scorecard", "--warehouse", warehouse.root])
    build_marts(warehouse, awkward_dir, "landing")
    for page in PAGES:
        output_path = str(tmp_path / page)
        main(["page", page, "--warehouse", warehouse.root, "--output", output_path])
        expected = run_sql(awkward_dir, render_query_sql(CATALOG[page]))
        assert_same_table(spark.read.parquet(output_path), expected)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(CATALOG)


def test_cli_builds_and_reads_every_layer(spark, tmp_path, warehouse, capsys):
    ticks = [tick(1, 0, 1234.5), tick(2, 0, 7.0, "BBB")]
    data_dir = write_tables(
        tmp_path, raw_market_prices=ticks, raw_sentiment=[post(1, 100, -1.0)]
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("sentiment_weight = 0.125\nsentiment_bucket = 120")
    path_args = ["--data", data_dir, "--warehouse", warehouse.root]
    assert (
        main(
            [
                "build",
                *path_args,
                "--source",
                "landing",
                "--settings",
                str(settings_path),
            ]
        )
        == 0
    )

    main(["status", "--warehouse", warehouse.root])
    assert "dim_assets: 2 rows" in capsys.readouterr().out

    main(["page", "asset_scorecard", "--warehouse", warehouse.root])
    stdout = capsys.readouterr().out
    assert "$1,234.5" in stdout and "0.125" in stdout

    statement = """
        SELECT price, rolling_avg_price, market_panic_index
        FROM raw_market_prices JOIN int_volatility USING (seq)
        JOIN fact_market_panic_index USING (seq) WHERE ticker = :asset
    """
    output_path = str(tmp_path / "answer")
    main(
        [
            "sql",
            statement,
            *path_args,
            "--param",
            "asset",
            "BBB",
            "--output",
            output_path,
        ]
    )
    assert [tuple(row) for row in spark.read.parquet(output_path).collect()] == [
        (7.0, 7.0, 0.0)
    ]

    main(["run", "asset_series", "--data", data_dir, "--param", "asset", "BBB"])
    stdout = capsys.readouterr().out
    assert "BBB" in stdout and "AAA" not in stdout
