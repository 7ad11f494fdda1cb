"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import tick, write_tables
from tickmood.analytics.backtests import point_in_time_panic
from tickmood.learning.weights import later_losses
from tickmood.models.marts import panic_index, tick_signals
from tickmood.models.staging import read_posts, read_ticks, read_valid_feeds
from tickmood.plans.checks import model_checks
from tickmood.plans.progress import Backlog
from tickmood.quality.contracts import raw_price_contract
from tickmood.quality.feed_audits import profile_lateness
from tickmood.serving.explore import asset_series
from tickmood.serving.latest import recent_volatility


def main_plan(df):
    """Return the physical plan's lines, excluding the local table scans of constant subqueries."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "LocalTableScan" not in line]


def count(plan, node_pattern):
    return sum(bool(re.match(rf"[\s:+-]*{node_pattern}\b", line)) for line in plan)


def nodes_above_tick_scan(plan):
    """Return the nodes above the tick scan, which is the first file scan in the plan."""
    return plan[: next(index for index, line in enumerate(plan) if "FileScan" in line)]


@pytest.mark.parametrize("build", [tick_signals, point_in_time_panic, later_losses])
def test_matching_segmented_ticks_to_posts_uses_one_shuffle_and_one_sort(
    strained, awkward_dir, build
):
    plan = nodes_above_tick_scan(
        main_plan(build(*read_valid_feeds(strained, awkward_dir)))
    )
    assert (count(plan, "Exchange"), count(plan, "Sort"), count(plan, r"\w*Join")) == (
        1,
        1,
        0,
    )
    assert any("hashpartitioning" in line and "_segment" in line for line in plan)


def test_panic_mart_prunes_unused_columns_and_avoids_python_udfs(spark, sample_dir):
    mart_df = panic_index(read_ticks(spark, sample_dir), read_posts(spark, sample_dir))
    plan = "\n".join(main_plan(mart_df))
    assert not re.search("text_payload|volume|landed_at|Python|Pandas", plan)


@pytest.mark.parametrize("build, passes", [(panic_index, 2), (profile_lateness, 3)])
def test_segmented_ticks_are_read_in_expected_number_of_passes(
    strained, awkward_dir, build, passes
):
    ticks_df, posts_df = read_valid_feeds(strained, awkward_dir)
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build(ticks_df.mapInArrow(count_rows, ticks_df.schema), posts_df).collect()
    assert rows_read.value == passes * ticks_df.count()


def test_model_checks_scan_once_per_model_and_unique_column(spark, awkward_dir):
    scans = [
        line
        for line in main_plan(model_checks(spark, awkward_dir))
        if "FileScan" in line
    ]
    num_models = 5
    num_unique_columns = 3
    num_allow_lists = 4
    assert len(scans) == num_models + num_unique_columns + num_allow_lists


def test_asset_filter_is_pushed_down_to_scan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(ticker,AAA)" in "\n".join(
        main_plan(asset_series(session, sample_dir, "AAA"))
    )


def test_contract_checks_all_rules_in_one_scan_without_shuffling_rows(
    spark, sample_dir
):
    plan = main_plan(raw_price_contract(spark, sample_dir))
    assert sum("FileScan" in line and "price#" in line for line in plan) == 1
    assert count(nodes_above_tick_scan(plan), "Exchange hashpartitioning") == 0


def test_backlog_scan_skips_processed_batches(spark, tmp_path, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    for start_seq in (0, 100, 200):
        ticks = [
            tick(seq, 864 * start_seq, 1.0) for seq in range(start_seq, start_seq + 100)
        ]
        data_dir = write_tables(tmp_path, raw_market_prices=ticks)
    landed_df = read_ticks(session, data_dir)
    with warehouse.drafting() as draft:
        draft.write(
            Backlog.of(draft, "applied", landed_df.where("seq < 250")).settle(draft)
        )
    pending_df = Backlog.of(warehouse.current(), "applied", landed_df).rows
    assert len(pending_df.collect()) == 50
    scan = pending_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_latest_rows_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = main_plan(recent_volatility(spark, sample_dir))
    assert sum("FileScan" in line for line in plan) == 1
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan)
