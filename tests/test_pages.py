"""Tests that pages over a month of data scan only recent date partitions and are in display order."""

import random
import re

import pytest

from tests.support import (
    assert_same_table,
    in_background,
    post,
    run_sql,
    tick,
    write_tables,
)
from tickmood.catalog import CATALOG
from tickmood.plans.build import build_marts
from tickmood.plans.compaction import compact
from tickmood.schemas import ASSET, SEQ
from tickmood.serving.explore import query, register_release
from tickmood.serving.published import published_page
from tickmood.sources.warehouse import Warehouse
from tickmood.sql import render_query_sql

LANDING_BACKED_PAGES = (
    "recent_panic",
    "recent_volatility",
    "recent_posts",
    "asset_panic_and_posts",
)


@pytest.fixture(scope="module")
def month(tmp_path_factory):
    """Write 30 days of ticks and posts: 120 of each per day, but only seven on the last day."""
    offsets = {n: n // 120 * 86_400 + n % 120 * 20 for n in range(29 * 120 + 7)}
    random_price = random.Random(1).uniform
    ticks = [
        tick(n, seconds, random_price(100, 117), "AB"[n % 2] * 3, 3.0)
        for n, seconds in offsets.items()
    ]
    posts = [
        post(n, seconds, n % 11 / 10 - 1, "AB"[n % 2] * 3)
        for n, seconds in offsets.items()
    ]
    data_dir = tmp_path_factory.mktemp("month")
    return write_tables(data_dir, raw_market_prices=ticks, raw_sentiment=posts)


@pytest.fixture(scope="module")
def by_date(spark, month):
    warehouse = Warehouse.at(spark)
    compact(warehouse, month)
    build_marts(warehouse, month, "landing")
    return warehouse


@pytest.fixture(scope="module")
def from_landing(spark, by_date):
    with in_background(
        lambda name: CATALOG[name](spark, by_date.root), LANDING_BACKED_PAGES
    ) as futures:
        yield futures


def count_scanned_dates(df):
    return len({re.search(r"=([\d-]+)/", file)[1] for file in df.inputFiles()})


def assert_page_sorted(page):
    paging_columns = [
        name for name in ("page", "position") if name in page.column_names
    ]
    sort_columns = (
        [ASSET, *paging_columns] if page.column_names[0] == ASSET else paging_columns
    )
    assert page == page.sort_by([(name, "ascending") for name in sort_columns])


@pytest.mark.parametrize("name", ["recent_panic", "panic_tail", "ranked_anomalies"])
def test_published_page_scans_only_latest_partitions(month, by_date, name):
    page_df = published_page(by_date, name)
    assert count_scanned_dates(page_df) == 4
    assert_same_table(page_df, run_sql(month, render_query_sql(CATALOG[name])))
    assert_page_sorted(page_df.toArrow())


@pytest.mark.parametrize("name", LANDING_BACKED_PAGES)
def test_compacted_landing_page_matches_full_scan(month, from_landing, name):
    page = from_landing[name].result().toArrow()
    assert_same_table(page, run_sql(month, render_query_sql(CATALOG[name])))
    assert_page_sorted(page)


@pytest.mark.parametrize("name", ["recent_volatility", "recent_posts"])
def test_compacted_landing_page_scans_only_latest_partitions(from_landing, name):
    assert count_scanned_dates(from_landing[name].result()) == 4


def test_page_extends_lookback_for_sparse_asset(spark, tmp_path, warehouse):
    dense_ticks = [tick(n, n // 210 * 86_400 + n % 210, 1.0) for n in range(3 * 210)]
    last_offset = 2 * 86_400 + 200
    sparse_ticks = [tick(-1, 0, 8.0, "BBB"), tick(-2, last_offset, 2.0, "BBB")]
    posts = [
        post(1, 0, -1.0),
        post(2, last_offset - 900, 0.0, "TALK"),
        post(3, last_offset, 0.0),
    ]
    data_dir = write_tables(
        tmp_path, raw_market_prices=dense_ticks + sparse_ticks, raw_sentiment=posts
    )
    compact(warehouse, data_dir)
    page_query = CATALOG["recent_panic"]
    assert_same_table(
        page_query(spark, warehouse.root),
        run_sql(data_dir, render_query_sql(page_query)),
    )


def test_single_asset_series_is_sorted_oldest_first(by_date):
    actual_seqs = [
        row[SEQ] for row in published_page(by_date, "recent_panic", "BBB").collect()
    ]
    assert actual_seqs == list(range(29 * 120 + 7 - 200, 29 * 120 + 7, 2))


def test_mart_query_prunes_partitions_by_event_date(spark, by_date):
    register_release(by_date.current())
    statement = "SELECT seq FROM fact_market_panic_index WHERE event_date >= :first"
    df = query(spark, statement, {"first": "2025-04-28"})
    assert len(df.collect()) == 7
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "PartitionFilters: []" not in scan.toString()
    assert scan.metrics().apply("numPartitions").value() == 1
