"""Tests for batch and streaming parity across micro-batch boundaries, crashes and restarts."""

import bisect
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    TRACKED,
    assert_same_table,
    at,
    to_dict_by_key,
    in_background,
    message,
    post,
    run_sql,
    selected_cases,
    tick,
    write_tables,
)
from tickmood.catalog import CATALOG
from tickmood.cli import main
from tickmood.functions.clock import MINUTE, SECOND, floor_time
from tickmood.plans.build import (
    asset_dimension_mart,
    market_anomalies_mart,
    panic_index_mart,
)
from tickmood.quality.gate import PUBLISH
from tickmood.schemas import (
    ASSET,
    FEED,
    FEED_MESSAGES,
    MARTS,
    PANIC,
    PANIC_MART,
    PRICE,
    RAW_PRICES,
    RAW_SENTIMENT,
    SEQ,
    TRACKED_ASSETS,
    VOLATILITY,
)
from tickmood.settings import DEFAULTS
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import Warehouse
from tickmood.sql import render_query_sql
from tickmood.streaming.alerts import AnomalyAlerts, FeedSilences, stream_feed_silences
from tickmood.streaming.gate import (
    QUARANTINED_BATCHES,
    GatedRefresh,
    stream_gated_refresh,
)
from tickmood.streaming.holding import EventTimeJob
from tickmood.streaming.ingest import Deduplication, Ingestion
from tickmood.streaming.marts import (
    LiveAnomalies,
    LivePanic,
    LiveScorecard,
    stream_asset_scorecard,
    stream_panic_index,
)
from tickmood.streaming.posts import MoodWindows, PostReactions

JOBS = {
    "stream_gated_refresh": GatedRefresh,
    "stream_anomaly_alerts": AnomalyAlerts,
    "stream_post_price_reaction": PostReactions,
    "stream_panic_index": LivePanic,
    "stream_anomalies": LiveAnomalies,
    "stream_sentiment_windows": MoodWindows,
    "stream_feed_silences": FeedSilences,
    "stream_asset_scorecard": LiveScorecard,
    "stream_deduplicate_messages": Deduplication,
    "ingest_feeds_to_landing": Ingestion,
}
ORDER_INDEPENDENT_JOBS = (LiveScorecard, MoodWindows, Deduplication, Ingestion)

# Batch boundaries differ per feed and fall inside minutes, episodes and quality gate intervals.
BATCH_CUTOFFS = {
    RAW_PRICES: (datetime(2025, 3, 29, 23, 52, 30), datetime(2025, 3, 30, 2, 43, 1)),
    RAW_SENTIMENT: (datetime(2025, 3, 30, 0, 11), datetime(2025, 3, 30, 2, 31, 30)),
}


class Crash(Exception):
    pass


def split_into_batches(job_class):
    """Split the edge-case tables into three batches, in landing order if the job requires it."""
    tables = generate_edge_case_tables()
    rng = random.Random(0)
    batches = [{name: [] for name in (*BATCH_CUTOFFS, FEED_MESSAGES)} for _ in range(3)]
    for name in batches[0]:
        for row in tables[name]:
            randomize = job_class in ORDER_INDEPENDENT_JOBS or name not in BATCH_CUTOFFS
            index = (
                rng.randrange(3)
                if randomize
                else bisect.bisect(BATCH_CUTOFFS[name], row[-1])
            )
            batches[index][name].append(row)
    batches[0][TRACKED_ASSETS] = tables[TRACKED_ASSETS]
    return batches


def run_until_failure(job, data_dir, method_name):
    """Run the job, injecting a failure right after ``method_name`` in its first micro-batch."""
    original_method = getattr(job, method_name)

    def call_then_crash(*args):
        original_method(*args)
        raise Crash

    setattr(job, method_name, call_then_crash)
    with pytest.raises(StreamingQueryException, match="Crash"):
        job.start(job.open(data_dir)).awaitTermination()


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        job_class = JOBS[name]
        data_dir = str(root / name / "data")
        warehouse = Warehouse(spark, str(root / name / "warehouse"))

        def create_job():
            if job_class is GatedRefresh:
                return job_class(
                    warehouse, tracked=read_table(spark, data_dir, TRACKED_ASSETS)
                )
            return job_class(warehouse)

        first_batch, second_batch, third_batch = split_into_batches(job_class)
        write_tables(data_dir, **first_batch)
        run_until_failure(create_job(), data_dir, "_apply_once")
        first_release = warehouse.current()
        write_tables(data_dir, **second_batch)
        run_until_failure(create_job(), data_dir, "apply")
        write_tables(data_dir, **third_batch)
        result = CATALOG[name](spark, data_dir, warehouse.root).toArrow()
        return SimpleNamespace(result=result, early=first_release, warehouse=warehouse)

    with in_background(run_with_restarts, selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", [name for name in JOBS if issubclass(JOBS[name], EventTimeJob)]
)
def test_emits_rows_incrementally_with_bounded_state(case, streamed):
    run = streamed[case].result()
    name = JOBS[case].name
    assert 0 < run.early.read(name).count() < run.result.num_rows
    assert run.warehouse.read(f"{name}_held").isEmpty()
    history_counts = run.warehouse.read(f"{name}_history").groupBy(FEED, ASSET).count()
    assert history_counts.agg(F.max("count")).first()[0] <= DEFAULTS.lookback


@pytest.mark.parametrize("case", ["stream_anomalies"])
def test_every_rejected_tick_is_recorded_with_reason(case, streamed):
    run = streamed[case].result()
    reasons = to_dict_by_key(
        run.warehouse.read("live_anomalies_set_aside"), SEQ, "reason"
    )
    assert set(reasons.values()) == {"invalid", "off_clock"}
    assert len(reasons) + run.result.num_rows == len(
        generate_edge_case_tables()[RAW_PRICES]
    )


@pytest.mark.parametrize("case", ["stream_gated_refresh"])
def test_marts_contain_exactly_the_published_batches(case, streamed, tmp_path):
    run = streamed[case].result()
    tables = generate_edge_case_tables()
    decisions = to_dict_by_key(run.result, "batch_start", "decision")
    published = {
        name: [
            row
            for row in tables[name]
            if decisions[floor_time(row[-1], 5 * MINUTE)] == PUBLISH
        ]
        for name in BATCH_CUTOFFS
    }
    data_dir = write_tables(
        tmp_path, **published, tracked_assets=tables[TRACKED_ASSETS]
    )
    mart_queries = (asset_dimension_mart, panic_index_mart, market_anomalies_mart)
    for name, query in zip(MARTS, mart_queries):
        assert_same_table(
            run.warehouse.read(name), run_sql(data_dir, render_query_sql(query))
        )
    quarantined_count = sum(
        len(tables[name]) - len(rows) for name, rows in published.items()
    )
    assert run.warehouse.read(QUARANTINED_BATCHES).count() == quarantined_count > 0


def test_feed_gap_is_recorded_while_open_and_closed_on_resume(
    spark, tmp_path, warehouse
):
    def detect_gaps(*ticks):
        data_dir = write_tables(tmp_path, raw_market_prices=ticks)
        return [
            tuple(row)
            for row in stream_feed_silences(spark, data_dir, warehouse.root).collect()
        ]

    assert detect_gaps(tick(1, 0, 1.0), tick(2, 300, 1.0, "BBB")) == []
    assert detect_gaps(tick(3, 301, 1.0, "BBB")) == [("AAA", at(0), None)]
    assert detect_gaps(tick(4, 400, 1.0)) == [("AAA", at(0), at(400))]
    assert detect_gaps(tick(5, -900, 1.0)) == [("AAA", at(0), at(400))]
    reasons = to_dict_by_key(warehouse.read("feed_silences_set_aside"), SEQ, "reason")
    assert reasons == {5: "out_of_landing_order"}


def test_tick_out_of_landing_order_is_recorded_as_rejected(tmp_path, warehouse):
    job = LiveAnomalies(warehouse)
    data_dir = write_tables(
        tmp_path, raw_market_prices=[tick(1, 0, 1.0), tick(2, 3600, 1.0)]
    )
    job.start(job.open(data_dir)).awaitTermination()
    release = job.run_to_end(
        write_tables(tmp_path, raw_market_prices=[tick(3, 1, 9.0)])
    )
    assert to_dict_by_key(release.read(job.name), SEQ, VOLATILITY) == {1: 0.0, 2: 0.0}
    assert to_dict_by_key(release.read(job.set_aside_table), SEQ, "reason") == {
        3: "out_of_landing_order"
    }


def test_late_row_is_rejected_once_both_feeds_pass_its_interval(
    spark, tmp_path, warehouse
):
    tables = {"raw_sentiment": [post(1, 900, 0.0)], "tracked_assets": TRACKED}
    data_dir = write_tables(
        tmp_path, raw_market_prices=[tick(1, 0, 1.0), tick(2, 900, 1.0)], **tables
    )
    reports = stream_gated_refresh(spark, data_dir, warehouse.root)
    write_tables(tmp_path, raw_market_prices=[tick(3, 1, 2.0)])
    assert_same_table(stream_gated_refresh(spark, data_dir, warehouse.root), reports)
    assert to_dict_by_key(warehouse.read(PANIC_MART), SEQ, PRICE) == {1: 1.0, 2: 1.0}
    assert to_dict_by_key(warehouse.read("gated_refresh_set_aside"), SEQ, PRICE) == {
        3: 2.0
    }


def test_downstream_stream_reads_ingested_tables(spark, tmp_path, warehouse):
    for offset, price in enumerate([10.0, 5.0]):
        payload = {"ticker": "AAA", "timestamp": at(0).isoformat(), "price": price}
        data_dir = write_tables(tmp_path, feed_messages=[message(offset, payload)])
        main(["stream", "ingestion", "--data", data_dir, "--warehouse", warehouse.root])
        scorecard = stream_asset_scorecard(
            spark, warehouse.root, str(tmp_path / "live")
        )
    assert to_dict_by_key(scorecard, PRICE, PANIC) == {5.0: 0.3}


def test_job_fails_on_checkpoint_mismatch(tmp_path, warehouse):
    data_dir = write_tables(tmp_path, feed_messages=[message(0, {"ticker": "AAA"})])
    Ingestion(warehouse).run_to_end(data_dir)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        Ingestion(warehouse, str(tmp_path / "fresh")).run_to_end(data_dir)
    assert warehouse.read(RAW_PRICES).count() == 1


def test_running_job_picks_up_new_files(tmp_path, warehouse):
    job = Deduplication(warehouse)
    data_dir = write_tables(tmp_path, feed_messages=[message(0, b"a")])
    query = job.start(job.open(data_dir), every=SECOND / 10)
    try:
        query.processAllAvailable()
        write_tables(tmp_path, feed_messages=[message(0, b"a"), message(1, b"a")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_dict_by_key(warehouse.read(FEED_MESSAGES), "msg_offset", "msg_value") == {
        0: b"a",
        1: b"a",
    }
