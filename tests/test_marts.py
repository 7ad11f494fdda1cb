"""Tests for the marts, using cases small enough to verify by hand."""

import hashlib
import math

import pytest

from tests.support import (
    assert_same_table,
    to_dict_by_key,
    post,
    records,
    staged_posts,
    staged_ticks,
    tick,
)
from tickmood.cli import main
from tickmood.functions.clock import HOUR
from tickmood.models.marts import market_anomalies, panic_index
from tickmood.models.rolling import price_layer
from tickmood.plans.build import build_marts
from tickmood.schemas import (
    ANOMALY,
    ANOMALY_MART,
    ASSET,
    ASSET_DIMENSION,
    DEVIATION,
    DROP,
    PANIC,
    PANIC_MART,
    SENTIMENT,
    SEQ,
    TIME,
    VOLATILITY,
)
from tickmood.serving.pages import overview
from tickmood.settings import Settings

# Five minutes of (price, volume, score): the seed data's sell-off and two stable synthetic assets.
SELL_OFF_SCENARIO = {
    "BTCUSDT": [
        (65000.0, 1.5, 0.85),
        (64850.0, 2.1, -0.72),
        (64500.0, 3.4, 0.0),
        (63100.0, 5.2, -0.88),
        (62800.0, 4.8, -0.91),
    ],
    "ETHUSDT": [(3400.0 + minute, 10.0, 0.2) for minute in range(5)],
    "SOLUSDT": [(145.0 - minute / 10, 25.0, 0.5) for minute in range(5)],
}


def get_sentiment_by_seq(spark, ticks, posts):
    mart_df = panic_index(staged_ticks(spark, *ticks), staged_posts(spark, *posts))
    return to_dict_by_key(mart_df, SEQ, SENTIMENT)


def test_csv_build_gives_sell_off_highest_panic_index(spark, tmp_path, warehouse):
    price_lines = ["timestamp,ticker,price,volume"]
    post_lines = ["timestamp,asset_tag,text_payload,sentiment_score,source"]
    for ticker, observations in SELL_OFF_SCENARIO.items():
        for minute, (price, volume, score) in enumerate(observations):
            price_lines.append(f"2026-06-26T10:0{minute}:00,{ticker},{price},{volume}")
            post_lines.append(
                f'2026-06-26T10:0{minute}:00,{ticker},"well, well",{score},forum'
            )
    (tmp_path / "raw_market_prices.csv").write_text("\n".join(price_lines))
    (tmp_path / "raw_sentiment.csv").write_text("\n".join(post_lines))

    release = build_marts(warehouse, str(tmp_path))

    panic_df = release.read(PANIC_MART)
    sell_off_rows = records(panic_df.where("asset_ticker = 'BTCUSDT'").orderBy(TIME))
    assert [row[PANIC] for row in sell_off_rows] == pytest.approx(
        [0, 0.001385, 0.003238, 0.088023, 0.135653], abs=5e-7
    )
    latest_panic = to_dict_by_key(overview(panic_df), ASSET, PANIC)
    assert max(latest_panic, key=latest_panic.get) == "BTCUSDT"

    anomalies = records(
        release.read(ANOMALY_MART).where("asset_ticker = 'BTCUSDT'").orderBy(TIME)
    )
    assert [row[VOLATILITY] for row in anomalies] == pytest.approx(
        [0, 75, 209.496751, 751.144959, 917.605580]
    )
    assert anomalies[0]["anomaly_key"] == "05a91de2fa07e2f8e5adacf98f908acc"
    asset_names = to_dict_by_key(
        release.read(ASSET_DIMENSION), "asset_key", "asset_fullname"
    )
    assert (
        asset_names["abfa6eeb99b722f0151713f9c425d38d"] == "Bitcoin / US Dollar Tether"
    )

    for view in (
        "stg_market_prices",
        "stg_sentiment",
        "int_volatility",
        "int_sentiment_scores",
    ):
        assert spark.table(view).count() == 15
    assert main(["check", "--data", str(tmp_path), "--warehouse", warehouse.root]) == 0
    assert_same_table(build_marts(warehouse, str(tmp_path)).read(PANIC_MART), panic_df)


def test_tick_matches_latest_post_in_same_minute_even_if_posted_later(spark):
    posts = [post(1, 20, -1.0), post(2, 55, 0.5)]
    assert get_sentiment_by_seq(spark, [tick(1, 5, 10.0)], posts) == {1: -0.25}


def test_sentiment_is_not_forward_filled_into_minutes_without_posts(spark):
    ticks = [tick(1, 59.999999, 10.0), tick(2, 60, 10.0)]
    assert get_sentiment_by_seq(spark, ticks, [post(1, 0, -1.0)]) == {1: -1.0, 2: 0.0}


def test_null_join_keys_do_not_match_posts(spark):
    ticks = [tick(1, 0, 10.0, ticker=None), tick(2, None, 10.0)]
    posts = [post(1, 0, -1.0, tag=None), post(2, None, -1.0), post(3, 0, -1.0)]
    assert get_sentiment_by_seq(spark, ticks, posts) == {1: 0.0, 2: 0.0}


def test_price_drop_is_zero_without_valid_previous_price(spark):
    prices = [0.0, 5.0, None, 4.0, math.nan, 8.0, 2.0]
    price_df = price_layer(
        staged_ticks(spark, *[tick(n, n, p) for n, p in enumerate(prices)])
    )
    assert to_dict_by_key(price_df, SEQ, DROP) == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
        6: 0.75,
    }


def test_window_frame_is_bounded_by_row_count_not_time(spark):
    ticks = [tick(n, n * 86_400, 1000.0 if n == 0 else 0.1) for n in range(6)]
    deviations = to_dict_by_key(
        price_layer(staged_ticks(spark, *ticks)), SEQ, DEVIATION
    )
    assert deviations[4] > 0
    assert deviations[5] == 0


@pytest.mark.parametrize(
    "volume, flagged", [(2.0, False), (2.1, True), (math.nan, False)]
)
def test_anomaly_requires_volume_strictly_above_threshold(spark, volume, flagged):
    ticks_df = staged_ticks(spark, tick(1, 0, 100.0), tick(2, 1, 90.0, volume=volume))
    assert to_dict_by_key(market_anomalies(ticks_df), SEQ, ANOMALY) == {
        1: False,
        2: flagged,
    }


def test_anomaly_key_omits_trailing_zeros_from_timestamp(strained):
    ticks_df = staged_ticks(strained, tick(1, 600.12, 1.0), tick(2, None, 1.0))
    expected = hashlib.md5(b"AAA2025-03-30 02:00:00.12").hexdigest()
    assert to_dict_by_key(market_anomalies(ticks_df), SEQ, "anomaly_key") == {
        1: expected,
        2: None,
    }


def test_settings_override_frame_bucket_and_weights(spark):
    settings = Settings(
        frame_rows=1, sentiment_bucket=HOUR, drop_weight=1, sentiment_weight=0.25
    )
    ticks_df = staged_ticks(spark, tick(1, 0, 10.0), tick(2, 1, 5.0))
    posts_df = staged_posts(spark, post(1, 200, 1.0), post(2, 300, -1.0))
    assert to_dict_by_key(panic_index(ticks_df, posts_df, settings), SEQ, PANIC) == {
        1: 0.25,
        2: 0.75,
    }


def test_panic_index_is_capped_at_one(spark):
    ticks_df = staged_ticks(spark, tick(1, 0, 1.0), tick(2, 1, -50.0))
    assert to_dict_by_key(panic_index(ticks_df, staged_posts(spark)), SEQ, PANIC) == {
        1: 0.0,
        2: 1.0,
    }
