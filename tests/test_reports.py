"""Boundary-condition tests for reports, using small inputs and hand-computed expected results."""

from datetime import date
from typing import NamedTuple

import pytest

from tests.support import (
    at,
    in_background,
    message,
    post,
    selected_cases,
    tick,
    write_tables,
)
from tickmood.catalog import CATALOG

ONE_DAY = 86_400
MIDNIGHT = -6600
ONE_MICROSECOND = 0.000001


class ReportCase(NamedTuple):
    """A report's input rows and its expected output for the selected columns."""

    columns: str
    expected: list
    ticks: list = []
    posts: list = []
    messages: list = []


def make_tick_series(prices, ticker="AAA", first_seq=0, volume=1.0):
    """Build ticks from a ``{second: price}`` mapping, assigning seq in insertion order."""
    return [
        tick(n, *quote, ticker, volume)
        for n, quote in enumerate(prices.items(), first_seq)
    ]


REPORT_CASES = {
    # The start (0.7) and end (0.3) thresholds are exclusive; the last episode is still open.
    "panic_episodes": ReportCase(
        "start_seq started_at ended_at ticks peak_panic",
        [(2, at(2), at(120), 3, 0.85), (6, at(180), None, 1, 0.86)],
        make_tick_series(
            {0: 100.0, 1: 50.0, 2: 12.5, 3: 12.5, 60: 12.5, 120: 12.5, 180: 1.25}
        ),
        [post(1, 0, -1.0), post(2, 60, -0.5), post(3, 180, -0.9)],
    ),
    # Tied peaks, troughs and drawdowns resolve to the earliest; matching the peak is a recovery.
    "max_drawdown": ReportCase(
        "asset_ticker max_drawdown peak_at peak_price trough_at trough_price recovered_at",
        [
            ("AAA", 0.5, at(1), 10.0, at(3), 5.0, at(5)),
            ("RISING", 0.0, at(0), 1.0, at(0), 1.0, None),
            ("SUNK", 0.25, at(0), 4.0, at(1), 3.0, None),
        ],
        make_tick_series(dict(enumerate([8.0, 10.0, 10.0, 5.0, 5.0, 10.0, 20.0, 10.0])))
        + make_tick_series({0: 1.0, 1: 2.0}, "RISING", 10)
        + make_tick_series({0: 4.0, 1: 3.0, 2: 3.5}, "SUNK", 20),
    ),
    # Offsets before the first one seen are not missing, and a clean topic produces no rows.
    "offset_audit": ReportCase(
        "first_offset last_offset kind messages",
        [(5, 6, "repeated", 3), (8, 9, "missing", 2)]
        + [(10, 10, "repeated", 1), (11, 11, "missing", 1)],
        messages=[message(n, b"") for n in (5, 5, 6, 6, 6, 7, 10, 10, 12)]
        + [message(8, b"", "other")],
    ),
    # Prices and scores are each forward-filled for 15 minutes; the series ends at the last tick.
    "filled_minute_series": ReportCase(
        "minute_start close_price price_age_minutes rolling_sentiment_score",
        [(at(60 * age), 2.0, age, 0.2) for age in range(15)]
        + [(at(900), 2.0, 15, None), (at(1020), 3.0, 0, None)],
        make_tick_series({0: 1.0, 59: 2.0, 1020: 3.0}),
        [post(1, -6000, 0.0), post(2, -1, 0.4)],
    ),
    # A post applies from its own timestamp through five minutes later, inclusive.
    "panic_index_as_of": ReportCase(
        "seq post_seq social_sentiment_score market_panic_index",
        [
            (0, None, 0.0, 0.0),
            (1, 7, -0.5, 0.5),
            (2, 7, -0.5, 0.2),
            (3, None, 0.0, 0.0),
        ],
        make_tick_series(
            {10 - ONE_MICROSECOND: 8.0, 10: 4.0, 310: 4.0, 310 + ONE_MICROSECOND: 4.0}
        ),
        [post(6, -ONE_DAY, 0.0), post(7, 10, -1.0)],
    ),
    # A gap of exactly five minutes continues an episode; a volume of exactly 2 is not anomalous.
    "anomaly_episodes": ReportCase(
        "started_at ended_at anomalies low_price high_price total_volume peak_volatility",
        [(at(1), at(301), 2, 100.0, 200.0, 6.0, 50.0)]
        + [(at(602), at(602), 1, 200.0, 200.0, 3.0, 50.0)],
        make_tick_series({0: 100.0, 1: 200.0, 301: 100.0, 602: 200.0}, volume=3.0)
        + [tick(9, 603, 1.0, volume=2.0)],
    ),
    # A delay of exactly five minutes is not late, and equal timestamps are not out of order.
    "lateness_profile": ReportCase(
        "row_count late_rows early_rows out_of_order_rows median_delay_us p99_delay_us",
        [(4, 1, 1, 2, 2_000_000, 301_000_000)],
        [tick(1, 0, 1.0, landed=300), tick(2, 0, 1.0, landed=301)]
        + [tick(3, 10, 1.0, landed=9), tick(4, 10, 1.0, landed=12)],
    ),
    # Timestamp ties for the open are broken by seq; negative or null volumes have zero weight.
    "price_bars": ReportCase(
        "resolution bar_start open_price high_price low_price close_price ticks total_volume vwap",
        [
            ("day", at(MIDNIGHT), 20.0, 20.0, 5.0, 7.0, 4, 4.0, 17.5),
            ("hour", at(-3000), 20.0, 20.0, 5.0, 7.0, 4, 4.0, 17.5),
            ("minute", at(0), 20.0, 20.0, 5.0, 5.0, 3, 4.0, 17.5),
            ("minute", at(60), 7.0, 7.0, 7.0, 7.0, 1, 0.0, None),
        ],
        [tick(2, 0, 10.0), tick(1, 0, 20.0, volume=3.0)]
        + [
            tick(3, 60 - ONE_MICROSECOND, 5.0, volume=-1.0),
            tick(4, 60, 7.0, volume=None),
        ],
    ),
    # Both window bounds are inclusive, -0.2 is not bearish, and worst-post ties take the lower seq.
    "posts_before_anomalies": ReportCase(
        "seq posts bearish_posts mean_score worst_post_seq",
        [(1, 3, 2, -0.4, 2)],
        make_tick_series({299: 100.0, 300: 200.0}, volume=3.0),
        [post(1, -ONE_MICROSECOND, -1.0), post(3, 0, -0.5), post(4, 100, -0.2)]
        + [post(2, 300, -0.5), post(5, 300 + ONE_MICROSECOND, -1.0)],
    ),
    # Ticks with equal timestamps share a window, whose five-minute lower bound is inclusive.
    "five_minute_panic_trend": ReportCase(
        "seq ticks mean_panic max_panic",
        [
            (0, 1, 0.0, 0.0),
            (1, 2, 0.15, 0.3),
            (2, 3, 0.2, 0.3),
            (3, 3, 0.2, 0.3),
            (4, 3, 0.1, 0.3),
        ],
        make_tick_series({0: 100.0, 1: 50.0, 301: 50.0})
        + make_tick_series({301: 25.0, 302: 25.0}, first_seq=3),
    ),
    # One tick in four differs, which just passes; a day following an empty day is skipped.
    "mart_drift_checks": ReportCase(
        "measure event_date ticks previous_ticks distance passed",
        [
            ("panic", date(2025, 3, 31), 4, 2, 0.25, True),
            ("sentiment", date(2025, 3, 31), 4, 2, 1.0, False),
            ("volatility", date(2025, 3, 31), 4, 2, 0.25, True),
        ],
        make_tick_series(dict.fromkeys([0, 1, ONE_DAY, ONE_DAY + 1, ONE_DAY + 2], 10.0))
        + make_tick_series({ONE_DAY + 3: 5.0, 3 * ONE_DAY: 5.0}, first_seq=5),
        [post(1, ONE_DAY, 0.5)],
    ),
    # A post sets the latest landing date; rows at the cutoff or with a null timestamp are recent.
    "archive_landing_history": ReportCase(
        "seq placement",
        [(0, "archived"), *((seq, "context") for seq in (1, 2, 3, 4))]
        + [(5, "recent"), (6, "recent"), (7, "context"), (8, "recent")],
        make_tick_series(
            dict.fromkeys(
                [
                    0,
                    1,
                    2,
                    3,
                    MIDNIGHT + ONE_DAY - ONE_MICROSECOND,
                    MIDNIGHT + ONE_DAY,
                    None,
                ]
            )
        )
        + [tick(7, 0, 1.0, None)],
        [post(8, 2 * ONE_DAY, 0.0)],
    ),
    # Ties for the most active asset are broken by ticker; NaN scores become null.
    "asset_panic_and_posts": ReportCase(
        "page position seq market_panic_index sentiment_score",
        [("panic", 1, 0, 0.2, None), ("panic", 2, 1, 0.5, None)]
        + [("sentiment", 1, 9, None, -0.5), ("sentiment", 2, 8, None, None)],
        make_tick_series({0: 4.0, 1: 2.0})
        + make_tick_series({0: 1.0, 1: 1.0}, "BBB", 2),
        [post(9, 30, -0.5), post(8, 31, float("nan"))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")

    def run_report(name):
        columns, _, ticks, posts, messages = REPORT_CASES[name]
        tables = {
            "raw_market_prices": ticks,
            "raw_sentiment": posts,
            "feed_messages": messages,
        }
        report = CATALOG[name](spark, write_tables(root / name, **tables))
        return report.select(columns.split()).collect()

    with in_background(run_report, selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", REPORT_CASES)
def test_report_returns_expected_rows(case, results):
    def round_floats(row):
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    assert (
        sorted(map(round_floats, results[case].result())) == REPORT_CASES[case].expected
    )
