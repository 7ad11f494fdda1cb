"""A small synthetic dataset covering edge cases and malformed input.

The data is skewed: one asset has over a third of the ticks, and one tick is heavily duplicated. Rows
arrive late and early, and timestamps span midnight and the Central European daylight saving gap.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

SESSION_STARTS = (
    datetime(2025, 3, 29, 23, 30),
    datetime(2025, 3, 30, 2, 10),
    datetime(2025, 3, 31, 9),
)
LAST_SESSION_END = datetime(2025, 3, 31, 9, 53)
SESSION_MINUTES = 50
TICKS_PER_MINUTE = {"HOT": 5, "TWIN": 1, "ÉCHO": 1, "LONE": 1, "PEG": 1, "O'DD": 1}
EDGE_CASE_TICKERS = (None, "", "hot", " HOT ", "NEW")
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
EDGE_CASE_TIMESTAMPS = (
    None,
    datetime(1970, 1, 21, 4),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
)
INGESTION_DELAYS = (0, 0.25, 1, 2, 3, 4, 5, 9, 30, 300, -300, 300.000001, -7200, 90_000)
LEXICON = {
    "good": 0.6,
    "great": 0.9,
    "bad": -0.6,
    "awful": -0.9,
    "blasé": -0.1,
    "not": -0.05,
}
EDGE_CASE_TEXTS = (
    None,
    "",
    "hi",
    "😀😀",
    'say "hot", not\nGOOD',
    "not not bad",
    "hotter_twin",
    "a\\",
)

EDGE_CASE_PAYLOADS = (
    None,
    b"",
    b"{}",
    b"null",
    b'[{"ticker": "HOT"}]',
    b'{"ticker": "HOT"} trailing',
    b'{"ticker": "HOT"},{"ticker": "HOT"}',
    b"{'ticker': 'HOT'}",
    b'{"ticker": "HOT", "price": 1',
    b'{"ticker": "HOT", "price": NaN}',
    b'{"ticker": "HOT", "price": "NaN"}',
    b'{"ticker": "HOT", "price": true, "sentiment_score": [1]}',
    b'{"ticker": "HOT", "desk": "caf\xe9"}',
    b'{"ticker": "", "asset_tag": "", "price": "1e2", "sentiment_score": "-.5"}',
    b'{"ticker": "", "price": 2}',
    b'{"asset_tag": "HOT", "timestamp": "2025-02-30T10:00:00"}',
    b'{"asset_tag": "HOT", "timestamp": "2025"}',
    b'{"asset_tag": "HOT", "timestamp": null, "relay": {"price": "n/a"}}',
)
EDGE_CASE_CSV_LINES = (
    "",
    "timestamp,ticker,price,volume",
    "too,few",
    "31/02/2025,HOT,1,1",
    ",,,",
    ",,,,",
    "," * 21_000,
)


def generate_edge_case_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    posts = _generate_posts(rng)
    return {
        "raw_market_prices": _to_landing_rows(ticks, rng),
        "raw_sentiment": _to_landing_rows(posts, rng),
        "feed_messages": _generate_messages(
            ticks[::3] + _generate_ticks(rng)[::5], posts[::2], rng
        ),
        "price_csv_lines": _generate_csv_lines(
            ticks[::4] + [(*row[:3], 9.5) for row in ticks[::7]]
        ),
        "sentiment_csv_lines": _generate_csv_lines(posts[::2]),
        "tracked_assets": [
            *[(ticker, f"{ticker} / Dollar", ticker) for ticker in TICKS_PER_MINUTE],
            ("QUIET", "Never traded", "HOT"),
        ],
        "sentiment_lexicon": list(LEXICON.items()),
    }


def _session_minutes():
    return [
        start + timedelta(minutes=n)
        for start in SESSION_STARTS
        for n in range(SESSION_MINUTES)
    ]


def _random_timestamp(minute, rng):
    return minute + timedelta(
        seconds=rng.choice([0, 30, 59.999999, rng.uniform(0, 59)])
    )


def _generate_ticks(rng):
    prices = dict.fromkeys(TICKS_PER_MINUTE, 1234.5)
    rows = []
    for minute in _session_minutes():
        market_factor = rng.choice([0.2, 5.0] + [rng.uniform(0.98, 1.02)] * 20)
        for ticker, count in TICKS_PER_MINUTE.items():
            price_factor = {"PEG": 1.0, "LONE": rng.uniform(0.96, 1.04)}.get(
                ticker, market_factor
            )
            prices[ticker] *= price_factor
            for _ in range(count if rng.random() < 0.93 else 0):
                noise = 1.0 if ticker == "PEG" else rng.uniform(0.998, 1.002)
                volume = rng.choice([0.0, 2.0, 2.5, 7.25, None])
                price = float(f"{prices[ticker] * noise:.6g}")
                rows.append((_random_timestamp(minute, rng), ticker, price, volume))
    rows += [rows[200]] * 150
    return rows + _corrupt_rows(
        rows[:150],
        (EDGE_CASE_TIMESTAMPS, EDGE_CASE_TICKERS, EDGE_CASE_NUMBERS, EDGE_CASE_NUMBERS),
        rng,
    )


def _generate_posts(rng):
    rows = []
    for minute in _session_minutes():
        for tag in rng.choices([*TICKS_PER_MINUTE, "HOT", "HOT", "TALK"], k=3):
            terms = rng.choices(
                [*LEXICON, "awful", "awful", "$Hot", "#twin", "Écho"], k=3
            )
            score = rng.choice(
                [-1.0] * 5 + [-0.2, 0.2, 1.0, round(rng.uniform(-1, 1), 2)]
            )
            source = rng.choice(["forum", "chat", None])
            rows.append(
                (_random_timestamp(minute, rng), tag, " ".join(terms), score, source)
            )
    rows += [rows[100]] * 40
    texts = (*EDGE_CASE_TEXTS, "so " * 9000 + "good")
    return rows + _corrupt_rows(
        rows[:45],
        (EDGE_CASE_TIMESTAMPS, EDGE_CASE_TICKERS, texts, EDGE_CASE_NUMBERS),
        rng,
    )


def _corrupt_rows(rows, edge_case_values, rng):
    """Return copies of sampled rows, each with one field replaced by an edge-case value."""
    return [
        (*row[:field_index], value, *row[field_index + 1 :])
        for field_index, values in enumerate(edge_case_values)
        for value in values
        for row in rng.sample(rows, 4)
    ]


def _to_landing_rows(rows, rng):
    sequence_numbers = rng.sample(range(1, 3 * len(rows)), len(rows))
    landing_rows = []
    for seq, row in zip(sequence_numbers, rows):
        sent_at = row[0] if row[0] and row[0].year > 2000 else SESSION_STARTS[0]
        landing_rows.append(
            (
                seq,
                *row,
                min(
                    LAST_SESSION_END,
                    sent_at + timedelta(seconds=rng.choice(INGESTION_DELAYS)),
                ),
            )
        )
    return landing_rows


def _to_json_value(value):
    """Convert a value to the producers' format: ISO timestamps, and null for NaN or infinity."""
    if isinstance(value, datetime):
        return value.isoformat()
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _generate_messages(ticks, posts, rng):
    topics = {
        "market_prices": (ticks, ("timestamp", "ticker", "price", "volume")),
        "social_sentiment": (
            posts,
            ("timestamp", "asset_tag", "text_payload", "sentiment_score"),
        ),
        "heartbeat": (ticks[:5], ("timestamp",)),
    }
    messages = []
    for topic, (rows, field_names) in topics.items():
        values = list(EDGE_CASE_PAYLOADS)
        for row in rows:
            payload = dict(zip(field_names, map(_to_json_value, row)))
            if payload["timestamp"]:
                payload["timestamp"] += rng.choice(
                    ["", "Z", "+00:00", "+00:00", "-03:30"]
                )
            values.append(json.dumps(payload).encode())
        offsets = [5_000_000_000, 17]
        for index, value in enumerate(values):
            partition = index % 2
            offsets[partition] += rng.choice([1] * 8 + [2, 40])
            key = rng.choice([b"HOT", "ÉCHO".encode(), b"", None])
            sent_at = SESSION_STARTS[0] + timedelta(seconds=20 * index)
            message = (topic, partition, offsets[partition], key, value, sent_at)
            messages += [message] * rng.choice([1, 1, 1, 2, 3])
    return messages + [messages[60]] * 120


def _generate_csv_lines(rows):
    lines = list(EDGE_CASE_CSV_LINES)
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(map(_to_json_value, row))
        lines.append(buffer.getvalue().replace("\n", " "))
    return [
        (f"desk{n % 3}.csv", n // 3 + 1, line) for n, line in enumerate(reversed(lines))
    ]
