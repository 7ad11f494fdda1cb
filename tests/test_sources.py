"""Tests for decoding, encoding and publishing. Malformed messages and lines are synthetic."""

import csv
import io
import itertools
import json
import math
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, floor, lit, raise_error

from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_table, at, to_dict_by_key, message, records, tick
from tickmood.functions.clock import EPOCH, SECOND
from tickmood.functions.columns import finite_or_null
from tickmood.plans.replay import publish_feed_messages
from tickmood.quality.message_audits import count_outcomes, count_payload_fields
from tickmood.schemas import (
    FEED_FIELDS,
    FEED_MESSAGES,
    LANDED,
    LANDING_TABLES,
    PRICE_FEED,
    RAW_PRICES,
    RAW_SENTIMENT,
    SENTIMENT_CSV_LINES,
    SENTIMENT_FEED,
    SEQ,
    TABLE_SCHEMAS,
)
from tickmood.scratch import scratch_folder
from tickmood.sources.csv_history import parse_lines, read_file_lines
from tickmood.sources.kafka import from_records, subscription_options, to_records
from tickmood.sources.messages import (
    REPLAY_SOURCE,
    accepted_rows,
    decode_messages,
    encode_messages,
)
from tickmood.sources.tables import literal_table, read_table
from tickmood.sources.warehouse import ConcurrentReleaseError, Warehouse, Write
from tickmood.streaming.ingest import Ingestion


def decode(spark, *messages):
    df = literal_table(spark, messages, TABLE_SCHEMAS[FEED_MESSAGES])
    return records(decode_messages(df).orderBy("msg_offset"))


def make_int_df(spark, *values):
    return literal_table(spark, [(value,) for value in values], "n int")


def stored(release, name, partitions=None):
    return sorted(row["n"] for row in release.read(name, partitions).collect())


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "bad_json",
        b"": "bad_json",
        b"7": "bad_json",
        b'{"ticker": "A"}]': "bad_json",
        b'{"ticker": "A"} {}': "bad_json",
        b'{"ticker": "A"},{"end_of_input": "1"}]': "bad_json",
        b'{"ticker": "A",}': "bad_json",
        b'{"ticker": "A", "price": 01}': "bad_json",
        b'{"ticker": "A", "price": Infinity}': "bad_json",
        b'{"ticker": "A", "extra": "raw\ttab"}': "bad_json",
        b'\xef\xbb\xbf{"ticker": "A"}': "bad_json",
        b'{"ticker": "\xff"}': "bad_json",
        b'{"ticker": "", "timestamp": "?", "price": "?"}': "no_ticker",
        b'{"ticker": "A", "timestamp": "?", "price": "?"}': "bad_timestamp",
        b'{"ticker": "A", "timestamp": 1743300000}': "bad_timestamp",
        b'{"ticker": "A", "timestamp": "2025-03-30T25:00:00Z"}': "bad_timestamp",
        b'{"ticker": "A", "timestamp": "2025-03-30T1000Z"}': "bad_timestamp",
        b'{"ticker": "A", "timestamp": "20250230T1000"}': "bad_timestamp",
        b'{"ticker": "A", "price": "1d"}': "bad_number",
        rb'{"ticker": "A", "price": "\"Infinity\""}': "bad_number",
        b'{"ticker": "A", "volume": ""}': "bad_number",
        b'{"ticker": "A", "price": "?", "price": 2}': None,
        b'{"ticker": "A", "price": -1e999}': None,
        b' {"asset_tag": "", "sentiment_score": "?"}\n': None,
    }
    decoded = decode(
        spark, *[message(n, value) for n, value in enumerate(expected_reasons)]
    )
    assert {row["msg_value"]: row["reason"] for row in decoded} == expected_reasons


def test_normalizes_timestamps_to_utc_regardless_of_session_time_zone(strained):
    times = ["02:30:00.5", "02:30:00.500Z", "04:30:00.5+02:00", "01:00:00.500000-0130"]
    messages = [
        message(0, {"ticker": "A", "timestamp": f"2025-03-30T{time}"}) for time in times
    ]
    timestamps = {row["timestamp"] for row in decode(strained, *messages)}
    assert timestamps == {datetime(2025, 3, 30, 2, 30, 0, 500_000)}


def test_parses_iso8601_basic_format_omitted_seconds_and_decimal_comma(strained):
    base_time = datetime(2025, 3, 30, 10)
    expected = {
        "2025-03-30T10:00Z": base_time,
        "2025-03-30T10:00": base_time,
        "20250330T100007Z": base_time + 7 * SECOND,
        "20250330T1230+0230": base_time,
        "2025-03-30T10:00:07,25": base_time + 7.25 * SECOND,
        "20250330T090000,000001-01": base_time + SECOND / 10**6,
    }
    messages = [
        message(n, {"ticker": "A", "timestamp": time})
        for n, time in enumerate(expected)
    ]
    assert [row["timestamp"] for row in decode(strained, *messages)] == list(
        expected.values()
    )


def test_counts_messages_with_invalid_utf8_keys(spark):
    messages = [
        message(n, {"ticker": "A"}, key=key)
        for n, key in enumerate([b"A\xff", b"", None])
    ]
    outcomes = count_outcomes(
        literal_table(spark, messages, TABLE_SCHEMAS[FEED_MESSAGES])
    )
    assert to_dict_by_key(outcomes, "message_key", "messages") == {
        "A�": 1,
        "UNKNOWN": 2,
    }


def test_field_counts_use_last_duplicate_key_and_include_empty_objects(spark):
    payload = rb'{"a": 1, "a": "1", "A": "true", "": null, "q\"": {"x": 1, "x": 2}, "big": 1e999}'
    df = literal_table(
        spark, [message(1, payload), message(2, {})], TABLE_SCHEMAS[FEED_MESSAGES]
    )
    field_counts = count_payload_fields(df).toArrow()
    expected_types = {
        "a": "string",
        "A": "string",
        "": "null",
        'q"': "object",
        "big": "number",
    }
    assert to_dict_by_key(field_counts, "field_name", "json_type") == expected_types
    assert set(field_counts["share"].to_pylist()) == {0.5}


def test_published_messages_decode_to_landed_values(strained, awkward_dir):
    published = records(publish_feed_messages(strained, awkward_dir))
    landed = {
        (feed, row[0]): dict(zip(FEED_FIELDS[feed], row[1:]))
        for feed, table in LANDING_TABLES.items()
        for row in generate_edge_case_tables()[table]
    }
    assert sorted((row["topic"], row["seq"]) for row in published) == sorted(landed)
    for row in published:
        expected = landed[row["topic"], row["seq"]]
        if row["topic"] == PRICE_FEED:
            expected |= {"asset_tag": expected.pop("ticker"), "source": REPLAY_SOURCE}
        if expected["timestamp"]:
            expected["timestamp"] = (
                f"{expected['timestamp']:%Y-%m-%dT%H:%M:%S.%f}+00:00"
            )
        assert row["msg_key"] == expected["asset_tag"]
        assert json.loads(row["msg_value"]) == {
            name: value
            for name, value in expected.items()
            if isinstance(value, str) or (value is not None and math.isfinite(value))
        }


def test_posts_round_trip_through_publish_and_ingest(spark, awkward_dir, warehouse):
    publish_feed_messages(spark, awkward_dir, warehouse.root)
    reingested = (
        Ingestion(Warehouse.at(spark)).run_to_end(warehouse.root).read(RAW_SENTIMENT)
    )
    posts = read_table(spark, awkward_dir, RAW_SENTIMENT)
    assert_same_table(
        reingested.select(col("msg_offset").alias(SEQ), *FEED_FIELDS[SENTIMENT_FEED]),
        posts.withColumn("sentiment_score", finite_or_null("sentiment_score")).drop(
            LANDED
        ),
    )


def test_ticks_round_trip_through_kafka_records(strained):
    landed = literal_table(
        strained, [tick(1, 600.000001, 1e-5)], TABLE_SCHEMAS[RAW_PRICES]
    )
    kafka_records = to_records(encode_messages(landed, PRICE_FEED)).selectExpr(
        "*", "2 AS partition", "7L AS offset", "timestamp_seconds(1) AS timestamp"
    )
    decoded = accepted_rows(
        decode_messages(from_records(kafka_records)), PRICE_FEED, "broker_time"
    )
    assert tuple(decoded.first()) == (EPOCH + SECOND, at(600.000001), "AAA", 1e-5, 1.0)


def test_subscription_limits_offsets_for_explicit_and_default_batch_sizes(warehouse):
    assert subscription_options("broker:9092", 2**20)["maxOffsetsPerTrigger"] == "4096"
    assert "maxOffsetsPerTrigger" in subscription_options(
        "broker:9092", Ingestion(warehouse).batch_bytes
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_text_round_trips_through_csv(spark, quoting):
    chars = ['"', ",", "\\", " ", "é"]
    texts = [
        "".join(text)
        for n in range(1, 6)
        for text in itertools.product(chars, repeat=n)
    ]
    texts += ["#hash", "\ttab\t", "null", "\U0001f600," * 30_000]
    lines = []
    for text in texts:
        line = io.StringIO()
        csv.writer(line, quoting=quoting, lineterminator="").writerow(
            ["", text, text, 1, text]
        )
        lines.append(("posts.csv", len(lines) + 2, line.getvalue()))
    df = literal_table(spark, lines, TABLE_SCHEMAS[SENTIMENT_CSV_LINES])
    parsed = parse_lines(df, SENTIMENT_FEED).orderBy("line_no")
    rows = parsed.select("reason", *FEED_FIELDS[SENTIMENT_FEED]).collect()
    assert [tuple(row) for row in rows] == [
        (None, None, text, text, 1, text) for text in texts
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\r\n" for number in range(1, 401))
        )
    lines = records(read_file_lines(session, str(tmp_path)))
    assert len(lines) == 800
    assert all(line["line_no"] == int(line["line_text"]) for line in lines)


def test_write_modes_replace_append_and_replace_partitions(spark, warehouse):
    partition = floor(col("n") / 10)
    warehouse.publish({"t": Write(make_int_df(spark, 99))})
    first = warehouse.publish(
        {"t": Write(make_int_df(spark, 1, 11), "replace", partition)}
    )
    warehouse.publish({"t": Write(make_int_df(spark, 2, 12), "append", partition)})
    last = warehouse.publish(
        {"t": Write(make_int_df(spark, 13, 21), "replace_partitions", partition)}
    )
    assert stored(last, "t") == [1, 2, 13, 21]
    assert stored(last, "t", [0, 7]) == [1, 2]
    assert stored(first, "t") == [1, 11]
    assert warehouse.unused_folders(keep=1) == [
        f"{warehouse.root}/releases/0000000001/t"
    ]
    assert warehouse.unused_folders(keep=4) == []


def test_appends_keep_manifest_size_constant_and_reads_avoid_directory_listing(
    spark, warehouse
):
    for number in range(7):
        warehouse.publish({"t": Write(make_int_df(spark, number), "append")})
    sizes = {
        path.stat().st_size
        for path in Path(warehouse.root).glob("releases/*/_manifest.json")
    }
    assert len(sizes) == 1
    reopened = Warehouse(spark, warehouse.root)
    reopened.files.names = Mock(side_effect=AssertionError)
    assert stored(reopened.current(), "t") == list(range(7))


def test_model_is_retained_until_replaced(spark, warehouse):
    for name in ("kept", "retrained", "retrained"):
        with warehouse.drafting() as draft:
            draft.save_model(name, SQLTransformer(statement="SELECT * FROM __THIS__"))
    assert warehouse.unused_folders(keep=1) == [
        f"{warehouse.root}/releases/0000000002/retrained"
    ]


def test_failed_draft_leaves_current_release_unchanged(spark, warehouse):
    warehouse.publish(
        {"a": Write(make_int_df(spark, 1)), "b": Write(make_int_df(spark, 1))}
    )
    failing_df = make_int_df(spark, 2).select(
        raise_error(lit("disk full")).cast("int").alias("n")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.drafting() as draft:
        draft.progress["step"] = 2
        draft.write({"a": Write(make_int_df(spark, 2)), "b": Write(failing_df)})
    release = warehouse.current()
    assert (stored(release, "a"), stored(release, "b"), release.progress) == (
        [1],
        [1],
        {},
    )


def test_concurrent_drafts_publish_only_first_commit(spark, warehouse):
    with pytest.raises(ConcurrentReleaseError), warehouse.drafting() as stale_draft:
        stale_draft.write({"t": Write(make_int_df(spark, 2))})
        warehouse.publish({"t": Write(make_int_df(spark, 1))})
    assert stored(warehouse.current(), "t") == [1]


def mock_session(master, checkpoint_dir=None):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": checkpoint_dir})


def test_scratch_folder_uses_configured_checkpoint_dir():
    folder = scratch_folder(mock_session("yarn", "hdfs:///shared/"), "step")
    assert folder.startswith("hdfs:///shared/tickmood/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_session("yarn"), "step")
