"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    expr,
    md5,
    row_number,
    struct,
    substring,
    var_pop,
    when,
)

from tests.brute_force import solve_page_rank
from tests.support import assert_same_table, at, to_dict_by_key, records
from tickmood.functions.clock import SECOND, from_epoch_micros
from tickmood.operators.decay import with_decayed_sum
from tickmood.operators.frames import with_frame_moments
from tickmood.operators.graphs import connected_components, page_rank
from tickmood.operators.hops import traverse_skip_pointers
from tickmood.operators.joins import with_trailing_totals
from tickmood.operators.moments import pair_moments
from tickmood.operators.quantiles import (
    histogram_bin,
    exact_quantiles,
    find_quantile_bins,
)
from tickmood.operators.series import Series, with_window_columns
from tickmood.operators.totals import count_of, max_of, min_of, sum_of
from tickmood.schemas import ASSET, SEQ, TIME
from tickmood.scratch import materialize
from tickmood.sources.tables import literal_table

SERIES_SCHEMA = (
    "seq bigint, asset_ticker string, fact_timestamp timestamp_ntz, value bigint"
)


def random_series(size, seed=0, seconds=range(40)):
    rng = random.Random(seed)
    return [
        (seq, rng.choice("AAAB"), at(rng.choice(seconds)), rng.randrange(-9, 10))
        for seq in range(size)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    asset_times=st.lists(
        st.tuples(
            st.sampled_from(["A", "A", "", None]), st.sampled_from([None, 0, 1, 1, 900])
        ),
        min_size=40,
        max_size=150,
    ),
    before=st.integers(0, 9),
    after=st.integers(0, 3),
)
def test_segmented_frames_match_native_window(strained, asset_times, before, after):
    rows = [
        (seq, asset, at(seconds), seq)
        for seq, (asset, seconds) in enumerate(asset_times)
    ]
    df = literal_table(strained, rows, SERIES_SCHEMA)

    def build_frame_columns(window):
        return {"frame": collect_list("value").over(window.rowsBetween(-before, after))}

    native_window = Window.partitionBy(ASSET).orderBy(asc_nulls_last(TIME), SEQ)
    actual_df = with_window_columns(df, build_frame_columns, before=before, after=after)
    assert_same_table(actual_df, df.withColumns(build_frame_columns(native_window)))


@pytest.mark.parametrize("inclusive", [True, False])
def test_segmented_running_totals_match_native_window(strained, inclusive):
    df = literal_table(
        strained, random_series(300, seconds=[None, *range(9)]), SERIES_SCHEMA
    )
    df = df.replace("B", None, ASSET)
    sparse_seq = when(col("value") == 9, col(SEQ))
    totals = {
        "sum": sum_of("value"),
        "max": max_of(sparse_seq),
        "min": min_of(sparse_seq),
        "n": count_of(),
    }
    totals |= {f"later_{name}": total.from_the_end() for name, total in totals.items()}
    series = Series.plan(df)
    actual_df = series.rejoin(
        series.running(series.split(df), totals, inclusive=inclusive)
    )

    native_window = Window.partitionBy(ASSET).orderBy(asc_nulls_last(TIME), SEQ)
    offset = 0 if inclusive else 1
    preceding = native_window.rowsBetween(Window.unboundedPreceding, -offset)
    following = native_window.rowsBetween(offset, Window.unboundedFollowing)
    expected_columns = {
        name: total.aggregate(total.value).over(
            following if total.reverse else preceding
        )
        for name, total in totals.items()
    }
    assert series.cuts is not None
    assert_same_table(actual_df, df.withColumns(expected_columns))


@pytest.mark.parametrize(
    "hot_time", ["id", "0", "NULL"], ids=["spread out", "one instant", "without time"]
)
def test_segments_stay_balanced_with_hot_key(strained, hot_time):
    is_hot = col("id") < 20_000
    df = strained.range(60_000).select(
        col("id").alias(SEQ),
        when(is_hot, "HOT").otherwise(substring(md5(F.hex("id")), 1, 2)).alias(ASSET),
        from_epoch_micros(when(is_hot, expr(hot_time)).otherwise(col("id"))).alias(
            TIME
        ),
    )
    series = Series.plan(df, before=4)
    numbered_df = series.split(df).withColumn(
        "number", row_number().over(series.window())
    )
    max_segment_size, count_with_overlap = numbered_df.agg(
        F.max("number"), count("*")
    ).first()
    assert max_segment_size < 2 * 60_000 / 32
    assert count_with_overlap < 1.05 * 60_000


def test_trailing_totals_match_range_join(strained):
    rows = random_series(250, seed=1)
    totals = {"n": count_of(), "sum": sum_of("value"), "max": max_of("value")}
    actual_df = with_trailing_totals(
        literal_table(strained, rows, SERIES_SCHEMA),
        totals,
        7 * SECOND,
        is_event=col("value") > 5,
        is_probe=col("value") < 8,
    )
    expected = {}
    for seq, asset, time, value in rows:
        matches = [
            v
            for _, a, t, v in rows
            if a == asset and v > 5 and time - 7 * SECOND <= t <= time
        ]
        if value < 8:
            expected[seq] = (
                (len(matches), sum(matches), max(matches))
                if matches
                else (None, None, None)
            )
    assert {
        row[SEQ]: (row["n"], row["sum"], row["max"]) for row in records(actual_df)
    } == expected


@pytest.mark.parametrize("decay", [0.94, 0.3, 1e-9])
def test_decayed_sums_match_recurrence(spark, decay):
    values = [random.Random(n).random() if n % 900 < 50 else 0.0 for n in range(9000)]
    rows = [("A", position, value) for position, value in enumerate(values, 1)]
    df = literal_table(
        spark, rows, "asset_ticker string, position bigint, value double"
    )
    sums = to_dict_by_key(
        with_decayed_sum(df, "sum", col("value"), decay), "position", "sum"
    )
    expected = itertools.accumulate(values, lambda acc, value: decay * acc + value)
    assert sums == pytest.approx(dict(enumerate(expected, 1)), rel=1e-9, abs=1e-300)


def test_pooled_frame_moments_match_direct_aggregation(spark):
    df = literal_table(spark, random_series(200), SERIES_SCHEMA).withColumn(
        "x", 1e9 + col("value")
    )
    window = Series().window()
    frame = window.rowsBetween(-23, 0)
    direct_aggs = [
        count("x").over(frame),
        avg("x").over(frame),
        var_pop("value").over(frame),
    ]
    pooled_df = with_frame_moments(df, "x", window, (2, 7, 8, 24))
    for actual, expected in pooled_df.select("last24", struct(*direct_aggs)).collect():
        assert tuple(actual) == pytest.approx(tuple(expected), rel=1e-6)


def test_exact_quantiles_match_sort_based_quantiles(strained):
    rng = random.Random(6)
    values_by_key = {
        "CLOSE": [10**15 + rng.randrange(90) for _ in range(200)],
        "WIDE": [rng.choice([-1, 0, 1]) * 3 ** rng.randrange(30) for _ in range(101)],
        "SINGLE": [-5],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    df = literal_table(strained, rows, "key string, value bigint")
    counts_df = df.groupBy("key", "value").count()
    bins = find_quantile_bins(
        counts_df.select("*", histogram_bin("value")), ["key"], (1, 50, 99, 100)
    )
    assert sorted(map(tuple, exact_quantiles(counts_df, bins, ["key"]).collect())) == [
        (key, percentile, sorted(values)[math.ceil(len(values) * percentile / 100) - 1])
        for key, values in sorted(values_by_key.items())
        for percentile in (1, 50, 99, 100)
    ]


def test_pointer_doubling_matches_sequential_traversal(strained):
    rng = random.Random(3)
    pointers = {
        asset: {
            position: position + rng.randint(1, 60)
            for position in rng.sample(range(400), size)
        }
        for asset, size in {"CROWDED": 150, "SPARSE": 15, "ENDING": 40}.items()
    }
    pointers["ENDING"] |= {
        position: None for position in pointers["ENDING"] if position > 200
    }
    expected = set()
    for asset, skip_to in pointers.items():
        position, hop = min(skip_to), 0
        while position is not None:
            expected.add((asset, hop, position))
            candidates = [
                other for other in skip_to if other >= (skip_to[position] or math.inf)
            ]
            position, hop = min(candidates, default=None), hop + 1
    rows = [
        (asset, *pointer)
        for asset, skip_to in pointers.items()
        for pointer in skip_to.items()
    ]
    df = literal_table(
        strained, rows, "asset_ticker string, place bigint, skip_to bigint"
    )
    assert sorted(
        map(tuple, traverse_skip_pointers(materialize(df)).collect())
    ) == sorted(expected)


def test_pair_moments_across_tiles_and_days_match_self_join(spark):
    rng = random.Random(4)
    series = {
        asset: {minute: rng.gauss() for minute in rng.sample(range(-50, 3000, 50), 25)}
        for asset in ("A", "B", "C", "D", "é", "\U0001f600", "ｚ")
    }
    rows = [
        (asset, *point) for asset, points in series.items() for point in points.items()
    ]
    df = literal_table(spark, rows, "asset_ticker string, minute bigint, x double")
    result = records(pair_moments(df, "x", tile_assets=3))
    pairs = sorted((row["asset_a"], row["asset_b"]) for row in result)
    assert pairs == list(itertools.combinations(sorted(series), 2))
    for row in result:
        left, right = series[row.pop("asset_a")], series[row.pop("asset_b")]
        a, b = np.array(
            [(left[minute], right[minute]) for minute in left if minute in right]
        ).T
        assert list(row.values()) == pytest.approx(
            [len(a), sum(a), sum(b), a @ a, b @ b, a @ b]
        )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:58], nodes[58:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    edges_df = literal_table(
        spark, [*edges, edges[0], (99, 99)], "source int, target int"
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert (
        to_dict_by_key(connected_components(edges_df), "node", "component") == expected
    )


def test_page_rank_converges_to_fixed_point(spark):
    edges = [(0, 1, 1), (1, 0, 1), (0, 2, 9), (1, 3, 9), (2, 3, 2)]
    scores_df = page_rank(
        spark.range(5).toDF("node"),
        literal_table(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    expected = solve_page_rank(
        range(5), {(src, dst): weight for src, dst, weight in edges}
    )
    assert to_dict_by_key(scores_df, "node", "score") == pytest.approx(
        expected, abs=1e-12
    )
