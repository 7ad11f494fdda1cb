"""Test queries with no SQL equivalent against brute force, exact counts or held-out labels."""

import itertools
import math
import random
import statistics
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc

from tests.awkward_data import generate_edge_case_tables
from tests.brute_force import iterative_sigma_clip, garch_loss, roc_auc, solve_page_rank
from tests.support import (
    assert_same_table,
    to_dict_by_key,
    in_background,
    post,
    records,
    run_sql,
    staged_posts,
    staged_ticks,
    tick,
    write_tables,
)
from tickmood.analytics.anomalies import approx_anomaly_input_quantiles
from tickmood.analytics.chatter import approx_distinct_posts, approx_frequent_words
from tickmood.analytics.comovement import anomaly_contagion_rank
from tickmood.analytics.prices import ewma_volatility
from tickmood.functions.clock import time_literal
from tickmood.learning.bigrams import score_posts_with_bigram_model
from tickmood.learning.forecast import (
    FORECAST_MODEL,
    FORECAST_QUALITY,
    forecast_anomalies,
    build_minute_examples,
)
from tickmood.learning.garch import fit_garch, fit_volatility_models
from tickmood.learning.outliers import (
    learned_tick_outliers,
    score_outliers,
    compute_robust_z_scores,
)
from tickmood.learning.regimes import (
    assign_regimes,
    build_hourly_features,
    market_regime_clusters,
)
from tickmood.learning.text_regression import learn_post_sentiment
from tickmood.learning.thresholds import calibrate_anomaly_thresholds
from tickmood.models.marts import tick_signals
from tickmood.models.minutes import minute_closes
from tickmood.models.staging import read_valid_feeds, read_valid_ticks
from tickmood.schemas import ASSET, RAW_SENTIMENT, SEQ, TIME
from tickmood.scratch import materialize
from tickmood.streaming.posts import LiveScoring


def fit_in_short_blocks(spark, data_dir):
    return fit_garch(minute_closes(read_valid_ticks(spark, data_dir)), block_minutes=30)


@pytest.fixture(scope="module")
def results(setups):
    def run_query(case):
        query, data = case
        return materialize(query(*setups[data]))

    queries = (
        calibrate_anomaly_thresholds,
        ewma_volatility,
        approx_anomaly_input_quantiles,
        approx_distinct_posts,
        approx_frequent_words,
        fit_volatility_models,
        fit_in_short_blocks,
        anomaly_contagion_rank,
        learned_tick_outliers,
    )
    with in_background(
        run_query, itertools.product(queries, ["sample", "awkward"])
    ) as futures:
        yield futures


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.param


@pytest.fixture
def data_dir(data, setups):
    return setups[data][1]


@pytest.fixture
def result_of(data, results):
    return lambda query: results[query, data].result()


def lists_by_asset(data_dir, statement):
    return to_dict_by_key(run_sql(data_dir, statement), ASSET, "items")


def root_mean_square(errors):
    return math.sqrt(statistics.fmean(error**2 for error in errors))


def test_ewma_volatility_matches_recurrence(data_dir, result_of):
    ticks_by_asset = lists_by_asset(
        data_dir,
        """WITH $valid_feeds
        SELECT asset_ticker, list([seq, asset_price] ORDER BY fact_timestamp, seq) AS items
        FROM ticks GROUP BY ALL""",
    )
    expected = {}
    for ticks in ticks_by_asset.values():
        expected[ticks[0][0]] = variance = None
        for (_, previous_price), (seq, price) in itertools.pairwise(ticks):
            squared_return = math.log(price / previous_price) ** 2
            variance = (
                squared_return
                if variance is None
                else 0.94 * variance + 0.06 * squared_return
            )
            expected[seq] = pytest.approx(math.sqrt(variance), rel=1e-12, abs=1e-15)
    assert (
        to_dict_by_key(result_of(ewma_volatility), SEQ, "ewma_volatility") == expected
    )


def test_calibrated_thresholds_match_iterative_sigma_clipping(data_dir, result_of):
    volatilities_by_asset = lists_by_asset(
        data_dir,
        """WITH $valid_feeds, $measured_ticks
        SELECT asset_ticker,
            list(round(deviation / mean_price, 9) ORDER BY fact_timestamp, seq)[5:] AS items
        FROM measured_ticks GROUP BY ALL HAVING count(*) >= 5""",
    )
    actual = {
        asset: stats
        for asset, *stats in result_of(calibrate_anomaly_thresholds).collect()
    }
    assert actual == {
        asset: pytest.approx(list(iterative_sigma_clip(volatilities)), rel=1e-9)
        for asset, volatilities in volatilities_by_asset.items()
    }


def test_contagion_scores_match_page_rank_of_anomaly_onsets(data_dir, result_of):
    anomaly_minutes = lists_by_asset(
        data_dir,
        """WITH $valid_feeds, $measured_ticks
        SELECT asset_ticker, list(DISTINCT epoch(minute_start) / 60) AS items
        FROM measured_ticks WHERE is_structural_anomaly GROUP BY ALL""",
    )
    onsets = {
        asset: [
            minute
            for minute in minutes
            if not any(1 <= minute - m <= 5 for m in minutes)
        ]
        for asset, minutes in anomaly_minutes.items()
    }
    edge_weights = {
        (follower, leader): sum(
            1 <= b - a <= 5 for a in onsets[leader] for b in onsets[follower]
        )
        for follower, leader in itertools.permutations(onsets, 2)
    }
    ranking = result_of(anomaly_contagion_rank).toArrow()
    assert to_dict_by_key(ranking, ASSET, "onsets") == {
        asset: len(minutes) for asset, minutes in onsets.items()
    }
    expected = solve_page_rank(list(onsets), edge_weights)
    assert to_dict_by_key(ranking, ASSET, "score") == pytest.approx(expected, abs=1e-12)


def test_approx_quantile_rank_error_is_within_half_a_percent(data_dir, result_of):
    exact = run_sql(
        data_dir,
        """WITH $valid_feeds, $measured_ticks
        SELECT asset_ticker, measure, list(value ORDER BY value) AS items
        FROM (
            SELECT asset_ticker, unnest(['relative_volatility', 'volume']) AS measure,
                unnest([deviation / mean_price, traded_volume]) AS value
            FROM measured_ticks
        )
        WHERE value >= 0 GROUP BY measure, ROLLUP (asset_ticker)""",
    )
    values_by_group = {
        (row[ASSET], row["measure"]): row["items"] for row in records(exact)
    }
    estimates = result_of(approx_anomaly_input_quantiles).collect()
    assert len(estimates) == 3 * len(values_by_group)
    for asset, measure, percentile, count, estimate in estimates:
        sorted_values = values_by_group[asset, measure]
        min_rank = max(1, math.floor(count * (percentile - 0.5) / 100))
        max_rank = math.ceil(count * (percentile + 0.5) / 100)
        assert count == len(sorted_values)
        assert (
            sorted_values[min_rank - 1] - 1e-12
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-12
        )


def test_approx_distinct_text_counts_are_within_five_percent(data_dir, result_of):
    exact = run_sql(
        data_dir,
        """WITH $placed_feeds
        SELECT asset_ticker, fact_timestamp::DATE AS day, count(*), count(DISTINCT raw_text)
        FROM posts WHERE raw_text IS NOT NULL GROUP BY ROLLUP (asset_ticker, day)""",
    )
    expected = {
        (asset, day): counts for asset, day, *counts in map(dict.values, records(exact))
    }
    estimates = result_of(approx_distinct_posts).collect()
    assert len(estimates) == len(expected)
    for asset, day, post_count, estimate in estimates:
        exact_post_count, distinct_count = expected[asset, day]
        assert estimate <= post_count == exact_post_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_approx_frequent_words_include_all_frequent_and_exclude_rare(
    data_dir, result_of
):
    exact = run_sql(
        data_dir,
        """WITH $post_words
        SELECT fact_timestamp::DATE AS day, CASE WHEN score > 0.2 THEN 'Bullish'
            WHEN score < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS mood, word, count(*),
            (sum(count(*)) OVER (PARTITION BY day, mood))::BIGINT
        FROM (SELECT fact_timestamp, valid_score AS score, unnest(words) AS word FROM post_words)
        WHERE day IS NOT NULL AND score IS NOT NULL GROUP BY day, mood, word""",
    )
    estimates = {row[:3]: row[3:] for row in result_of(approx_frequent_words).collect()}
    for day, sentiment, word, count, total in map(dict.values, records(exact)):
        estimate = estimates.pop((day, sentiment, word), None)
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total
            assert estimate == (pytest.approx(count, abs=0.001 * total), total)
    assert not estimates


def test_garch_fits_are_no_worse_than_coarse_grid_search(data_dir, result_of):
    closes = lists_by_asset(
        data_dir,
        """WITH $valid_feeds, $minute_returns
        SELECT asset_ticker, list(close_price ORDER BY minute_start) AS items FROM closes
        GROUP BY ALL HAVING count(*) > 50 AND min(close_price) < max(close_price)""",
    )
    param_grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    fits = result_of(fit_volatility_models).collect()
    assert sorted(fit[ASSET] for fit in fits) == sorted(closes)
    for asset, observations, alpha, beta, loss, forecast in fits:
        returns = [math.log(b / a) for a, b in itertools.pairwise(closes[asset])]
        assert observations == len(returns)
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (loss, forecast) == pytest.approx(
            garch_loss(returns, alpha, beta), rel=1e-9
        )
        assert (
            loss <= min(garch_loss(returns, *params)[0] for params in param_grid) + 1e-9
        )


def test_garch_fits_do_not_depend_on_block_size(result_of):
    assert_same_table(result_of(fit_in_short_blocks), result_of(fit_volatility_models))


def test_regime_clusters_are_compact_and_ordered_by_price_range(spark, sample_dir):
    regimes = market_regime_clusters(spark, sample_dir).toArrow()
    expected_features = run_sql(
        sample_dir,
        """WITH $valid_feeds
        SELECT asset_ticker, date_trunc('hour', fact_timestamp) AS hour_start,
            ln(max(asset_price) / min(asset_price)) AS price_range,
            ln(nullif(count(asset_price), 0)) AS activity, coalesce(avg(score), 0) AS mood
        FROM (FROM ticks UNION ALL BY NAME FROM posts) GROUP BY ALL HAVING activity >= 0""",
    )
    assert_same_table(regimes.drop(["regime"]), expected_features)

    hourly_pdf = regimes.to_pandas()
    points = hourly_pdf[["price_range", "activity", "mood"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[hourly_pdf["regime"] == regime].mean(axis=0) for regime in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == hourly_pdf["regime"]).mean() >= 0.98
    assert (
        squared_distances[hourly_pdf.index, hourly_pdf["regime"]].sum()
        <= 0.45 * (points**2).sum()
    )


def test_assigns_regimes_with_fewer_distinct_hours_than_clusters(spark):
    ticks_df = staged_ticks(
        spark, tick(1, 0, 1.0), tick(2, 0, 1.0, "BBB"), tick(3, 1, 2.0, "BBB")
    )
    regimes_df = assign_regimes(build_hourly_features(ticks_df, staged_posts(spark)))
    assert to_dict_by_key(regimes_df, ASSET, "regime") == {"AAA": 0, "BBB": 1}


@pytest.mark.parametrize(
    "learn, column",
    [
        (learn_post_sentiment, "predicted_score"),
        (score_posts_with_bigram_model, "model_score"),
    ],
)
def test_text_models_beat_mean_baseline_on_held_out_day(
    spark, sample_dir, learn, column
):
    labelled_sql = "FROM raw_sentiment WHERE abs(sentiment_score) <= 1 AND text_payload IS NOT NULL"
    posts_pdf = run_sql(sample_dir, labelled_sql).to_pandas()
    is_held_out = posts_pdf["landed_at"] >= posts_pdf["landed_at"].max().normalize()
    labels = posts_pdf[is_held_out].set_index("seq")["sentiment_score"]
    predictions = to_dict_by_key(learn(spark, sample_dir), SEQ, column)
    assert all(-1 <= score <= 1 for score in predictions.values())
    rmse = root_mean_square(predictions[seq] - label for seq, label in labels.items())
    assert rmse <= 0.7 * root_mean_square(
        labels - posts_pdf[~is_held_out]["sentiment_score"].mean()
    )


@pytest.mark.parametrize(
    "learn, column",
    [
        (learn_post_sentiment, "predicted_score"),
        (score_posts_with_bigram_model, "model_score"),
    ],
)
def test_text_models_learn_from_thousands_of_rare_words(spark, tmp_path, learn, column):
    def make_post(seq, word_id, day):
        return post(
            seq,
            86_400 * day,
            0.8 * (-1) ** word_id,
            text=f"filler{seq // 12} rare{word_id}",
        )

    training_posts = [make_post(seq, seq % 6000, 0) for seq in range(12_000)]
    held_out_posts = [
        make_post(12_000 + word_id, word_id, 1) for word_id in range(0, 6000, 7)
    ]
    input_dir = write_tables(tmp_path, raw_sentiment=training_posts + held_out_posts)
    predictions = to_dict_by_key(learn(spark, input_dir), SEQ, column)
    assert (
        root_mean_square(predictions[row[0]] - row[4] for row in held_out_posts)
        <= 0.7 * 0.8
    )


def test_predicted_score_depends_only_on_text(spark, tmp_path):
    training_posts = [
        post(n, 0, (-1.0) ** n, text=("up", "down")[n % 2]) for n in range(20)
    ]
    texts = {
        20: "up",
        21: "up",
        22: "",
        23: "unheard",
        24: "? " * 15_000 + "down",
        25: None,
    }
    held_out_posts = [
        post(seq, 86_400, (-1.0) ** seq, text=text) for seq, text in texts.items()
    ]
    input_dir = write_tables(tmp_path, raw_sentiment=training_posts + held_out_posts)
    scores = to_dict_by_key(
        learn_post_sentiment(spark, input_dir), SEQ, "predicted_score"
    )
    assert scores == pytest.approx({20: 1, 21: 1, 22: 0, 23: 0, 24: -1}, abs=0.05)
    assert scores[20] == scores[21]


def test_scores_are_zero_without_training_posts(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_sentiment=[post(1, 0, 0.9), post(2, 0, 7.0)])
    scored_rows = learn_post_sentiment(spark, input_dir).collect()
    assert sorted(map(tuple, scored_rows)) == [(1, 0.9, 0.0), (2, None, 0.0)]


def test_streaming_scores_match_batch_scores(spark, awkward_dir, warehouse):
    batch_df = score_posts_with_bigram_model(spark, awkward_dir, warehouse.root)
    stream_output_df = (
        LiveScoring(warehouse).run_to_end(awkward_dir).read(LiveScoring.name)
    )
    assert_same_table(stream_output_df, batch_df)
    assert stream_output_df.count() == len(generate_edge_case_tables()[RAW_SENTIMENT])


def test_forecasts_rank_pre_anomaly_minutes_highest(spark, sample_dir, warehouse):
    forecasts = forecast_anomalies(spark, sample_dir, warehouse.root).toArrow()
    expected_labels = run_sql(
        sample_dir,
        """WITH $valid_feeds, $measured_ticks
        SELECT asset_ticker, minute_start, coalesce(bool_or(bool_or(is_structural_anomaly)) OVER (
            PARTITION BY asset_ticker ORDER BY minute_start
            RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 5 MINUTE FOLLOWING
        ), false) AS anomaly_follows
        FROM measured_ticks WHERE minute_start >= (SELECT max(landed_at)::DATE FROM staged_ticks)
        GROUP BY asset_ticker, minute_start""",
    )
    assert_same_table(forecasts.drop(["probability"]), expected_labels)
    auc = roc_auc(forecasts["probability"], forecasts["anomaly_follows"])
    assert auc >= 0.8
    assert warehouse.read(FORECAST_QUALITY).first()["roc_auc"] == pytest.approx(
        auc, abs=0.005
    )
    assert PipelineModel.load(warehouse.current().model_folder(FORECAST_MODEL))


def test_forecast_probability_is_zero_without_historical_anomalies(spark, tmp_path):
    ticks = [tick(seq, 43_200 * seq, 1.0) for seq in range(3)]
    input_dir = write_tables(tmp_path, raw_market_prices=ticks, raw_sentiment=[])
    assert [
        row["probability"] for row in records(forecast_anomalies(spark, input_dir))
    ] == [0.0]


def test_forecast_features_have_no_lookahead_bias(spark, awkward_dir):
    ticks_df, posts_df = read_valid_feeds(spark, awkward_dir)
    cutoff = time_literal(datetime(2025, 3, 30, 2, 30))
    point_in_time_df = build_minute_examples(
        ticks_df.where(col(TIME) < cutoff), posts_df.where(col(TIME) < cutoff)
    )
    full_history_df = build_minute_examples(ticks_df, posts_df).where(
        col("minute_start") < cutoff
    )
    assert_same_table(
        point_in_time_df.drop("anomaly_follows"),
        full_history_df.drop("anomaly_follows"),
    )


def test_scores_every_valid_tick_and_flags_highest_as_outliers(data_dir, result_of):
    scored_pdf = result_of(learned_tick_outliers).toArrow().to_pandas()
    valid_ticks = run_sql(
        data_dir, "WITH $valid_feeds SELECT seq FROM ticks ORDER BY seq"
    )
    assert sorted(scored_pdf[SEQ]) == valid_ticks[SEQ].to_pylist()
    scores = scored_pdf["outlier_score"]
    is_outlier = scored_pdf["is_outlier"]
    assert (
        np.isfinite(scores).all()
        and scores[is_outlier].min() > scores[~is_outlier].max()
    )
    assert is_outlier.mean() == pytest.approx(0.01, abs=0.002)


def test_outliers_are_scored_against_per_asset_baseline(spark):
    rng = random.Random(1)
    rows = []
    for ticker, volatility in {"CALM": 0.001, "WILD": 0.05}.items():
        price = 100.0
        for second in range(300):
            price *= 0.97 if second == 150 else math.exp(rng.gauss(0, volatility))
            volume = 5000.0 if (ticker, second) == ("WILD", 200) else rng.uniform(1, 3)
            rows.append(tick(len(rows), second, price, ticker, volume))
    signals_df = tick_signals(staged_ticks(spark, *rows), staged_posts(spark))
    ranked = records(
        score_outliers(compute_robust_z_scores(signals_df)).orderBy(
            desc("outlier_score")
        )
    )
    stable_drop_seq = 150
    volatile_drop_seq = 450
    volume_spike_seq = 500
    assert {row[SEQ] for row in ranked[:2]} == {stable_drop_seq, volume_spike_seq}
    outlier_seqs = [row[SEQ] for row in ranked if row["is_outlier"]]
    assert len(outlier_seqs) == 6 and volatile_drop_seq not in outlier_seqs
