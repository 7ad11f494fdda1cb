"""Registry of jobs and reports runnable by name. Each takes a SparkSession and a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickmood.analytics import anomalies, backtests, chatter, comovement, panic, prices
from tickmood.learning import (
    bigrams,
    forecast,
    garch,
    outliers,
    regimes,
    text_regression,
    thresholds,
    transformer,
    weights,
)
from tickmood.models import rolling
from tickmood.plans import (
    archive,
    backfill,
    build,
    checks,
    compaction,
    incremental,
    load,
    refresh,
    replay,
    upsert,
)
from tickmood.quality import contracts, feed_audits, message_audits
from tickmood.serving import explore, latest
from tickmood.streaming import alerts, end_to_end, gate, ingest, marts, posts

CATALOG: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        archive.archive_landing_history,
        backfill.merge_price_backfill,
        build.build_marts_from_csv,
        build.panic_index_mart,
        build.market_anomalies_mart,
        build.asset_dimension_mart,
        checks.model_checks,
        checks.panic_violations,
        checks.panic_index_range,
        checks.mart_drift_checks,
        compaction.compact_landing_tables,
        incremental.incremental_panic_refresh,
        load.load_price_csv,
        load.load_sentiment_csv,
        refresh.gated_mart_refresh,
        refresh.quarantine_rows,
        refresh.republish_after_quarantine,
        replay.publish_feed_messages,
        replay.dead_letter_messages,
        replay.replay_missing_ticks,
        replay.decode_price_messages,
        replay.decode_sentiment_messages,
        upsert.upsert_anomalies,
        rolling.rolling_price_volatility,
        rolling.rolling_sentiment_scores,
        rolling.minute_sentiment,
        contracts.raw_price_contract,
        contracts.raw_sentiment_contract,
        contracts.staged_price_contract,
        contracts.staged_sentiment_contract,
        feed_audits.lateness_profile,
        feed_audits.asset_coverage,
        feed_audits.sentiment_join_coverage,
        message_audits.ingest_outcomes,
        message_audits.offset_audit,
        message_audits.payload_field_census,
        explore.asset_series,
        explore.asset_panic_and_posts,
        latest.asset_scorecard,
        latest.recent_panic,
        latest.panic_tail,
        latest.recent_posts,
        latest.recent_sentiment_label,
        latest.recent_volatility,
        latest.volatility_snapshot,
        latest.ranked_anomalies,
        anomalies.anomaly_episodes,
        anomalies.posts_before_anomalies,
        anomalies.anomaly_threshold_sweep,
        anomalies.approx_anomaly_input_quantiles,
        backtests.panic_index_as_of,
        backtests.panic_parameter_sweep,
        backtests.panic_forward_returns,
        chatter.sentiment_rollup,
        chatter.keyword_mentions,
        chatter.lexicon_sentiment_scores,
        chatter.approx_distinct_posts,
        chatter.approx_frequent_words,
        comovement.sentiment_return_lead_lag,
        comovement.asset_return_correlation,
        comovement.comoving_asset_clusters,
        comovement.anomaly_contagion_rank,
        panic.panic_bands,
        panic.five_minute_panic_trend,
        panic.daily_asset_summary,
        panic.panic_episodes,
        panic.market_panic_breadth,
        prices.price_bars,
        prices.filled_minute_series,
        prices.max_drawdown,
        prices.ewma_volatility,
        forecast.forecast_anomalies,
        garch.fit_volatility_models,
        transformer.score_posts_with_language_model,
        bigrams.score_posts_with_bigram_model,
        outliers.learned_tick_outliers,
        regimes.market_regime_clusters,
        text_regression.learn_post_sentiment,
        thresholds.calibrate_anomaly_thresholds,
        weights.fit_panic_weights,
        alerts.stream_anomaly_alerts,
        alerts.stream_feed_silences,
        end_to_end.messages_to_scorecard,
        gate.stream_gated_refresh,
        ingest.ingest_feeds_to_landing,
        ingest.stream_deduplicate_messages,
        marts.stream_anomalies,
        marts.stream_panic_index,
        marts.stream_asset_scorecard,
        posts.stream_sentiment_windows,
        posts.stream_post_price_reaction,
    )
}
