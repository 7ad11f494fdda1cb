WITH $all_feeds, $scored_posts
SELECT seq, fact_timestamp, asset_ticker, raw_text, score AS simulated_sentiment_score,
    analytics_source, rolling_score AS rolling_sentiment_score, is_last_in_minute
FROM scored_posts
