WITH $all_feeds, $scored_posts
SELECT asset_ticker, minute_start, rolling_score AS rolling_sentiment_score
FROM scored_posts WHERE is_last_in_minute
