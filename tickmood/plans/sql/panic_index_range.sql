WITH $placed_feeds, $signals
SELECT count(*) AS ticks,
    min(market_panic_index) AS min_panic, max(market_panic_index) AS max_panic,
    min(social_sentiment_score) AS min_sentiment, max(social_sentiment_score) AS max_sentiment
FROM signals
