WITH $all_feeds, $signals
SELECT seq, fact_timestamp, asset_ticker, asset_price, market_panic_index, social_sentiment_score
FROM signals
