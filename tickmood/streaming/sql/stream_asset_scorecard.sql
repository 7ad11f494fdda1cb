WITH $valid_feeds, $signals
SELECT asset_ticker, seq, fact_timestamp, asset_price, market_panic_index, social_sentiment_score
FROM signals
QUALIFY 1 = row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp DESC, seq DESC)
