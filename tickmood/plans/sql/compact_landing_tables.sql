SELECT 'market_prices' AS feed, first(seq ORDER BY landed_at, seq) AS seq,
    timestamp::DATE AS event_date, count(*) AS copies
FROM raw_market_prices GROUP BY timestamp, ticker, price, volume
UNION ALL
SELECT 'social_sentiment', first(seq ORDER BY landed_at, seq), timestamp::DATE, count(*)
FROM raw_sentiment GROUP BY timestamp, asset_tag, text_payload, sentiment_score, source
