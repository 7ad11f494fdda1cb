WITH $decoded_messages,
landed AS (
    SELECT *, event_time AS fact_timestamp, asset AS asset_ticker,
        row_number() OVER (ORDER BY topic, partition_no, msg_offset) AS seq
    FROM decoded_messages WHERE reason IS NULL AND event_time IS NOT NULL AND asset IS NOT NULL
),
ticks AS (
    SELECT seq, fact_timestamp, asset_ticker, price AS asset_price, volume AS traded_volume
    FROM landed WHERE isfinite(price) AND price > 0
),
posts AS (
    SELECT seq, fact_timestamp, asset_ticker, sentiment_score AS score
    FROM landed WHERE sentiment_score BETWEEN -1 AND 1
),
$signals
SELECT asset_ticker, fact_timestamp, asset_price,
    count(*) OVER (PARTITION BY asset_ticker) AS ticks, social_sentiment_score, market_panic_index
FROM signals
QUALIFY 1 = row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp DESC, seq DESC)
