WITH $placed_feeds, $signals,
pages AS (
    SELECT 'panic' AS page, seq, fact_timestamp, asset_ticker,
        row_number() OVER (ORDER BY fact_timestamp DESC, seq DESC) <= 200 AS is_recent,
        asset_price, market_panic_index
    FROM signals
    UNION ALL BY NAME
    SELECT 'sentiment' AS page, seq, fact_timestamp, asset_ticker,
        row_number() OVER (ORDER BY fact_timestamp DESC, seq DESC) <= 100 AS is_recent,
        raw_text, score AS sentiment_score
    FROM posts
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY fact_timestamp, seq) AS position,
    * EXCLUDE page
FROM pages
WHERE asset_ticker = (
    SELECT asset_ticker FROM ticks GROUP BY asset_ticker
    ORDER BY count(*) DESC, asset_ticker LIMIT 1
)
