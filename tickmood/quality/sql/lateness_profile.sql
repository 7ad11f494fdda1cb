WITH $placed_feeds,
landings AS (
    SELECT *, epoch_us(landed_at) - epoch_us(fact_timestamp) AS delay,
        max(fact_timestamp) OVER (PARTITION BY feed, asset_ticker ORDER BY landed_at, seq)
            AS newest,
        count(*) OVER (PARTITION BY feed, asset_ticker ORDER BY delay) AS at_or_below,
        count(*) OVER (PARTITION BY feed, asset_ticker) AS total
    FROM (
        SELECT 'market_prices' AS feed, * FROM ticks
        UNION ALL BY NAME
        SELECT 'social_sentiment' AS feed, * FROM posts
    )
)
SELECT feed, asset_ticker, count(*) AS row_count,
    count(*) FILTER (delay > 300000000) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (fact_timestamp < newest) AS out_of_order_rows,
    min(delay) FILTER (100 * at_or_below >= 50 * total) AS median_delay_us,
    min(delay) FILTER (100 * at_or_below >= 99 * total) AS p99_delay_us,
    max(delay) AS max_delay_us
FROM landings GROUP BY ALL
