WITH $staged_feeds,
landed AS (
    SELECT *, coalesce(fact_timestamp < (max(landed_at) OVER ())::DATE - 1, false) AS is_old
    FROM (
        SELECT 'market_prices' AS feed, * FROM staged_ticks
        UNION ALL BY NAME
        SELECT 'social_sentiment' AS feed, * FROM staged_posts
    )
)
SELECT feed, seq, asset_ticker, fact_timestamp,
    CASE WHEN NOT is_old THEN 'recent'
        WHEN row_number() OVER (
            PARTITION BY feed, asset_ticker, is_old ORDER BY fact_timestamp DESC, seq DESC
        ) <= 4 THEN 'context'
        ELSE 'archived' END AS placement
FROM landed
