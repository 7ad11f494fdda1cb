WITH traded AS (
    SELECT ticker, count(*) AS ticks, max(timestamp) AS last_tick_at
    FROM raw_market_prices GROUP BY ALL
),
discussed AS (
    SELECT asset_tag AS ticker, count(*) AS posts, max(timestamp) AS last_post_at
    FROM raw_sentiment GROUP BY ALL
),
assets AS (
    SELECT ticker AS asset_ticker, display_name IS NOT NULL AS is_tracked,
        coalesce(ticks, 0) AS ticks, coalesce(posts, 0) AS posts, last_tick_at, last_post_at,
        last_tick_at IS NULL OR last_tick_at
            < (SELECT max(landed_at) FROM raw_market_prices) - INTERVAL 5 MINUTE AS is_stale
    FROM traded FULL JOIN discussed USING (ticker) FULL JOIN tracked_assets USING (ticker)
    WHERE ticker IS NOT NULL
)
SELECT assets.*, ticker AS likely_ticker
FROM assets LEFT JOIN tracked_assets ON NOT is_tracked AND ticker = upper(trim(asset_ticker, ' '))
