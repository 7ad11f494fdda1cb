WITH $valid_feeds, $signals,
levels AS (
    SELECT minute_start, asset_ticker, round(max(market_panic_index), 9) AS level
    FROM signals GROUP BY ALL
)
SELECT minute_start, count(*) AS assets, count(*) FILTER (level >= 0.3) AS uneasy_assets,
    count(*) FILTER (level > 0.7) AS panic_assets, avg(level) AS mean_level,
    coalesce((list(asset_ticker ORDER BY level DESC, asset_ticker) FILTER (level > 0))[:3], [])
        AS top_assets
FROM levels GROUP BY minute_start
