SELECT ticker AS asset_ticker, landed_at AS silent_since,
    lead(landed_at) OVER (PARTITION BY ticker ORDER BY landed_at) AS resumed_at
FROM raw_market_prices WHERE ticker IS NOT NULL
QUALIFY coalesce(resumed_at, max(landed_at) OVER ()) > silent_since + INTERVAL 5 MINUTE
