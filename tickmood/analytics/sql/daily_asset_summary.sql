WITH $valid_feeds, $signals
SELECT asset_ticker, fact_timestamp::DATE AS event_date,
    coalesce(display_name, 'Unknown Crypto Asset') AS asset_fullname, count(*) AS ticks,
    avg(market_panic_index) AS mean_panic, max(market_panic_index) AS max_panic,
    count(*) FILTER (is_structural_anomaly) AS anomalies
FROM signals LEFT JOIN tracked_assets ON ticker = asset_ticker GROUP BY ALL
