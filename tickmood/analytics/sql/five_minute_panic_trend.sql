WITH $valid_feeds, $signals
SELECT seq, asset_ticker, fact_timestamp, count(*) OVER span AS ticks,
    avg(market_panic_index) OVER span AS mean_panic, max(market_panic_index) OVER span AS max_panic
FROM signals
WINDOW span AS (PARTITION BY asset_ticker ORDER BY fact_timestamp RANGE INTERVAL 5 MINUTE PRECEDING)
