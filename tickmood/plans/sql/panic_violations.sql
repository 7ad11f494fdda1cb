WITH $all_feeds, $signals
SELECT asset_ticker, fact_timestamp, market_panic_index, 'out_of_bounds' AS failure_reason,
    1::BIGINT AS copies
FROM signals WHERE market_panic_index NOT BETWEEN 0 AND 1
UNION ALL BY NAME
SELECT asset_ticker, fact_timestamp, 'duplicate_grain' AS failure_reason, count(*) AS copies
FROM signals GROUP BY ALL HAVING copies > 1
