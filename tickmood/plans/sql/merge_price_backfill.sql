WITH $csv_records,
landed AS (
    SELECT ticker, timestamp,
        last([if(isfinite(price), price, NULL), if(isfinite(volume), volume, NULL)] ORDER BY seq)
            AS tick
    FROM raw_market_prices GROUP BY ALL
),
history AS (
    SELECT ticker, timestamp,
        last([if(isfinite(price), price, NULL), if(isfinite(volume), volume, NULL)]
            ORDER BY file_name, line_no) AS line
    FROM csv_prices GROUP BY ALL
)
SELECT ticker, timestamp, coalesce(line, tick)[1] AS price, coalesce(line, tick)[2] AS volume,
    CASE WHEN tick IS NULL THEN 'inserted' WHEN line IS NULL THEN 'kept'
        WHEN tick IS NOT DISTINCT FROM line THEN 'confirmed' ELSE 'updated' END AS action
FROM landed FULL JOIN history USING (ticker, timestamp)
WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
