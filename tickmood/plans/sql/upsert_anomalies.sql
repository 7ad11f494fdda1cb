WITH $valid_rows,
ticks AS (
    SELECT *, count(*) OVER (PARTITION BY asset_ticker, fact_timestamp) AS versions
    FROM valid_ticks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY asset_ticker, fact_timestamp ORDER BY landed_at DESC, seq DESC
    )
),
$measured_ticks
SELECT asset_ticker, fact_timestamp, seq, asset_price, traded_volume, versions,
    local_volatility_score, is_structural_anomaly
FROM measured_ticks
