$placed_feeds,
$measured_ticks,
page AS (
    SELECT seq, fact_timestamp, asset_ticker, asset_price AS spot_price,
        traded_volume AS trading_volume, local_volatility_score AS rolling_volatility,
        is_structural_anomaly
    FROM measured_ticks ORDER BY fact_timestamp DESC, seq DESC LIMIT 200
)
