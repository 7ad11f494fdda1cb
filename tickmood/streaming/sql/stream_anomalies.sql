WITH $on_time_feeds, $measured_ticks
SELECT seq, fact_timestamp, asset_ticker, asset_price, traded_volume, local_volatility_score,
    is_structural_anomaly
FROM measured_ticks
