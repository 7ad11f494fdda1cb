WITH $volatility_page
SELECT asset_ticker,
    (row_number() OVER (PARTITION BY asset_ticker ORDER BY rolling_volatility DESC, seq))::INTEGER
        AS position,
    seq, fact_timestamp, spot_price, rolling_volatility, trading_volume
FROM page WHERE is_structural_anomaly
