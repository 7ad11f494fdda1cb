WITH $placed_feeds, $measured_ticks
SELECT row_number() OVER (ORDER BY fact_timestamp, seq) AS position, seq, fact_timestamp,
    asset_ticker, asset_price AS spot_price, traded_volume AS trading_volume,
    local_volatility_score AS rolling_volatility
FROM measured_ticks
WHERE asset_ticker = (
    SELECT asset_ticker FROM ticks GROUP BY asset_ticker
    ORDER BY count(*) DESC, asset_ticker LIMIT 1
)
