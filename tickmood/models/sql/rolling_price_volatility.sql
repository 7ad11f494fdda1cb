WITH $all_feeds, $measured_ticks
SELECT seq, fact_timestamp, asset_ticker, asset_price, traded_volume,
    mean_price AS rolling_avg_price, deviation AS rolling_price_volatility, prior_price,
    price_drop AS price_drop_ratio
FROM measured_ticks
