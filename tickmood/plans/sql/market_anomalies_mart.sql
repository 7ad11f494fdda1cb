WITH $all_feeds, $measured_ticks
SELECT seq,
    md5(asset_ticker || rtrim(rtrim(strftime(fact_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'))
        AS anomaly_key,
    fact_timestamp, asset_ticker, asset_price, traded_volume, local_volatility_score,
    is_structural_anomaly
FROM measured_ticks
