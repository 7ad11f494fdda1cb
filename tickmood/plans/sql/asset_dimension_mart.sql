SELECT DISTINCT md5(ticker) AS asset_key, ticker AS asset_ticker,
    coalesce(display_name, 'Unknown Crypto Asset') AS asset_fullname,
    'Cryptocurrency' AS asset_class
FROM raw_market_prices LEFT JOIN tracked_assets USING (ticker)
