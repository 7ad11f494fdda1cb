WITH $volatility_page
SELECT asset_ticker, seq, fact_timestamp, spot_price, rolling_volatility,
    format('${:,.4f}', spot_price) AS price_label
FROM page
QUALIFY 1 = row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp DESC, seq DESC)
