WITH $panic_page
SELECT (row_number() OVER (ORDER BY fact_timestamp DESC, seq DESC))::INTEGER AS position,
    seq, fact_timestamp, asset_ticker, asset_price, market_panic_index
FROM page
