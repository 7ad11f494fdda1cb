WITH $panic_page,
tails AS (
    SELECT * FROM page
    QUALIFY 10 >= row_number() OVER (
        PARTITION BY asset_ticker ORDER BY fact_timestamp DESC, seq DESC
    )
)
SELECT asset_ticker,
    (row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq))::INTEGER
        AS position,
    seq, fact_timestamp, asset_price, market_panic_index
FROM tails
