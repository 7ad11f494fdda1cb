WITH $csv_records,
ticks AS (
    SELECT timestamp AS fact_timestamp, ticker AS asset_ticker, volume AS traded_volume,
        CASE WHEN isfinite(price) THEN price END AS asset_price,
        row_number() OVER (ORDER BY asset_price NULLS LAST, file_name, line_no) AS seq
    FROM csv_prices
),
posts AS (
    SELECT timestamp AS fact_timestamp, asset_tag AS asset_ticker,
        CASE WHEN isfinite(sentiment_score) THEN sentiment_score END AS score,
        row_number() OVER (ORDER BY score NULLS LAST, file_name, line_no) AS seq
    FROM csv_posts
),
$signals
SELECT fact_timestamp, asset_ticker, asset_price, market_panic_index, social_sentiment_score
FROM signals
