-- Both landing tables under their staged names, with non-finite numbers as null.
staged_ticks AS (
    SELECT seq, timestamp AS fact_timestamp, ticker AS asset_ticker, landed_at,
        CASE WHEN isfinite(price) THEN price END AS asset_price,
        CASE WHEN isfinite(volume) THEN volume END AS traded_volume
    FROM raw_market_prices
),
staged_posts AS (
    SELECT seq, timestamp AS fact_timestamp, asset_tag AS asset_ticker, landed_at,
        text_payload AS raw_text, source AS analytics_source,
        CASE WHEN isfinite(sentiment_score) THEN sentiment_score END AS score
    FROM raw_sentiment
)
