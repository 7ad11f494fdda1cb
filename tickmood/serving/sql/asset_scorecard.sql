WITH $placed_feeds, $signals,
latest AS (
    SELECT *, rtrim(abs(asset_price)::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0') AS digits
    FROM signals
    QUALIFY 1 = row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp DESC, seq DESC)
)
SELECT (row_number() OVER (ORDER BY asset_ticker))::INTEGER AS position, asset_ticker, seq,
    fact_timestamp, asset_price, market_panic_index, social_sentiment_score,
    format('${}{:,}.{}', if(signbit(asset_price), '-', ''), split_part(digits, '.', 1)::BIGINT,
        coalesce(nullif(split_part(digits, '.', 2), ''), '0')) AS price_label
FROM latest
