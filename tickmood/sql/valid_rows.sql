$staged_feeds,
valid_ticks AS (
    SELECT * FROM staged_ticks
    WHERE asset_ticker IS NOT NULL AND fact_timestamp IS NOT NULL AND asset_price > 0
),
valid_posts AS (
    SELECT * FROM staged_posts
    WHERE asset_ticker IS NOT NULL AND fact_timestamp IS NOT NULL AND score BETWEEN -1 AND 1
)
