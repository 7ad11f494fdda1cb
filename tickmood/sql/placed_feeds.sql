$staged_feeds,
ticks AS (SELECT * FROM staged_ticks WHERE asset_ticker IS NOT NULL AND fact_timestamp IS NOT NULL),
posts AS (SELECT * FROM staged_posts WHERE asset_ticker IS NOT NULL AND fact_timestamp IS NOT NULL)
