WITH $valid_feeds, $minute_returns, $scored_posts,
grid AS (
    SELECT DISTINCT asset_ticker, unnest(generate_series(
        minute_start, least(minute_start + INTERVAL 15 MINUTE, last_minute), INTERVAL 1 MINUTE
    )) AS minute_start
    FROM (SELECT *, max(minute_start) OVER (PARTITION BY asset_ticker) AS last_minute FROM closes)
),
moods AS (SELECT * FROM scored_posts WHERE is_last_in_minute)
SELECT grid.asset_ticker, grid.minute_start, close_price,
    date_diff('minute', closes.minute_start, grid.minute_start)::INTEGER AS price_age_minutes,
    CASE WHEN date_diff('minute', moods.minute_start, grid.minute_start) <= 15 THEN rolling_score
        END AS rolling_sentiment_score
FROM grid
ASOF JOIN closes
    ON closes.asset_ticker = grid.asset_ticker AND closes.minute_start <= grid.minute_start
ASOF LEFT JOIN moods
    ON moods.asset_ticker = grid.asset_ticker AND moods.minute_start <= grid.minute_start
