$measured_ticks,
$scored_posts,
-- Each measured tick with the sentiment of its minute, its panic index and its band.
signals AS (
    SELECT tick.*, coalesce(post.rolling_score, 0) AS social_sentiment_score,
        least(1, 0.6 * price_drop + 0.4 * greatest(0, -post.rolling_score)) AS market_panic_index,
        CASE WHEN round(market_panic_index, 9) > 0.7 THEN 'panic'
            WHEN round(market_panic_index, 9) < 0.3 THEN 'quiet' ELSE 'middle' END AS band
    FROM measured_ticks AS tick
    LEFT JOIN (SELECT * FROM scored_posts WHERE is_last_in_minute) AS post
        USING (asset_ticker, minute_start)
)
