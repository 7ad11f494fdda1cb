WITH $on_time_feeds
SELECT asset_ticker, date_trunc('minute', fact_timestamp) - to_minutes(back) AS window_start,
    count(*) AS posts, avg(score) AS mean_score,
    CASE WHEN round(mean_score, 9) > 0.2 THEN 'Bullish'
        WHEN round(mean_score, 9) < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS label
FROM (SELECT *, unnest(range(5)) AS back FROM posts) GROUP BY asset_ticker, window_start
