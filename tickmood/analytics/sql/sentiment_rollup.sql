WITH $valid_feeds
SELECT
    CASE grouping(asset_ticker, event_date, analytics_source)
        WHEN 0 THEN 'asset_date_source' WHEN 1 THEN 'asset_date' WHEN 3 THEN 'asset'
        WHEN 6 THEN 'source' ELSE 'all' END AS grain,
    asset_ticker, event_date, analytics_source, count(*) AS posts,
    count(*) FILTER (score > 0.2) AS bullish_posts, count(*) FILTER (score < -0.2) AS bearish_posts,
    avg(score) AS mean_score,
    CASE WHEN round(mean_score, 9) > 0.2 THEN 'Bullish'
        WHEN round(mean_score, 9) < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS label
FROM (SELECT *, fact_timestamp::DATE AS event_date FROM posts)
GROUP BY GROUPING SETS (ROLLUP (asset_ticker, event_date, analytics_source), (analytics_source))
HAVING count(*) > 0
