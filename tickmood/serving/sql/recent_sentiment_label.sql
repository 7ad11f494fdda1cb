WITH $all_feeds,
page AS (SELECT * FROM posts ORDER BY fact_timestamp DESC NULLS LAST, seq DESC LIMIT 100)
SELECT asset_ticker, count(*) AS posts, avg(score) AS mean_score,
    CASE WHEN round(mean_score, 9) > 0.2 THEN 'Bullish'
        WHEN round(mean_score, 9) < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS label,
    round(mean_score::DECIMAL(38, 9), 2)::DOUBLE AS shown_score
FROM page WHERE asset_ticker IS NOT NULL GROUP BY asset_ticker
