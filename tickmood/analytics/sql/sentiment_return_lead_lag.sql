WITH $valid_feeds, $minute_returns,
moods AS (
    SELECT asset_ticker, date_trunc('minute', fact_timestamp) AS minute_start,
        round(avg(score), 9) AS mood
    FROM posts GROUP BY ALL
)
SELECT lagged.asset_ticker, lag_minutes, count(*) AS pairs,
    CASE WHEN min(mood) < max(mood) AND min(log_return) < max(log_return)
        THEN corr(mood, log_return) END AS correlation
FROM (SELECT *, unnest(range(-5, 6))::INTEGER AS lag_minutes FROM moods) AS lagged
JOIN minute_returns AS later ON later.asset_ticker = lagged.asset_ticker
    AND later.minute_start = lagged.minute_start + to_minutes(lag_minutes)
GROUP BY ALL HAVING pairs >= 10
