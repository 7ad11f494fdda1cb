WITH $valid_feeds, $minute_returns
SELECT a.asset_ticker AS asset_a, b.asset_ticker AS asset_b, count(*) AS common_minutes,
    covar_pop(a.log_return, b.log_return) AS covariance,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return) END AS correlation
FROM minute_returns AS a JOIN minute_returns AS b USING (minute_start)
WHERE a.asset_ticker < b.asset_ticker GROUP BY ALL HAVING common_minutes >= 30
