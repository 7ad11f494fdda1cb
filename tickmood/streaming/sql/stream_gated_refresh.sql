WITH $rule_checks
SELECT time_bucket(INTERVAL 5 MINUTE, landed_at) AS batch_start,
    count(DISTINCT seq) FILTER (feed = 'market_prices') AS market_rows,
    count(DISTINCT seq) FILTER (feed = 'social_sentiment') AS sentiment_rows,
    (6 - count(DISTINCT rule) FILTER (broken AND feed = 'market_prices'))::INTEGER AS market_passed,
    (5 - count(DISTINCT rule) FILTER (broken AND feed = 'social_sentiment'))::INTEGER
        AS sentiment_passed,
    CASE WHEN bool_or(broken) THEN 'quarantine' ELSE 'publish' END AS decision
FROM rule_checks GROUP BY batch_start
