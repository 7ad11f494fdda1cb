WITH $rule_checks
SELECT feed, seq, fact_timestamp, asset_ticker, landed_at, list(rule ORDER BY rule) AS failed_rules
FROM rule_checks WHERE broken GROUP BY ALL
