WITH $rule_checks
SELECT * EXCLUDE (feed) FROM rule_results WHERE feed = 'market_prices'
