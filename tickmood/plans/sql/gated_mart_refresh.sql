WITH $rule_checks
SELECT feed, max(row_count) AS row_count, count(*)::INTEGER AS total_checks,
    (count(*) FILTER (passed))::INTEGER AS passed, bool_and(suite_passed) AS success,
    CASE WHEN bool_and(success) OVER () THEN 'publish' ELSE 'quarantine' END AS decision
FROM rule_results GROUP BY feed
