WITH $volatility_page
SELECT (row_number() OVER (ORDER BY fact_timestamp DESC, seq DESC))::INTEGER AS position, *
FROM page
