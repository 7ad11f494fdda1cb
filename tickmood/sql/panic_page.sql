$placed_feeds,
$signals,
page AS (SELECT * FROM signals ORDER BY fact_timestamp DESC, seq DESC LIMIT 200)
