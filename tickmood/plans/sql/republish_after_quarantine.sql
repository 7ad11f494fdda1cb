WITH $valid_rows, $rule_checks,
ticks AS (
    SELECT * FROM valid_ticks
    WHERE seq NOT IN (SELECT seq FROM rule_checks WHERE feed = 'market_prices' AND broken)
),
posts AS (SELECT * FROM valid_posts WHERE raw_text IS NULL OR length(raw_text) >= 3),
$signals
SELECT seq, fact_timestamp, asset_ticker, asset_price, market_panic_index, social_sentiment_score
FROM signals
