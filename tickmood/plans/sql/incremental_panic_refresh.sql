WITH $valid_rows,
cut AS (
    SELECT date_trunc('day', max(landed_at))
    FROM (SELECT landed_at FROM staged_ticks UNION ALL SELECT landed_at FROM staged_posts)
),
earlier AS (
    WITH ticks AS (SELECT * FROM valid_ticks WHERE landed_at < (FROM cut)),
    posts AS (SELECT * FROM valid_posts WHERE landed_at < (FROM cut)),
    $signals
    SELECT seq, market_panic_index AS old_panic, social_sentiment_score AS old_sentiment
    FROM signals
),
later AS (
    WITH ticks AS (SELECT * FROM valid_ticks), posts AS (SELECT * FROM valid_posts), $signals
    SELECT *, market_panic_index AS new_panic, social_sentiment_score AS new_sentiment FROM signals
)
SELECT seq, asset_ticker, fact_timestamp,
    CASE WHEN old_panic IS NULL THEN 'insert' ELSE 'update' END AS change,
    old_panic, new_panic, new_sentiment
FROM later LEFT JOIN earlier USING (seq)
WHERE old_panic IS NULL
    OR abs(new_panic - old_panic) > 1e-9 OR abs(new_sentiment - old_sentiment) > 1e-9
