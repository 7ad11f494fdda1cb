-- Each row of posts with its five-post mean score, and whether it is the last of its minute.
scored_posts AS (
    SELECT *, date_trunc('minute', fact_timestamp) AS minute_start,
        avg(score) OVER (
            PARTITION BY asset_ticker ORDER BY fact_timestamp NULLS LAST, seq ROWS 4 PRECEDING
        ) AS rolling_score,
        asset_ticker IS NOT NULL AND fact_timestamp IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY asset_ticker, minute_start ORDER BY fact_timestamp DESC, seq DESC
        ) AS is_last_in_minute
    FROM posts
)
