WITH $valid_feeds, $measured_ticks, $scored_posts,
grid AS (
    SELECT *, unnest([20, 40, 60, 80]) AS price_weight_percent
    FROM (SELECT unnest([1, 5, 60]) AS bucket_minutes)
),
moods AS (
    SELECT asset_ticker, bucket_minutes,
        time_bucket(to_minutes(bucket_minutes), fact_timestamp) AS bucket,
        last(rolling_score ORDER BY fact_timestamp, seq) AS mood
    FROM (SELECT *, unnest([1, 5, 60]) AS bucket_minutes FROM scored_posts) GROUP BY ALL
),
bucketed AS (
    SELECT *, time_bucket(to_minutes(bucket_minutes), fact_timestamp) AS bucket
    FROM (SELECT *, unnest([1, 5, 60]) AS bucket_minutes FROM measured_ticks)
),
indexes AS (
    SELECT bucket_minutes, price_weight_percent, price_weight_percent / 100 AS weight,
        least(1, weight * price_drop + (1 - weight) * greatest(0, -mood)) AS panic
    FROM bucketed LEFT JOIN moods USING (asset_ticker, bucket_minutes, bucket)
    JOIN grid USING (bucket_minutes)
)
SELECT bucket_minutes, price_weight_percent, avg(panic) AS mean_panic,
    count(*) FILTER (round(panic, 9) > 0.7) AS panic_ticks,
    count(*) FILTER (round(panic, 9) BETWEEN 0.3 AND 0.7) AS middle_ticks,
    count(*) FILTER (round(panic, 9) < 0.3) AS quiet_ticks
FROM grid LEFT JOIN indexes USING (bucket_minutes, price_weight_percent) GROUP BY ALL
