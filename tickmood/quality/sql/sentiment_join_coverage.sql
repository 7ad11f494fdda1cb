WITH $placed_feeds,
bucketed AS (
    SELECT asset_ticker, fact_timestamp, is_tick,
        unnest(['exact', 'second', 'minute', 'hour']) AS bucket
    FROM (
        SELECT *, true AS is_tick FROM ticks
        UNION ALL BY NAME
        SELECT *, false AS is_tick FROM posts
    )
),
counted AS (
    SELECT *, count(*) FILTER (is_tick) OVER same AS ticks_there,
        count(*) FILTER (NOT is_tick) OVER same AS posts_there
    FROM bucketed
    WINDOW same AS (PARTITION BY
        asset_ticker, bucket, date_trunc(replace(bucket, 'exact', 'microsecond'), fact_timestamp))
)
SELECT asset_ticker, bucket, count(*) FILTER (is_tick) AS ticks,
    count(*) FILTER (is_tick AND posts_there > 0) AS matched_ticks,
    count(*) FILTER (is_tick AND posts_there > 1) AS crowded_ticks,
    (sum(posts_there) FILTER (is_tick))::BIGINT AS matching_pairs,
    count(*) FILTER (ticks_there = 0) AS unused_posts
FROM counted GROUP BY ALL HAVING bool_or(is_tick)
