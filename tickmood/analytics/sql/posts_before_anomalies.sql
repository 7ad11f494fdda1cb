WITH $valid_feeds, $measured_ticks
SELECT tick.seq, tick.asset_ticker, tick.fact_timestamp, count(score) AS posts,
    count(*) FILTER (score < -0.2) AS bearish_posts, avg(score) AS mean_score,
    first(post.seq ORDER BY score, post.seq) AS worst_post_seq
FROM measured_ticks AS tick
LEFT JOIN posts AS post ON post.asset_ticker = tick.asset_ticker
    AND post.fact_timestamp BETWEEN tick.fact_timestamp - INTERVAL 5 MINUTE AND tick.fact_timestamp
WHERE is_structural_anomaly GROUP BY ALL
