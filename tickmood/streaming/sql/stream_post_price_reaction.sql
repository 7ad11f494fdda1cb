WITH $on_time_feeds
SELECT post.seq, post.asset_ticker, post.fact_timestamp, score AS sentiment_score,
    count(tick.seq) AS ticks,
    first(asset_price ORDER BY tick.fact_timestamp, tick.seq) AS first_price,
    last(asset_price ORDER BY tick.fact_timestamp, tick.seq) AS last_price,
    (last_price - first_price) / first_price AS price_change
FROM posts AS post
LEFT JOIN ticks AS tick ON tick.asset_ticker = post.asset_ticker
    AND tick.fact_timestamp > post.fact_timestamp
    AND tick.fact_timestamp <= post.fact_timestamp + INTERVAL 60 SECOND
GROUP BY post.seq, post.asset_ticker, post.fact_timestamp, score
