WITH $valid_feeds, $measured_ticks, $scored_posts,
last_of_instant AS (
    SELECT * FROM scored_posts
    QUALIFY seq = max(seq) OVER (PARTITION BY asset_ticker, fact_timestamp)
)
SELECT tick.seq, tick.asset_ticker, tick.fact_timestamp,
    CASE WHEN post.fact_timestamp >= tick.fact_timestamp - INTERVAL 5 MINUTE THEN post.seq
        END AS post_seq,
    CASE WHEN post_seq IS NULL THEN 0 ELSE rolling_score END AS social_sentiment_score,
    least(1, 0.6 * price_drop + 0.4 * greatest(0, -social_sentiment_score)) AS market_panic_index
FROM measured_ticks AS tick
ASOF LEFT JOIN last_of_instant AS post
    ON post.asset_ticker = tick.asset_ticker AND post.fact_timestamp <= tick.fact_timestamp
