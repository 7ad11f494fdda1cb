WITH $valid_feeds, $measured_ticks,
flagged AS (
    SELECT *, lag(fact_timestamp) OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq)
        < fact_timestamp - INTERVAL 5 MINUTE AS follows_gap
    FROM measured_ticks WHERE is_structural_anomaly
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap)
        OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq) AS episode
    FROM flagged
)
SELECT asset_ticker, min(fact_timestamp) AS started_at, max(fact_timestamp) AS ended_at,
    count(*) AS anomalies, min(asset_price) AS low_price, max(asset_price) AS high_price,
    sum(traded_volume) AS total_volume, max(deviation) AS peak_volatility
FROM numbered GROUP BY asset_ticker, episode
