-- Each row of ticks with its prior price, drop, five-tick statistics and anomaly flag.
framed_ticks AS (
    SELECT *, date_trunc('minute', fact_timestamp) AS minute_start,
        lag(asset_price) OVER series AS prior_price,
        avg(asset_price) OVER frame AS mean_price,
        CASE WHEN min(asset_price) OVER frame = max(asset_price) OVER frame THEN 0
            ELSE stddev_pop(asset_price) OVER frame END AS deviation
    FROM ticks
    WINDOW series AS (PARTITION BY asset_ticker ORDER BY fact_timestamp NULLS LAST, seq),
        frame AS (series ROWS 4 PRECEDING)
),
measured_ticks AS (
    SELECT *, coalesce(deviation, 0) AS local_volatility_score,
        greatest(0, (prior_price - asset_price) / nullif(prior_price, 0)) AS price_drop,
        coalesce(deviation > 0.02 * mean_price AND traded_volume > 2, false)
            AS is_structural_anomaly
    FROM framed_ticks
)
