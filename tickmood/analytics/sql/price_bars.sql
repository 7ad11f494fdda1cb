WITH $valid_feeds,
weighted AS (
    SELECT *, greatest(traded_volume, 0) AS weight, unnest(['minute', 'hour', 'day']) AS resolution
    FROM ticks
)
SELECT asset_ticker, resolution, date_trunc(resolution, fact_timestamp) AS bar_start,
    first(asset_price ORDER BY fact_timestamp, seq) AS open_price,
    max(asset_price) AS high_price, min(asset_price) AS low_price,
    last(asset_price ORDER BY fact_timestamp, seq) AS close_price,
    count(*) AS ticks, sum(weight) AS total_volume,
    sum(weight * asset_price) / nullif(sum(weight), 0) AS vwap
FROM weighted GROUP BY ALL
