WITH $valid_feeds,
falls AS (
    SELECT *, row_number() OVER series AS position, max(asset_price) OVER series AS peak_price,
        (peak_price - asset_price) / peak_price AS drawdown
    FROM ticks WINDOW series AS (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq)
),
troughs AS (
    SELECT * FROM falls
    QUALIFY 1 = row_number() OVER (PARTITION BY asset_ticker ORDER BY drawdown DESC, position)
)
SELECT asset_ticker, trough.drawdown AS max_drawdown,
    min(other.fact_timestamp) FILTER (other.asset_price = trough.peak_price) AS peak_at,
    trough.peak_price, trough.fact_timestamp AS trough_at, trough.asset_price AS trough_price,
    min(other.fact_timestamp) FILTER (
        trough.drawdown > 0 AND other.position > trough.position
        AND other.asset_price >= trough.peak_price
    ) AS recovered_at
FROM troughs AS trough JOIN falls AS other USING (asset_ticker) GROUP BY ALL
