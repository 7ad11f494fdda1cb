WITH RECURSIVE $on_time_feeds, $measured_ticks,
flagged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset_ticker ORDER BY fact_timestamp, seq) AS position
    FROM measured_ticks WHERE is_structural_anomaly
),
alerts AS (
    SELECT asset_ticker, position, fact_timestamp AS raised_at, 0::BIGINT AS suppressed_before
    FROM flagged WHERE position = 1
    UNION ALL
    SELECT asset_ticker, min(flagged.position), min(fact_timestamp),
        min(flagged.position - alerts.position - 1)
    FROM alerts JOIN flagged USING (asset_ticker)
    WHERE fact_timestamp >= raised_at + INTERVAL 15 MINUTE GROUP BY asset_ticker
)
SELECT seq, asset_ticker, fact_timestamp, asset_price, suppressed_before
FROM alerts JOIN flagged USING (asset_ticker, position)
