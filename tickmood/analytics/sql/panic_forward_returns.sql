WITH $valid_feeds, $signals,
closes AS (
    SELECT * FROM signals QUALIFY 1 = row_number() OVER (
        PARTITION BY asset_ticker, minute_start ORDER BY fact_timestamp DESC, seq DESC
    )
),
outcomes AS (
    SELECT this.band, horizon_minutes, ln(later.asset_price / this.asset_price) AS log_return
    FROM (SELECT *, unnest([1, 5, 15]) AS horizon_minutes FROM closes) AS this
    JOIN closes AS later ON later.asset_ticker = this.asset_ticker
        AND later.minute_start = this.minute_start + to_minutes(horizon_minutes)
)
SELECT band, horizon_minutes, count(*) AS observations, avg(log_return) AS mean_return,
    count(*) FILTER (log_return < 0) / count(*) AS share_down
FROM outcomes GROUP BY ALL
