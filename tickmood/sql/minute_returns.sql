-- The last price of each minute of ticks, and the return on the minute directly before.
closes AS (
    SELECT asset_ticker, date_trunc('minute', fact_timestamp) AS minute_start,
        last(asset_price ORDER BY fact_timestamp, seq) AS close_price
    FROM ticks GROUP BY ALL
),
minute_returns AS (
    SELECT this.*, prior.close_price AS prior_close,
        ln(this.close_price / prior.close_price) AS log_return
    FROM closes AS this
    JOIN closes AS prior ON prior.asset_ticker = this.asset_ticker
        AND prior.minute_start = this.minute_start - INTERVAL 1 MINUTE
)
