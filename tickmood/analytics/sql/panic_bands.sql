WITH $valid_feeds, $signals
SELECT asset_ticker, fact_timestamp::DATE AS event_date, band, count(*) AS ticks,
    count(*) / sum(count(*)) OVER (PARTITION BY asset_ticker, event_date) AS share
FROM signals GROUP BY asset_ticker, event_date, band
