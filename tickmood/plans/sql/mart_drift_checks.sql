WITH $valid_feeds, $signals,
measures AS (
    SELECT asset_ticker, fact_timestamp::DATE + age AS event_date, age,
        unnest(['sentiment', 'panic', 'volatility']) AS measure,
        round_even(1e9 * unnest([social_sentiment_score, market_panic_index, deviation / mean_price]), 0)
            AS value
    FROM signals, (VALUES (0), (1)) AS ages (age)
),
shares AS (
    SELECT asset_ticker, measure, event_date,
        count(*) FILTER (age = 0) OVER days AS ticks,
        count(*) FILTER (age = 1) OVER days AS previous_ticks,
        count(*) FILTER (age = 0) OVER so_far / ticks
            - count(*) FILTER (age = 1) OVER so_far / previous_ticks AS gap
    FROM measures
    WINDOW days AS (PARTITION BY asset_ticker, measure, event_date), so_far AS (days ORDER BY value)
)
SELECT asset_ticker, measure, event_date, ticks, previous_ticks, max(abs(gap)) AS distance,
    round(max(abs(gap)), 9) <= 0.25 AS passed
FROM shares WHERE ticks > 0 AND previous_ticks > 0 GROUP BY ALL
