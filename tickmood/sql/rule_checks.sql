-- One row per landed row and rule of its feed's contract.
rule_checks AS (
    SELECT feed, seq, fact_timestamp, asset_ticker, landed_at, key AS rule,
        coalesce(value, false) AS broken
    FROM (
        SELECT 'market_prices' AS feed, seq, timestamp AS fact_timestamp, ticker AS asset_ticker,
            landed_at, unnest(map_entries(MAP {
                'timestamp_not_null': timestamp IS NULL,
                'ticker_not_null': ticker IS NULL,
                'price_not_null': price IS NULL OR isnan(price),
                'ticker_tracked': ticker IS NOT NULL AND display_name IS NULL,
                'price_positive': NOT isnan(price) AND price <= 0,
                'volume_not_negative': NOT isnan(volume) AND volume < 0
            }), recursive := true)
        FROM raw_market_prices LEFT JOIN tracked_assets USING (ticker)
        UNION ALL
        SELECT 'social_sentiment', seq, timestamp, asset_tag, landed_at, unnest(map_entries(MAP {
                'timestamp_not_null': timestamp IS NULL,
                'asset_not_null': asset_tag IS NULL,
                'score_not_null': sentiment_score IS NULL OR isnan(sentiment_score),
                'text_length': length(text_payload) < 3,
                'score_range': NOT isnan(sentiment_score) AND abs(sentiment_score) > 1
            }), recursive := true)
        FROM raw_sentiment
    )
),
rules AS (
    SELECT 'market_prices' AS feed, unnest(['timestamp_not_null', 'ticker_not_null',
        'price_not_null', 'ticker_tracked', 'price_positive', 'volume_not_negative']) AS rule
    UNION ALL
    SELECT 'social_sentiment', unnest(['timestamp_not_null', 'asset_not_null', 'score_not_null',
        'text_length', 'score_range'])
),
rule_results AS (
    SELECT feed, rule, count(seq) AS row_count, count(*) FILTER (broken) AS failing_rows,
        failing_rows = 0 AS passed, bool_and(passed) OVER (PARTITION BY feed) AS suite_passed
    FROM rules LEFT JOIN rule_checks USING (feed, rule)
    GROUP BY feed, rule
)
