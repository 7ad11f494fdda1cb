WITH $all_feeds, $signals,
model_rows AS (
    SELECT 'stg_market_prices' AS model, MAP {
        'fact_timestamp': timestamp::VARCHAR, 'asset_ticker': ticker,
        'asset_price': price::VARCHAR, 'traded_volume': volume::VARCHAR
    } AS cells FROM raw_market_prices
    UNION ALL
    SELECT 'stg_sentiment', MAP {
        'fact_timestamp': timestamp::VARCHAR, 'asset_ticker': asset_tag,
        'raw_text': text_payload, 'simulated_sentiment_score': sentiment_score::VARCHAR
    } FROM raw_sentiment
    UNION ALL
    SELECT 'dim_assets', MAP {'asset_key': md5(asset_ticker), 'asset_ticker': asset_ticker}
    FROM (SELECT DISTINCT asset_ticker FROM ticks)
    UNION ALL
    SELECT unnest(['fact_market_panic_index', 'fact_market_anomalies']), MAP {
        'asset_ticker': asset_ticker, 'fact_timestamp': fact_timestamp::VARCHAR,
        'market_panic_index': market_panic_index::VARCHAR,
        'anomaly_key': md5(asset_ticker || fact_timestamp),
        'is_structural_anomaly': is_structural_anomaly::VARCHAR
    } FROM signals
),
checks AS (
    SELECT model, unnest(column_names) AS column_name, rule FROM (VALUES
        ('stg_market_prices', 'not_null',
            ['fact_timestamp', 'asset_ticker', 'asset_price', 'traded_volume']),
        ('stg_market_prices', 'accepted_values', ['asset_ticker']),
        ('stg_sentiment', 'not_null',
            ['fact_timestamp', 'asset_ticker', 'raw_text', 'simulated_sentiment_score']),
        ('stg_sentiment', 'accepted_values', ['asset_ticker']),
        ('dim_assets', 'not_null', ['asset_key', 'asset_ticker']),
        ('dim_assets', 'unique', ['asset_key', 'asset_ticker']),
        ('dim_assets', 'accepted_values', ['asset_ticker']),
        ('fact_market_panic_index', 'not_null',
            ['asset_ticker', 'fact_timestamp', 'market_panic_index']),
        ('fact_market_panic_index', 'accepted_values', ['asset_ticker']),
        ('fact_market_anomalies', 'not_null',
            ['anomaly_key', 'asset_ticker', 'is_structural_anomaly']),
        ('fact_market_anomalies', 'unique', ['anomaly_key'])
    ) AS listed (model, rule, column_names)
),
value_counts AS (
    SELECT model, column_name, rule, cells[column_name] AS value, count(*) AS copies
    FROM checks JOIN model_rows USING (model) GROUP BY ALL
)
SELECT model, column_name, rule,
    coalesce(sum(CASE WHEN rule = 'not_null' AND value IS NULL THEN copies
        WHEN rule = 'unique' AND value IS NOT NULL AND copies > 1 THEN 1
        WHEN rule = 'accepted_values' AND value IS NOT NULL AND ticker IS NULL THEN 1
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM checks
LEFT JOIN value_counts USING (model, column_name, rule)
LEFT JOIN tracked_assets ON ticker = value
GROUP BY model, column_name, rule
