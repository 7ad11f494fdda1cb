SELECT (row_number() OVER (ORDER BY timestamp DESC NULLS LAST, seq DESC))::INTEGER AS position,
    seq, timestamp AS fact_timestamp, asset_tag AS asset_ticker, text_payload AS raw_text,
    sentiment_score AS simulated_sentiment_score, source AS analytics_source
FROM raw_sentiment QUALIFY position <= 100
