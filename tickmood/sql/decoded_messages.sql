$json_messages,
message_fields AS (
    SELECT *, topic = 'market_prices' AS is_tick, payload ->> 'timestamp' AS time_text,
        coalesce(CASE WHEN is_tick THEN nullif(payload ->> 'ticker', '') END,
            payload ->> 'asset_tag') AS asset,
        CASE WHEN is_tick THEN [payload ->> 'price', payload ->> 'volume', NULL]
            ELSE [NULL, NULL, payload ->> 'sentiment_score'] END AS number_texts,
        CASE WHEN NOT is_tick THEN payload ->> 'text_payload' END AS text_payload,
        CASE WHEN NOT is_tick THEN payload ->> 'source' END AS source
    FROM json_messages WHERE topic IN ('market_prices', 'social_sentiment')
),
-- The messages of both feeds with their typed fields, and the reason if they cannot be stored.
decoded_messages AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(time_text AS TIMESTAMP)
            WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
            ) THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))) END AS event_time,
        try_cast(number_texts[1] AS DOUBLE) AS price,
        try_cast(number_texts[2] AS DOUBLE) AS volume,
        try_cast(number_texts[3] AS DOUBLE) AS sentiment_score,
        CASE WHEN payload IS NULL THEN 'bad_json'
            WHEN is_tick AND asset IS NULL THEN 'no_ticker'
            WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_timestamp'
            WHEN NOT list_bool_and([
                regexp_full_match(one, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR one IN number_texts
            ]) THEN 'bad_number' END AS reason
    FROM message_fields
)
