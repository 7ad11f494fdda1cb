csv_fields AS (
    SELECT feed, file_name, line_no, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields, [
        coalesce(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), true)
        FOR field IN fields
    ] AS is_number, try_cast(fields[1] AS TIMESTAMP) AS event_time,
        fields[1] IS NULL OR event_time IS NOT NULL
            AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') AS is_time
    FROM (
        SELECT 'prices' AS feed, file_name, line_no, line_text FROM price_csv_lines
        UNION ALL
        SELECT 'posts', file_name, line_no, line_text FROM sentiment_csv_lines
    )
    WHERE line_no <> 1
),
-- The readable records of the CSV history.
csv_prices AS (
    SELECT file_name, line_no, event_time AS timestamp, fields[2] AS ticker,
        try_cast(fields[3] AS DOUBLE) AS price, try_cast(fields[4] AS DOUBLE) AS volume
    FROM csv_fields
    WHERE feed = 'prices' AND len(fields) = 4 AND is_time AND is_number[3] AND is_number[4]
),
csv_posts AS (
    SELECT file_name, line_no, event_time AS timestamp, fields[2] AS asset_tag,
        fields[3] AS text_payload, try_cast(fields[4] AS DOUBLE) AS sentiment_score,
        fields[5] AS source
    FROM csv_fields WHERE feed = 'posts' AND len(fields) = 5 AND is_time AND is_number[4]
)
