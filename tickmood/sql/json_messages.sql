-- Each message with its value as text, if that is one strict JSON object. DuckDB's parser also
-- takes NaN, Infinity and trailing commas, so these are looked for outside the strings.
json_messages AS (
    SELECT * EXCLUDE (body),
        CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) THEN body END AS payload
    FROM (SELECT *, try(decode(msg_value)) AS body FROM feed_messages)
)
