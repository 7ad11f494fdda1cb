WITH $json_messages,
used AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS total
    FROM (SELECT DISTINCT * FROM json_messages WHERE payload IS NOT NULL)
),
fields AS (
    SELECT topic, partition_no, msg_offset, broker_time, total, field.key AS field_name,
        arg_max(field.type, field.id) AS kind
    FROM used, json_each(payload) AS field GROUP BY ALL
)
SELECT topic, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, count(*) / max(total) AS share,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields GROUP BY ALL
