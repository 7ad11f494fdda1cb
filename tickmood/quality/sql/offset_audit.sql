WITH offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) AS deliveries,
        lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS previous
    FROM feed_messages GROUP BY topic, partition_no, msg_offset
),
repeats AS (
    SELECT *,
        msg_offset - row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS run
    FROM offsets WHERE deliveries > 1
)
SELECT topic, partition_no, 'missing' AS kind, previous + 1 AS first_offset,
    msg_offset - 1 AS last_offset, msg_offset - previous - 1 AS messages
FROM offsets WHERE msg_offset > previous + 1
UNION ALL
SELECT topic, partition_no, 'repeated', min(msg_offset), max(msg_offset),
    sum(deliveries - 1)::BIGINT
FROM repeats GROUP BY topic, partition_no, run
