WITH placements AS (
    SELECT topic, hex(kafka_key) AS key_hex, kafka_partition, count(*) AS messages
    FROM view_messages
    WHERE kafka_key IS NOT NULL
    GROUP BY ALL
)
SELECT topic, key_hex, sum(messages)::BIGINT AS message_count, count(*) AS partition_count,
       first(kafka_partition ORDER BY messages DESC, kafka_partition) AS main_partition,
       (sum(messages) - max(messages))::BIGINT AS stray_count
FROM placements
GROUP BY ALL
HAVING count(*) > 1
