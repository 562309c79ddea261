WITH gaps AS (
    SELECT topic, kafka_partition,
           lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) + 1
               AS first_missing,
           kafka_offset - 1 AS last_missing
    FROM bronze_views
    QUALIFY first_missing <= last_missing
)
SELECT *, last_missing - first_missing + 1 AS missing_count,
       (SELECT count(*) FROM view_messages m
        WHERE m.topic = gaps.topic AND m.kafka_partition = gaps.kafka_partition
          AND m.kafka_offset BETWEEN first_missing AND last_missing) AS recoverable_count
FROM gaps
