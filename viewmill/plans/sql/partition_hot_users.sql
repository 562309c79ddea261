WITH counts AS (
    SELECT topic, kafka_partition, user_id, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY topic, kafka_partition) AS share
    FROM bronze_views
    GROUP BY topic, kafka_partition, user_id
)
SELECT topic, kafka_partition,
       row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY row_count DESC, user_id)::INT
           AS place,
       user_id, row_count, share
FROM counts
WHERE user_id IS NOT NULL
QUALIFY place <= 5
