WITH setbacks AS (
    SELECT topic, kafka_partition,
           max(epoch_us(event_time)) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
               - epoch_us(event_time) AS setback
    FROM (SELECT DISTINCT * FROM bronze_views WHERE event_time IS NOT NULL)
)
SELECT topic, kafka_partition, count(*) AS row_count,
       count(*) FILTER (setback > 0) AS out_of_order_count,
       count(*) FILTER (setback > 60000000) AS beyond_minute_count,
       max(setback) AS max_setback_us
FROM setbacks
GROUP BY ALL
