SELECT event_id, count(*) AS row_count,
       count(DISTINCT (topic, kafka_partition, kafka_offset)) AS position_count,
       count(DISTINCT (user_id, product_id, category, event_timestamp)) AS version_count,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival,
       CASE WHEN version_count > 1 THEN 'conflict' WHEN position_count > 1 THEN 'resend'
            ELSE 'replay' END AS cause
FROM bronze_views
WHERE event_id <> ''
GROUP BY event_id
HAVING count(*) > 1
