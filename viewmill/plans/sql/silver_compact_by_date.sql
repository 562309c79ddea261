SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) AS row_count, count(DISTINCT event_id) AS event_id_count,
       min(event_time) AS first_event, max(event_time) AS last_event,
       max(kafka_timestamp) AS last_arrival
FROM bronze_views
WHERE product_id IS NOT NULL
GROUP BY ALL
