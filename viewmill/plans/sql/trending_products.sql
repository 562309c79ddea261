WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), hours AS (
    SELECT date_trunc('hour', utc) AS hour, product_id, count(*) AS events FROM views GROUP BY ALL
), gains AS (
    SELECT h.hour, h.product_id, h.events AS event_count,
           coalesce(earlier.events, 0) AS previous_count, event_count - previous_count AS gain
    FROM hours h
    LEFT JOIN hours earlier
      ON earlier.product_id = h.product_id AND earlier.hour = h.hour - INTERVAL 1 HOUR
)
SELECT hour AT TIME ZONE 'UTC' AS hour_start,
       row_number() OVER (PARTITION BY hour ORDER BY gain DESC, product_id)::INT AS place,
       product_id, event_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
