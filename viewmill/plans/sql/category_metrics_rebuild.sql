WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date_trunc('minute', utc) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('minute', utc) + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       category, count(*) AS event_count
FROM views
GROUP BY ALL
