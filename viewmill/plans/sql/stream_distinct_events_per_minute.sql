WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE event_id <> '' AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date_trunc('minute', utc) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('minute', utc) + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       count(DISTINCT (event_id, event_time)) AS event_count
FROM views
WHERE window_end <= (SELECT max(event_time) FROM views) - INTERVAL 1 MINUTE
GROUP BY ALL
