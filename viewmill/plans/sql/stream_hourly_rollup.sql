WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), cells AS (
    SELECT date_trunc('minute', utc) AS minute, category, count(*) AS events FROM views GROUP BY ALL
)
SELECT date_trunc('hour', minute) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', minute) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       category, sum(events)::BIGINT AS event_count, count(*) AS active_minutes,
       max(events) AS peak_minute_count
FROM cells
WHERE window_end <= (SELECT max(event_time) FROM views) - INTERVAL 1 MINUTE
GROUP BY ALL
