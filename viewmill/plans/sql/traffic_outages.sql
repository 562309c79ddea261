WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), minutes AS (
    SELECT date_trunc('minute', utc) AS minute, count(*) AS event_count FROM views GROUP BY ALL
)
SELECT (lag(minute) OVER in_order + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS outage_start,
       minute AT TIME ZONE 'UTC' AS outage_end,
       date_diff('minute', lag(minute) OVER in_order, minute) - 1 AS silent_minutes,
       lag(event_count) OVER in_order AS count_before, event_count AS count_after
FROM minutes
WINDOW in_order AS (ORDER BY minute)
QUALIFY silent_minutes >= 5
