WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), spread AS (
    SELECT category, date_trunc('minute', utc) - to_minutes(unnest(range(5))) AS opening FROM views
)
SELECT opening AT TIME ZONE 'UTC' AS window_start,
       (opening + INTERVAL 5 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       category, count(*) AS event_count
FROM spread
WHERE window_end <= (SELECT max(event_time) FROM views) - INTERVAL 1 MINUTE
GROUP BY ALL
