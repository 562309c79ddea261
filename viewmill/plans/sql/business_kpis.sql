WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), minutes AS (
    SELECT date_trunc('minute', utc) AS minute, count(*) AS event_count FROM views GROUP BY ALL
), leader AS (
    SELECT category, count(*) AS events FROM views WHERE category IS NOT NULL
    GROUP BY ALL ORDER BY events DESC, category LIMIT 1
)
SELECT coalesce(sum(event_count), 0)::BIGINT AS total_events, count(*) AS active_minutes,
       avg(event_count) AS mean_per_minute, max(event_count) AS peak_per_minute,
       first(minute ORDER BY event_count DESC, minute) AT TIME ZONE 'UTC' AS peak_minute,
       (SELECT category FROM leader) AS top_category,
       (SELECT events FROM leader) AS top_category_events
FROM minutes
