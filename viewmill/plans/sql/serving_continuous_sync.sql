WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), minutes AS (
    SELECT date_trunc('minute', utc) AS minute, count(*) AS event_count FROM views GROUP BY ALL
)
SELECT *, false AS is_new FROM served_minute_counts
UNION ALL
SELECT minute, minute + INTERVAL 1 MINUTE AS minute_end, event_count, true
FROM minutes
WHERE minute_end <= (SELECT max(utc) FROM views) - INTERVAL 1 MINUTE
  AND coalesce(minute_end > (SELECT max(window_end) FROM served_minute_counts), true)
